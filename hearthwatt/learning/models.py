"""Model training and persistence, with a run log of evaluation metrics."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.sources.table import Table
from hearthwatt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# First day of the test set for forecasting models.
DEFAULT_TEST_FROM = date(2024, 1, 16)
SEED = 7

MODEL_RUNS = Table(
    "model_runs",
    "model string, trained_at timestamp, folder string, metric string, test_rows bigint, score double, baseline double",
    key=("model", "trained_at"),
)


class Score(NamedTuple):
    """A test-set metric for a model and for a naive baseline. Undefined values are None."""

    metric: str
    test_rows: int
    score: float | None
    baseline: float | None


def fit(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> PipelineModel | None:
    """Fit a pipeline on the given feature columns. Return None if the training set is empty."""
    if train_df.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return PipelineModel([assembler, estimator.fit(assembler.transform(train_df))])


def save_model(
    warehouse: Warehouse, name: str, model: PipelineModel | None, score: Score
) -> None:
    """Save the model, if any, to a new warehouse folder and log the run with its score."""
    folder = None
    if model is not None:
        folder = f"_models/{name}/{uuid.uuid4().hex}"
        model.save(f"{warehouse.root}/{folder}")
    log.info("%s: %s on %d rows is %s; the baseline's is %s", name, *score)
    with warehouse.transaction() as tx:
        tx.append_row(
            MODEL_RUNS,
            model=name,
            trained_at=F.current_timestamp(),
            folder=folder,
            **score._asdict(),
        )


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    runs = warehouse.read(MODEL_RUNS).filter(
        (F.col("model") == name) & F.col("folder").isNotNull()
    )
    latest_run = runs.orderBy(F.desc("trained_at")).first()
    if latest_run is None:
        raise LookupError(f"No model {name!r} has been saved under {warehouse.root}.")
    return PipelineModel.load(f"{warehouse.root}/{latest_run.folder}")
