"""Device failure prediction from two early indicators: missing measurements and unstable consumption."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import utc_date
from hearthwatt.functions.measures import (
    finite_or_null,
    has_voltage_and_current,
    zero_if_null,
)
from hearthwatt.jobs import job
from hearthwatt.learning.models import DEFAULT_TEST_FROM, Score, fit, save_model
from hearthwatt.model import ANOMALY_LOG, READINGS
from hearthwatt.plans.anomalies import DEVICE_FAILURE
from hearthwatt.plans.points import get_dated_points
from hearthwatt.sources.inputs import read_tables
from hearthwatt.sources.scratch import materialize_checkpoint
from hearthwatt.sources.warehouse import Warehouse

MODEL_NAME = "device_failure"
HORIZON_DAYS = 7
SYMPTOMS = ("unmeasured", "unsteady")
LOOKBACK_DAYS = {"today": 0, "lately": 3}
FEATURES = tuple(
    f"{symptom}_{window_name}" for symptom in SYMPTOMS for window_name in LOOKBACK_DAYS
)
# Smoothing pseudocount of healthy points, so that one bad point out of one does not give a rate of 1.
_PRIOR_POINTS = 2
# Rates are rounded to this many decimal places for training.
_RATE_DECIMALS = 2


def build_symptom_features(readings_df: DataFrame) -> DataFrame:
    """Compute the daily and rolling rate of each symptom per device and day."""
    energy = F.abs(finite_or_null("e"))
    coeff_of_variation = F.least(
        zero_if_null(finite_or_null(F.try_divide(F.stddev_pop(energy), F.avg(energy)))),
        F.lit(1.0),
    )
    daily_df = (
        get_dated_points(readings_df)
        .groupBy("id_disp", utc_date("tm").alias("day"))
        .agg(
            F.count("*").alias("points"),
            F.count_if(~has_voltage_and_current()).alias("unmeasured"),
            (coeff_of_variation * F.count("*")).alias("unsteady"),
        )
    )

    def compute_rolling_rate(symptom: str, lookback_days: int) -> Column:
        window = (
            Window.partitionBy("id_disp")
            .orderBy(F.unix_date("day"))
            .rangeBetween(-lookback_days, Window.currentRow)
        )
        return F.sum(symptom).over(window) / (
            F.sum("points").over(window) + _PRIOR_POINTS
        )

    rate_cols = (
        compute_rolling_rate(symptom, days).alias(f"{symptom}_{window_name}")
        for symptom in SYMPTOMS
        for window_name, days in LOOKBACK_DAYS.items()
    )
    return daily_df.select("id_disp", "day", *rate_cols)


def with_failure_label(features_df: DataFrame, anomalies_df: DataFrame) -> DataFrame:
    """Add ``failed``: whether the device was reported as failed in the seven days after ``day``."""
    detected_date = utc_date(F.unix_millis("detected_at"))
    preceding_dates = F.array(
        *(F.date_sub(detected_date, offset) for offset in range(1, HORIZON_DAYS + 1))
    )
    positive_labels_df = (
        anomalies_df.filter(F.col("anomaly_type") == DEVICE_FAILURE)
        .select(
            F.col("device_id").alias("id_disp"),
            F.explode(preceding_dates).alias("day"),
            F.lit(True).alias("failed"),
        )
        .distinct()
    )
    return features_df.join(positive_labels_df, ["id_disp", "day"], "left").fillna(
        {"failed": False}
    )


def train(labelled_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression.

    Rows with the same rounded features and label are aggregated into one weighted row. This takes a single
    pass over the data and makes the cost per iteration nearly independent of fleet size.
    """
    rounded_features = (F.round(name, _RATE_DECIMALS).alias(name) for name in FEATURES)
    weighted_df = materialize_checkpoint(
        labelled_df.groupBy(
            F.col("failed").cast("double").alias("label"), *rounded_features
        ).count()
    )
    return fit(
        LogisticRegression(weightCol="count", regParam=0.001, maxIter=30, tol=1e-4),
        weighted_df,
        FEATURES,
    )


def with_failure_risk(features_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``risk``, the probability of failure within a week, or 0 if the training data had no failures."""
    if model is None or model.stages[-1].numClasses < 2:
        return features_df.withColumn("risk", F.lit(0.0))
    return model.transform(features_df).select(
        *features_df.columns, vector_to_array("probability")[1].alias("risk")
    )


def _evaluate_roc_auc(scored_df: DataFrame) -> Score:
    row_count, failure_count = scored_df.agg(F.count("*"), F.count_if("failed")).first()
    auc = None
    if 0 < failure_count < row_count:
        labelled_df = scored_df.select(
            "risk", F.col("failed").cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            labelled_df
        )
    return Score("roc_auc", row_count, auc, baseline=0.5)


@job
def device_failure_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    test_from: date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Predict the risk of failure within a week for each device and day from ``test_from`` onward.

    The training period ends a week earlier to prevent label leakage from the test period.
    """
    readings_df, anomalies_df = read_tables(spark, source, READINGS, ANOMALY_LOG)
    labelled_df = materialize_checkpoint(
        with_failure_label(build_symptom_features(readings_df), anomalies_df)
    )
    model = train(
        labelled_df.filter(F.col("day") < test_from - timedelta(days=HORIZON_DAYS))
    )
    scored_df = with_failure_risk(
        labelled_df.filter(F.col("day") >= test_from), model
    ).select("id_disp", "day", "failed", "risk")
    save_model(
        Warehouse(spark, target), MODEL_NAME, model, _evaluate_roc_auc(scored_df)
    )
    return scored_df
