"""Device type classification based on energy consumption, usage duration and time of day."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.clock import utc_epoch_day, hour_of_day
from hearthwatt.functions.measures import finite_or_null, is_positive, zero_if_null
from hearthwatt.jobs import job
from hearthwatt.learning.models import Score, fit, save_model
from hearthwatt.model import BATTERIES, DEVICES, GENERATORS, READINGS
from hearthwatt.plans.points import get_latest_points
from hearthwatt.plans.registry import stored_equipment
from hearthwatt.sources.inputs import read_tables
from hearthwatt.sources.scratch import materialize_checkpoint
from hearthwatt.sources.warehouse import Warehouse

MODEL_NAME = "device_type"
MIN_POINTS = 5
MAX_TRAINING_ROWS = 200_000
FEATURES = ("energy_level", "day_length", "regularity")


def build_device_features(readings_df: DataFrame) -> DataFrame:
    """Build one row of usage features per device with at least ``MIN_POINTS`` points. Names and ratings are not used."""
    # Impute missing energy as half an hour at mean power, falling back to peak power.
    energy = F.abs(
        F.coalesce(
            finite_or_null("e"),
            finite_or_null(F.col("v") * F.col("i")) / 2,
            finite_or_null("pmax") / 2,
        )
    )
    log_energy = F.when(is_positive(energy), F.log(energy))
    hour_angle = hour_of_day("tm") * (2 * math.pi / 24)
    return (
        get_latest_points(readings_df)
        .groupBy("id_disp", utc_epoch_day("tm"))
        .agg(
            F.count("*").alias("points"),
            F.count(log_energy).alias("metered"),
            F.sum(log_energy).alias("log_energy"),
            F.sum(F.cos(hour_angle)).alias("x"),
            F.sum(F.sin(hour_angle)).alias("y"),
        )
        .groupBy("id_disp")
        .agg(
            F.sum("points").alias("points"),
            zero_if_null(F.try_divide(F.sum("log_energy"), F.sum("metered"))).alias(
                "energy_level"
            ),
            F.log(F.sum(F.pow("points", 2)) / F.sum("points")).alias("day_length"),
            (F.hypot(F.sum("x"), F.sum("y")) / F.sum("points")).alias("regularity"),
        )
        .filter(F.col("points") >= MIN_POINTS)
    )


def with_labels(
    features_df: DataFrame,
    devices_df: DataFrame,
    generators_df: DataFrame,
    batteries_df: DataFrame,
) -> DataFrame:
    """Exclude generators and batteries, and add ``registered_type`` and ``split``.

    Registered ids that end in 0 or 5 are held out for testing.
    """
    excluded_ids_df = stored_equipment(
        generator=generators_df, battery=batteries_df
    ).select(F.col("item_id").alias("id_disp"))
    labels_df = devices_df.select(
        F.col("device_id").alias("id_disp"),
        F.col("device_type").alias("registered_type"),
    )
    split = (
        F.when(F.col("registered_type").isNull(), "unlabelled")
        .when(F.right("id_disp", F.lit(1)).isin("0", "5"), "test")
        .otherwise("train")
    )
    return (
        features_df.join(excluded_ids_df, "id_disp", "left_anti")
        .join(labels_df, "id_disp", "left")
        .withColumn("split", split)
    )


def train(
    labelled_df: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> PipelineModel | None:
    """Fit Gaussian naive Bayes on up to ``max_rows`` training devices, sampled by a hash of their id.

    Each device type in the sample becomes a label, so ``max_rows`` also bounds the number of labels.
    """
    train_df = materialize_checkpoint(
        labelled_df.filter(F.col("split") == "train")
        .orderBy(F.xxhash64("id_disp"))
        .limit(max_rows)
    )
    device_types = [row.registered_type for row in _count_by_type(train_df).collect()]
    if not device_types:
        return None
    label_index_df = labelled_df.sparkSession.createDataFrame(
        enumerate(device_types), "label int, registered_type string"
    )
    indexed_df = train_df.join(F.broadcast(label_index_df), "registered_type")
    model = fit(
        NaiveBayes(modelType="gaussian", probabilityCol=""), indexed_df, FEATURES
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=device_types
    )
    return PipelineModel([*model.stages, label_converter])


def _count_by_type(labelled_df: DataFrame) -> DataFrame:
    counts_df = (
        labelled_df.filter(F.col("split") == "train").groupBy("registered_type").count()
    )
    return counts_df.orderBy(F.desc("count"), "registered_type")


def with_predicted_type(
    features_df: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add ``predicted_type``, which is null only if ``model`` is None."""
    if model is None:
        return features_df.withColumn("predicted_type", F.lit(None).cast("string"))
    return model.transform(features_df).select(*features_df.columns, "predicted_type")


@job
def device_type_inference(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Predict device types from electrical usage, to classify unregistered devices and validate registered ones."""
    readings_df, *equipment_dfs = read_tables(
        spark, source, READINGS, DEVICES, GENERATORS, BATTERIES
    )
    labelled_df = materialize_checkpoint(
        with_labels(build_device_features(readings_df), *equipment_dfs)
    )
    model = train(labelled_df, max_training_rows)
    predictions_df = with_predicted_type(labelled_df, model).select(
        "id_disp", "split", "registered_type", "predicted_type"
    )

    majority_class = F.lit(
        _count_by_type(labelled_df).first().registered_type if model else None
    )
    prediction_cols = (F.col("predicted_type"), majority_class)
    accuracy_exprs = (
        F.avg((F.col("registered_type") == prediction_col).cast("int"))
        for prediction_col in prediction_cols
    )
    metrics = (
        predictions_df.filter(F.col("split") == "test")
        .agg(F.count("*"), *accuracy_exprs)
        .first()
    )
    save_model(Warehouse(spark, target), MODEL_NAME, model, Score("accuracy", *metrics))
    return predictions_df
