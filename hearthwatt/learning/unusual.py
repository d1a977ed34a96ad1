"""Unsupervised anomaly detection on daily device behaviour.

Each device type's baseline is the median and spread of a few features over all its device days. Both
are estimated from quantiles, so the baseline is robust to faulty days in the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    HALF_HOUR_MS,
    HOUR_MS,
    is_valid_epoch_ms,
    utc_date,
)
from hearthwatt.functions.measures import (
    finite_or_null,
    is_high_power,
    is_low_voltage,
    has_voltage_and_current,
    is_positive,
    zero_if_null,
)
from hearthwatt.jobs import job
from hearthwatt.model import DEVICES, READINGS
from hearthwatt.operators.ordered import with_range_blocks, with_row_number
from hearthwatt.operators.skew import join_dimension
from hearthwatt.plans.registry import with_sender_columns, join_points_to_senders
from hearthwatt.sources.inputs import read_tables
from hearthwatt.sources.scratch import materialize_checkpoint
from hearthwatt.sources.table import Table
from hearthwatt.sources.warehouse import Warehouse

# Minimum spread per feature, so that scores stay comparable for device types with zero variance.
MIN_SPREADS = {
    "power": 0.1,
    "share_of_rating": 0.1,
    "running_time": 0.3,
    "unsteadiness": 0.05,
    "peak_to_mean": 0.1,
    "meter_disagreement": 0.1,
    "idling": 0.1,
    "feeding_back": 0.1,
}
# A day is an outlier if the Euclidean norm of its robust z-scores exceeds this threshold.
OUTLIER_THRESHOLD = 5.0

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563

NORMAL_BEHAVIOUR = Table(
    "normal_behaviour",
    "device_type string, device_days bigint, "
    + ", ".join(
        f"normal_{feature} struct<median: double, spread: double>"
        for feature in MIN_SPREADS
    ),
    key=("device_type",),
)


def _log_ratio(numerator: Column, denominator: Column) -> Column:
    return F.when(
        is_positive(numerator) & is_positive(denominator),
        F.log(numerator) - F.log(denominator),
    )


def build_daily_features(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Aggregate features per registered device and day. Device types are trimmed and lowercased."""
    senders = with_sender_columns(
        devices.withColumn("device_type", F.lower(F.trim("device_type"))), "device_id"
    )
    energy = finite_or_null("e")
    watts = F.abs(energy) * (HOUR_MS / HALF_HOUR_MS)
    features = {
        "power": F.avg(_log_ratio(watts, F.lit(1.0))),
        "share_of_rating": F.avg(_log_ratio(watts, F.col("max_power"))),
        "running_time": F.log(F.count("*")),
        "unsteadiness": F.try_divide(F.stddev_samp(watts), F.avg(watts)),
        "peak_to_mean": F.avg(_log_ratio(F.col("pmax"), watts)),
        "meter_disagreement": F.avg(_log_ratio(F.abs(F.col("v") * F.col("i")), watts)),
        "idling": F.avg((energy == 0).cast("int")),
        "feeding_back": F.avg((energy < 0).cast("int")),
    }
    return (
        join_points_to_senders(readings.filter(is_valid_epoch_ms("tm")), senders)
        .withColumnsRenamed({"id_disp": "device_id", "hogar": "home_id"})
        .groupBy("device_id", utc_date("tm").alias("day"), "home_id", "device_type")
        .agg(
            F.count("*").alias("points"),
            F.count_if(
                is_low_voltage() | is_high_power() | ~has_voltage_and_current()
            ).alias("flagged_points"),
            *(finite_or_null(expr).alias(name) for name, expr in features.items()),
        )
    )


def normal_behaviour(daily_features: DataFrame) -> DataFrame:
    """Compute the median and a robust spread of each feature per device type."""

    def baseline_stats(feature: str, min_spread: float) -> Column:
        quantiles = F.percentile_approx(feature, [0.1, 0.5, 0.9], 1_000)
        spread = F.greatest(
            (quantiles[2] - quantiles[0]) / _INTERDECILE_RANGE_SIGMAS, F.lit(min_spread)
        )
        return F.struct(quantiles[1].alias("median"), spread.alias("spread")).alias(
            f"normal_{feature}"
        )

    baseline_cols = (
        baseline_stats(feature, min_spread)
        for feature, min_spread in MIN_SPREADS.items()
    )
    return daily_features.groupBy("device_type").agg(
        F.count("*").alias("device_days"), *baseline_cols
    )


def rank_days_by_outlier_score(
    daily_features: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Return each day's ``score`` (the norm of its robust z-scores), top feature and rank within its device type."""
    z_scores = {
        name: zero_if_null(
            F.abs(F.col(name) - F.col(f"normal_{name}.median"))
            / F.col(f"normal_{name}.spread")
        )
        for name in MIN_SPREADS
    }
    top_feature = F.greatest(
        *(
            F.struct(z.alias("size"), F.lit(name).alias("trait"))
            for name, z in z_scores.items()
        )
    )
    scored = join_dimension(
        daily_features, baselines, ["device_type"], "inner", spread_by=["device_id"]
    ).select(
        *(name for name in daily_features.columns if name not in MIN_SPREADS),
        F.sqrt(sum(z * z for z in z_scores.values())).alias("score"),
        top_feature["trait"].alias("main_cause"),
    )
    key = ["device_type"]
    order = [F.desc("score"), "device_id", "day"]
    ranked = with_row_number(
        with_range_blocks(scored, "block", key, order),
        "rank_in_type",
        key,
        order,
        "block",
    )
    return ranked.select(
        *scored.columns,
        "rank_in_type",
        (F.col("score") > OUTLIER_THRESHOLD).alias("is_unusual"),
    )


@job
def unusual_device_behaviour(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute and store each device type's baseline, then rank all device days by outlier score.

    Days that are ``is_unusual`` with no ``flagged_points`` are the faults that the rule-based flags miss.
    """
    daily_features = materialize_checkpoint(
        build_daily_features(*read_tables(spark, source, READINGS, DEVICES))
    )
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tx:
        tx.replace(NORMAL_BEHAVIOUR, normal_behaviour(daily_features))
    return rank_days_by_outlier_score(daily_features, warehouse.read(NORMAL_BEHAVIOUR))
