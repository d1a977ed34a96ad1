"""Fast approximate fleet statistics over raw readings, using mergeable sketches and partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.clock import is_valid_epoch_ms, utc_date
from hearthwatt.functions.measures import is_finite, power_w
from hearthwatt.jobs import job
from hearthwatt.model import READINGS
from hearthwatt.plans.telemetry import clean_readings, is_accepted
from hearthwatt.sources.inputs import read_table

TRAILING_DAYS = 30
# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50_w": 0.5, "p95_w": 0.95, "p99_w": 0.99}
HEAVY_HITTER_ONE_IN = 1_000


def estimate_active_senders(readings: DataFrame) -> DataFrame:
    """Estimate distinct homes and devices per day and over the trailing 30 days, including that day."""
    id_columns = {"homes": "hogar", "devices": "id_disp"}
    # Hash the ids first: HLL sketches ignore empty strings, which are valid ids here.
    daily_sketches = (
        readings.filter(is_accepted() & is_valid_epoch_ms("tm"))
        .groupBy(utc_date("tm").alias("day"))
        .agg(
            *(
                F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS).alias(name)
                for name, column in id_columns.items()
            )
        )
    )
    is_same_day = F.col("ahead") == 0
    return (
        daily_sketches.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_DAYS - 1)))
        )
        .groupBy(F.date_add("day", "ahead").alias("day"))
        .agg(
            *(
                F.max(F.when(is_same_day, F.hll_sketch_estimate(name))).alias(name)
                for name in id_columns
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(
                    f"{name}_{TRAILING_DAYS}d"
                )
                for name in id_columns
            ),
        )
        .dropna(subset="homes")
    )


def estimate_power_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of absolute power per device type."""
    abs_power = F.abs(power_w())
    estimates = F.percentile_approx(
        abs_power, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        clean_readings(readings)
        .filter(is_finite("v") & is_finite("i"))
        .groupBy("tipo_disp")
        .agg(
            F.count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max(abs_power).alias("max_w"),
        )
    )


def find_heavy_hitter_homes(
    readings: DataFrame, share_denominator: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return the homes that account for at least ``1 / share_denominator`` of the rows with a home id.

    Map-side partial aggregation means only per-home counts are shuffled. That is as cheap as a
    frequency sketch here, so ``estimated_rows`` is an exact count.
    """
    counts = (
        readings.dropna(subset="hogar")
        .groupBy("hogar")
        .agg(F.count("*").alias("estimated_rows"))
    )
    counts_with_total = counts.withColumn(
        "total_rows", readings.agg(F.count("hogar")).scalar()
    )
    return counts_with_total.filter(
        F.col("estimated_rows") * share_denominator >= F.col("total_rows")
    )


@job
def approx_active_devices(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the active homes and devices per day and over the trailing 30 days."""
    return estimate_active_senders(read_table(spark, source, READINGS))


@job
def approx_power_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each device type's power distribution, for assessing power ratings and the high-power threshold."""
    return estimate_power_quantiles(read_table(spark, source, READINGS))


@job
def approx_heavy_homes(spark: SparkSession, source: str) -> DataFrame:
    """Find the homes that send at least 0.1% of all telemetry."""
    return find_heavy_hitter_homes(read_table(spark, source, READINGS))
