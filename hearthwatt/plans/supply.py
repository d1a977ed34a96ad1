"""Power quality metrics and voltage sag detection for each home."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.clock import HOUR_MS, utc_date
from hearthwatt.functions.measures import (
    LOW_VOLTAGE_V,
    finite_or_null,
    is_finite,
    is_high_power,
    is_low_voltage,
    has_voltage_and_current,
)
from hearthwatt.jobs import job
from hearthwatt.model import READINGS
from hearthwatt.operators.keys import union_all
from hearthwatt.operators.ordered import (
    compute_medians,
    with_range_blocks,
    with_preceding_max,
)
from hearthwatt.plans.points import get_dated_points
from hearthwatt.sources.inputs import read_table
from hearthwatt.sources.scratch import materialize_checkpoint, materialize_table

EPISODE_GAP_MS = HOUR_MS


def compute_daily_power_quality(readings: DataFrame) -> DataFrame:
    """Compute point, device and flag counts and the min, median and max voltage per home and day.

    Spark's exact median holds a whole group in memory, so the median is computed from a histogram instead.
    """
    group_cols = ["hogar", "day"]
    flags = {
        "low_voltage": is_low_voltage(),
        "high_power": is_high_power(),
        "unmeasured": ~has_voltage_and_current(),
    }
    enriched = get_dated_points(readings).withColumns(
        {"day": utc_date("tm"), "voltage": finite_or_null("v"), **flags}
    )
    points = materialize_table(
        enriched.select(*group_cols, "id_disp", "voltage", *flags)
    )
    histogram = points.groupBy(*group_cols, "voltage", *flags).count()
    devices = points.select(*group_cols, "id_disp").distinct()
    medians = compute_medians(histogram, group_cols, "voltage", "median_voltage").drop(
        "count"
    )
    # The three DataFrames share only the grouping key, so a union and one aggregation combine them without a join.
    return (
        union_all([histogram, devices, medians])
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("points"),
            F.count("id_disp").alias("devices"),
            *(
                F.sum(F.col(name).cast("long") * F.col("count")).alias(name)
                for name in flags
            ),
            F.min("voltage").alias("min_voltage"),
            F.max("median_voltage").alias("median_voltage"),
            F.max("voltage").alias("max_voltage"),
        )
    )


def detect_sag_episodes(readings: DataFrame) -> DataFrame:
    """Sessionize each home's low-voltage points into episodes, split by a normal point or a gap of over an hour.

    A low-voltage point starts an episode unless it directly follows another within the gap limit.
    Both lookbacks run per range block, which spreads the sort for a large home across many tasks.
    """
    partition_cols = ["hogar"]
    order_cols = ["tm", "reading_id"]
    points = get_dated_points(readings).filter(is_finite("v"))
    points_with_block = with_range_blocks(
        points.select(*partition_cols, *order_cols, "id_disp", "v"),
        "block",
        partition_cols,
        order_cols,
    )
    lagged = with_preceding_max(
        points_with_block,
        "previous",
        F.struct(*order_cols, "v"),
        partition_cols,
        order_cols,
        "block",
    )
    continues_episode = (F.col("previous.v") < LOW_VOLTAGE_V) & (
        F.col("tm") - F.col("previous.tm") <= EPISODE_GAP_MS
    )
    episode_start = F.when(~continues_episode.eqNullSafe(True), F.struct(*order_cols))
    sag_points = materialize_checkpoint(
        lagged.filter(is_low_voltage())
        .withColumn("opens", episode_start)
        .drop("previous")
    )
    return (
        with_preceding_max(
            sag_points, "opened", "opens", partition_cols, order_cols, "block"
        )
        .groupBy(
            "hogar",
            F.coalesce("opens.reading_id", "opened.reading_id").alias(
                "first_reading_id"
            ),
        )
        .agg(
            F.min("tm").alias("start_tm"),
            F.max("tm").alias("end_tm"),
            F.count("*").alias("points"),
            F.count_distinct("id_disp").alias("devices"),
            F.min("v").alias("min_voltage"),
        )
        .select(
            "first_reading_id",
            "hogar",
            "start_tm",
            "end_tm",
            "points",
            "devices",
            "min_voltage",
        )
    )


@job
def power_quality_daily(spark: SparkSession, source: str) -> DataFrame:
    """Report each home's daily supply and measurement quality."""
    return compute_daily_power_quality(read_table(spark, source, READINGS))


@job
def voltage_sag_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Merge each home's consecutive low-voltage points into episodes with a start, an end and a minimum voltage."""
    return detect_sag_episodes(read_table(spark, source, READINGS))
