"""Streaming hourly voltage and power extremes per site. Each site corresponds to one topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.clock import HOUR_MS, floor_to_multiple
from hearthwatt.functions.measures import finite_or_null, is_positive
from hearthwatt.jobs import job
from hearthwatt.operators.keys import union_all
from hearthwatt.plans.telemetry import is_accepted, with_reading_fields
from hearthwatt.sources.table import REVISION, Table
from hearthwatt.sources.topics import Topics
from hearthwatt.sources.warehouse import Transaction
from hearthwatt.streaming.runner import CATCH_UP, Pace, run_stream

SITE_HOURS = Table(
    "site_hours",
    "topic string, hour_start timestamp, min_voltage double, weakest_home string, max_voltage double, "
    "max_abs_power double, revision bigint",
    key=("topic", "hour_start"),
    time="hour_start",
    version=(REVISION,),
)


def compute_hourly_extremes(records_df: DataFrame) -> DataFrame:
    """Compute voltage and power extremes per topic and arrival hour from accepted readings with positive voltage."""
    valid_df = with_reading_fields(records_df).filter(is_accepted() & is_positive("v"))
    return merge_extremes(
        valid_df.select(
            "topic",
            F.timestamp_millis(
                floor_to_multiple(F.unix_millis("arrived_at"), HOUR_MS)
            ).alias("hour_start"),
            F.col("v").alias("min_voltage"),
            F.col("hogar").alias("weakest_home"),
            F.col("v").alias("max_voltage"),
            F.abs(F.col("v") * finite_or_null("i")).alias("max_abs_power"),
        )
    )


def merge_extremes(partials_df: DataFrame) -> DataFrame:
    """Merge partial extremes for each site and hour. Row order and duplicates do not affect the result."""
    min_reading = F.min(F.struct("min_voltage", "weakest_home"))
    return partials_df.groupBy(*SITE_HOURS.key).agg(
        *(min_reading[name].alias(name) for name in ("min_voltage", "weakest_home")),
        *(F.max(name).alias(name) for name in ("max_voltage", "max_abs_power")),
    )


def _update_site_hours(tx: Transaction, batch: DataFrame, _: int) -> None:
    hourly_df = tx.cached(compute_hourly_extremes(batch))
    tx.append(
        SITE_HOURS,
        merge_extremes(union_all([hourly_df, tx.current(SITE_HOURS, hourly_df)])),
    )


@job
def stream_site_extremes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    topic: str | None = None,
    topic_prefix: str = "",
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain each site's hourly minimum and maximum voltage, lowest-voltage home and maximum absolute power.

    Hourly windows never close, so late records are always included.
    """
    topics = Topics(source, topic, topic_prefix)
    records_df = topics.stream(spark, pace.bytes_per_batch).select(
        "topic", "arrived_at", "payload"
    )
    tables = run_stream(
        f"site_hours-{topics.fingerprint}", records_df, target, _update_site_hours, pace
    )
    return tables.read(SITE_HOURS).drop(REVISION)
