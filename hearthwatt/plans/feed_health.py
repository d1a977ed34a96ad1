"""Feed health checks: offset gaps, schema drift, late readings, clock faults and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthwatt.functions import first_matching_reason
from hearthwatt.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    utc_epoch_day,
    is_valid_epoch_ms,
    floor_div,
    utc_date,
)
from hearthwatt.functions.json_values import tag_json_types, object_to_map, type_name
from hearthwatt.jobs import job
from hearthwatt.model import ARRIVAL_ORDER, READINGS, DEVICE_KEY
from hearthwatt.operators.ordered import (
    percentile_rank,
    compute_order_statistics,
    with_range_blocks,
    with_preceding_max,
)
from hearthwatt.plans.telemetry import READING_KEYS, deduplicate_records, is_accepted
from hearthwatt.sources.inputs import read_table
from hearthwatt.sources.scratch import materialize_checkpoint
from hearthwatt.sources.topics import Topics

DECLARED_KEYS = (*READING_KEYS, "info", "hogares")
LATE_AFTER_MS = HOUR_MS
# An event time that leads or lags its ingestion time by more than these limits indicates a clock fault.
MAX_CLOCK_LEAD_MS = 5 * MINUTE_MS
MAX_DELAY_MS = 365 * DAY_MS

OFFSETS_PER_BLOCK = 65_536


def find_offset_gaps(
    records: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return one row per range of missing offsets between consecutive records of a topic partition.

    Consecutive records are compared within blocks of offsets. Only each block's first and last records
    are compared across blocks, so a large topic partition is never sorted in a single task.
    """
    partition_key = ("topic", "partition_no")
    block = floor_div("msg_offset", offsets_per_block)
    next_record = F.lead(F.struct("msg_offset", "arrived_at"))
    gap_size = F.col("next.msg_offset") - F.col("msg_offset") - 1
    is_boundary = F.col("is_first") | F.col("next").isNull()
    block_window = Window.partitionBy(*partition_key, "block").orderBy("msg_offset")
    boundary_window = Window.partitionBy(
        *partition_key, F.when(~is_boundary, F.col("block"))
    ).orderBy("msg_offset")
    return (
        records.select(*ARRIVAL_ORDER)
        .distinct()
        .withColumn("block", block)
        .withColumns(
            {
                "next": next_record.over(block_window),
                "is_first": F.row_number().over(block_window) == 1,
            }
        )
        .filter(is_boundary | (gap_size > 0))
        .withColumn("next", F.coalesce("next", next_record.over(boundary_window)))
        .filter(gap_size > 0)
        .select(
            *partition_key,
            (F.col("msg_offset") + 1).alias("first_missing"),
            (F.col("next.msg_offset") - 1).alias("last_missing"),
            gap_size.alias("missing"),
            F.col("arrived_at").alias("before_at"),
            F.col("next.arrived_at").alias("after_at"),
        )
    )


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Count distinct records per top-level key and JSON type, with first and last seen times.

    Records are first aggregated by payload schema, so only the few distinct schemas need to be exploded.
    """
    schema_counts = (
        deduplicate_records(records)
        .select(
            "arrived_at",
            F.explode(
                F.array(object_to_map(tag_json_types(F.col("payload").cast("string"))))
            ).alias("object"),
        )
        .groupBy(
            F.map_keys("object").alias("names"),
            F.transform(F.map_values("object"), type_name).alias("types"),
        )
        .agg(
            F.count("*").alias("records"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
    )
    sorted_fields = F.sort_array(
        F.transform(
            "names",
            lambda name, pos: F.struct(name.alias("field_name"), pos.alias("pos")),
        )
    )
    deduplicated_fields = F.filter(
        "by_name",
        lambda field, i: ~field["field_name"].eqNullSafe(
            F.get("by_name", i + 1)["field_name"]
        ),
    )
    return (
        schema_counts.withColumn("by_name", sorted_fields)
        .select("types", "records", "first", "last", F.inline(deduplicated_fields))
        .groupBy("field_name", F.get("types", F.col("pos")).alias("json_type"))
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(*DECLARED_KEYS))
    )


def compute_daily_lag(readings: DataFrame) -> DataFrame:
    """Compute early, late and out-of-order reading counts and the exact p50 and p99 lag per ingestion day."""
    valid_readings = readings.filter(is_accepted() & is_valid_epoch_ms("tm"))
    deduplicated = valid_readings.select(
        *DEVICE_KEY,
        "reading_id",
        "tm",
        F.unix_millis("received_at").alias("received_ms"),
    ).distinct()
    readings_with_blocks = with_range_blocks(
        deduplicated, "block", DEVICE_KEY, ["reading_id"]
    )
    histogram = materialize_checkpoint(
        with_preceding_max(
            readings_with_blocks, "newest_tm", "tm", DEVICE_KEY, ["reading_id"], "block"
        )
        .groupBy(
            utc_date("received_ms").alias("day"),
            (F.col("received_ms") - F.col("tm")).alias("lag"),
        )
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("tm") < F.col("newest_tm")).alias("out_of_order"),
        )
    )
    counts = histogram.groupBy("day").agg(
        F.sum("count").alias("readings"),
        F.sum(F.when(F.col("lag") < 0, F.col("count")).otherwise(0)).alias("early"),
        F.sum(F.when(F.col("lag") > LATE_AFTER_MS, F.col("count")).otherwise(0)).alias(
            "late"
        ),
        F.sum("out_of_order").alias("out_of_order"),
    )
    ranks = {"p50_lag_ms": percentile_rank(50), "p99_lag_ms": percentile_rank(99)}
    return counts.join(
        compute_order_statistics(histogram, ["day"], "lag", ranks).drop("count"), "day"
    )


def detect_clock_faults(readings: DataFrame) -> DataFrame:
    """Count distinct readings with implausible event times per device and ``fault``, with first and last seen times.

    An event time is ``ahead`` of ingestion, ``in_seconds`` instead of milliseconds, or otherwise too far ``behind``.
    """
    received_ms = F.unix_millis("received_at")
    event_ms = F.col("tm")
    earliest = received_ms - MAX_DELAY_MS
    latest = received_ms + MAX_CLOCK_LEAD_MS
    is_epoch_seconds = event_ms.between(
        floor_div(earliest, 1000), floor_div(latest, 1000)
    )
    fault = first_matching_reason(
        ahead=event_ms > latest, in_seconds=is_epoch_seconds, behind=event_ms < earliest
    )
    return (
        readings.filter(is_accepted() & ~event_ms.between(earliest, latest))
        .groupBy(*DEVICE_KEY, fault.alias("fault"))
        .agg(
            F.count_distinct("reading_id").alias("readings"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def find_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Return one row per gap of more than a day between a home's consecutive readings.

    Such a gap always crosses a day boundary, so only each day's first and last timestamps are needed.
    """
    home_window = Window.partitionBy("hogar").orderBy("day")
    return (
        readings.filter(is_accepted() & is_valid_epoch_ms("tm"))
        .groupBy("hogar", utc_epoch_day("tm").alias("day"))
        .agg(F.min("tm").alias("first_tm"), F.max("tm").alias("last_tm"))
        .select(
            "hogar", "last_tm", F.lead("first_tm").over(home_window).alias("next_tm")
        )
        .withColumn("gap_ms", F.col("next_tm") - F.col("last_tm"))
        .filter(F.col("gap_ms") > DAY_MS)
        .withColumn(
            "empty_days",
            (utc_epoch_day("next_tm") - utc_epoch_day("last_tm") - 1).cast("int"),
        )
    )


@job
def topic_offset_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Report the offsets missing from each topic partition, which ingestion silently skips."""
    return find_offset_gaps(Topics(source).read(spark))


@job
def payload_field_census(spark: SparkSession, source: str) -> DataFrame:
    """Profile the JSON keys and value types in topic payloads to detect drift from the declared schema."""
    return profile_payload_fields(Topics(source).read(spark))


@job
def ingest_lag_daily(spark: SparkSession, source: str) -> DataFrame:
    """Report daily ingestion lag and out-of-order reading counts."""
    return compute_daily_lag(read_table(spark, source, READINGS))


@job
def clock_faults(spark: SparkSession, source: str) -> DataFrame:
    """Find the devices whose faulty clocks assign readings to the wrong day, causing billing errors."""
    return detect_clock_faults(read_table(spark, source, READINGS))


@job
def reporting_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find the periods of more than a day in which a home sent no readings."""
    return find_reporting_gaps(read_table(spark, source, READINGS))
