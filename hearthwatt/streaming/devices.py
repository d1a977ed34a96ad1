"""Per-device streaming jobs: reading deduplication, latest state and sessionization into runs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    coalesce_intervals,
    floor_div,
    floor_to_multiple,
)
from hearthwatt.functions.measures import (
    WH_PER_KWH,
    finite_or_null,
    absolute_energy_wh,
    zero_if_null,
    power_w,
)
from hearthwatt.jobs import job
from hearthwatt.model import MEASURES, POINT_KEY, READINGS, DEVICE_KEY, SERIES_DDL
from hearthwatt.operators.keys import last_per_key, union_all
from hearthwatt.operators.skew import join_dimension
from hearthwatt.operators.temporal import merge_spans
from hearthwatt.plans.points import get_dated_points, get_latest_points
from hearthwatt.plans.telemetry import clean_readings
from hearthwatt.sources.inputs import stream_table
from hearthwatt.sources.table import MAX_PARTITION_DAY, REVISION, Table
from hearthwatt.sources.warehouse import Transaction
from hearthwatt.streaming.runner import CATCH_UP, Pace, run_stream

RUN_GAP_MS = 45 * MINUTE_MS
SENDER_DAY = (*DEVICE_KEY, "day_ms")

DISTINCT_READINGS = Table(
    "distinct_readings",
    f"{SERIES_DDL}, tm bigint, e double, pmax double, v double, i double",
    key=(*POINT_KEY, *MEASURES),
    time="tm",
)
DEVICE_STATE = Table(
    "device_state",
    "hogar string, id_disp string, tipo_disp string, reading_id bigint, first_tm bigint, last_tm bigint, "
    "voltage double, power_calc double, revision bigint",
    key=DEVICE_KEY,
    version=(REVISION,),
)

_RUN_COLUMNS = "start_tm bigint, end_tm bigint, points bigint, energy_abs_kwh double, peak_w double"
# Retains every point so that a revision can replace it no matter how late it arrives.
RUN_POINTS = Table(
    "run_points",
    f"{SERIES_DDL}, tm bigint, reading_id bigint, e double, pmax double",
    key=POINT_KEY,
    time="tm",
    version=("reading_id",),
)
# Runs per device and day, split at midnight. The gap between runs limits the array to 32 elements.
DAY_RUNS = Table(
    "day_runs",
    f"hogar string, id_disp string, day_ms bigint, runs array<struct<{_RUN_COLUMNS}>>, revision bigint",
    key=SENDER_DAY,
    time="day_ms",
    version=(REVISION,),
)
# Partitioned by end time, so new readings usually affect only the latest partitions. A run that is
# merged into one with a later end gets a tombstone: a final version marked ``replaced``.
DEVICE_RUNS = Table(
    "device_runs",
    f"hogar string, id_disp string, {_RUN_COLUMNS}, replaced boolean, revision bigint",
    key=(*DEVICE_KEY, "end_tm"),
    time="end_tm",
    version=(REVISION,),
)


def get_latest_state(readings: DataFrame) -> DataFrame:
    """Return each device's latest reading by event time and its first event time. Works on batches and streams."""
    state = F.struct(
        F.col("tm").alias("last_tm"),
        "reading_id",
        "tipo_disp",
        zero_if_null("v").alias("voltage"),
        power_w().alias("power_calc"),
    )
    aggregations = F.min("tm").alias("first_tm"), F.max(state).alias("latest")
    device_states = clean_readings(readings).groupBy(*DEVICE_KEY).agg(*aggregations)
    return device_states.select(*DEVICE_KEY, "first_tm", "latest.*")


def merge_runs(runs: DataFrame, *key: str) -> DataFrame:
    """Merge each key's consecutive runs that are less than ``RUN_GAP_MS`` apart."""
    sums = (F.sum(name).alias(name) for name in ("points", "energy_abs_kwh"))
    return merge_spans(runs, key, RUN_GAP_MS, *sums, F.max("peak_w").alias("peak_w"))


def build_daily_runs(points: DataFrame) -> DataFrame:
    """Sessionize points into one row per device and day, with an array of that day's runs."""
    slots = points.groupBy(*SENDER_DAY, floor_div("tm", RUN_GAP_MS)).agg(
        F.min("tm").alias("start_tm"),
        F.max("tm").alias("end_tm"),
        F.count("*").alias("points"),
        F.sum(absolute_energy_wh() / WH_PER_KWH).alias("energy_abs_kwh"),
        F.max(finite_or_null("pmax")).alias("peak_w"),
    )
    runs = merge_runs(slots, *SENDER_DAY)
    return runs.groupBy(*SENDER_DAY).agg(
        F.collect_list(F.struct(*runs.columns[len(SENDER_DAY) :])).alias("runs")
    )


def _upsert_and_get_affected_points(tx: Transaction, batch: DataFrame) -> DataFrame:
    """Upsert the batch's points and return all current points for each affected device and ``day_ms``."""
    day_ms = floor_to_multiple("tm", DAY_MS)
    points = incoming = tx.cached(get_dated_points(batch))
    if tx.folders(RUN_POINTS):
        affected_keys = incoming.select(*DEVICE_KEY, day_ms.alias("day_ms")).distinct()
        same_day_points = tx.versions(
            RUN_POINTS, RUN_POINTS.days_of(incoming)
        ).withColumn("day_ms", day_ms)
        existing = join_dimension(
            same_day_points,
            affected_keys,
            SENDER_DAY,
            "left_semi",
            spread_by=["reading_id"],
        )
        points = get_latest_points(incoming.unionByName(existing.drop("day_ms")))
    tx.append(RUN_POINTS, incoming)
    return points.withColumn("day_ms", day_ms)


def _update_runs(tx: Transaction, batch: DataFrame, _: int) -> None:
    """Recompute the device-days affected by the batch, then the full runs that overlap those days.

    Points are never deleted, so runs only grow and merge. Each stored run near a recomputed day therefore
    belongs to exactly one new run, built from that day's runs and the stored run's segments on other days.
    """
    daily_runs = tx.cached(build_daily_runs(_upsert_and_get_affected_points(tx, batch)))
    segments = daily_runs.select(*DEVICE_KEY, F.inline("runs"))
    stale_runs = DEVICE_RUNS.empty(tx.spark)
    if tx.folders(DEVICE_RUNS) and (days := DAY_RUNS.days_of(daily_runs)):
        existing = tx.versions(
            DEVICE_RUNS, range(min(days) - 1, MAX_PARTITION_DAY + 1)
        ).filter(_may_overlap_days(days))
        affected = (
            _explode_by_day(existing, RUN_GAP_MS)
            .join(daily_runs, list(SENDER_DAY), "left_semi")
            .drop("day_ms")
        )
        current_runs = last_per_key(
            affected, DEVICE_RUNS.key, DEVICE_RUNS.version
        ).filter("NOT replaced")
        stale_runs = tx.cached(current_runs.select(*DEVICE_KEY, "start_tm", "end_tm"))
        unchanged_days = _explode_by_day(stale_runs, 0).join(
            daily_runs, list(SENDER_DAY), "left_anti"
        )
        segments_in_run = F.filter(
            "runs",
            lambda run: run["start_tm"].between(F.col("start_tm"), F.col("end_tm")),
        )
        unchanged_daily_runs = tx.current(DAY_RUNS, unchanged_days).join(
            unchanged_days, list(SENDER_DAY)
        )
        segments = union_all(
            [
                segments,
                unchanged_daily_runs.select(*DEVICE_KEY, F.inline(segments_in_run)),
            ]
        )
    runs = tx.cached(merge_runs(segments, *DEVICE_KEY))
    tombstones = stale_runs.join(runs, list(DEVICE_RUNS.key), "left_anti").withColumn(
        "replaced", F.lit(True)
    )
    tx.append(DAY_RUNS, daily_runs)
    tx.append(
        DEVICE_RUNS, union_all([runs.withColumn("replaced", F.lit(False)), tombstones])
    )


def _may_overlap_days(partition_days: Collection[int]) -> Column:
    """Build a predicate matching runs within ``RUN_GAP_MS`` of a few ranges that cover the given days.

    Parquet evaluates it against its statistics, so an outlier dated 1970 does not force a scan of all later runs.
    """
    predicate = F.lit(False)
    for first_day, last_day in coalesce_intervals((day, day) for day in partition_days):
        starts_before_end = F.lit(last_day == MAX_PARTITION_DAY) | (
            F.col("start_tm") < (last_day + 1) * DAY_MS + RUN_GAP_MS
        )
        predicate |= starts_before_end & (
            F.col("end_tm") >= first_day * DAY_MS - RUN_GAP_MS
        )
    return predicate


def _explode_by_day(runs: DataFrame, margin_ms: int) -> DataFrame:
    days = F.sequence(
        floor_to_multiple(F.col("start_tm") - margin_ms, DAY_MS),
        F.col("end_tm") + margin_ms,
        F.lit(DAY_MS),
    )
    return runs.withColumn("day_ms", F.explode(days))


@job
def stream_dedup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Deduplicate readings, no matter how often or how late they are delivered. Revised readings are kept."""

    def insert_new_readings(tx: Transaction, batch: DataFrame, _: int) -> None:
        tx.insert_absent(DISTINCT_READINGS, batch.distinct())

    raw_readings = stream_table(spark, source, READINGS, pace.bytes_per_batch)
    readings = clean_readings(raw_readings).select(*DISTINCT_READINGS.key)
    return run_stream("dedup", readings, target, insert_new_readings, pace).read(
        DISTINCT_READINGS
    )


@job
def stream_device_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain a table of each device's latest reading. Late data never overwrites a newer reading."""

    def append_updates(tx: Transaction, updates: DataFrame, _: int) -> None:
        tx.append(DEVICE_STATE, updates)

    states = get_latest_state(
        stream_table(spark, source, READINGS, pace.bytes_per_batch)
    )
    return (
        run_stream("device_state", states, target, append_updates, pace, "update")
        .read(DEVICE_STATE)
        .drop(REVISION)
    )


@job
def stream_device_runs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Sessionize each device's readings into runs, such as a wash cycle, split at gaps of 45 minutes or more."""
    readings = stream_table(spark, source, READINGS, pace.bytes_per_batch).select(
        *RUN_POINTS.schema.names
    )
    tables = run_stream("device_runs", readings, target, _update_runs, pace)
    return tables.read(DEVICE_RUNS).filter("NOT replaced").drop("replaced", REVISION)
