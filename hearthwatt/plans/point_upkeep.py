"""Maintenance of the point table and its hourly rollup: backfill, retention and incremental refresh."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions import ColumnLike, first_matching_reason
from hearthwatt.functions.clock import (
    DEFAULT_BILLING_DAY,
    HOUR_MS,
    epoch_day,
    epoch_ms,
    coalesce_intervals,
    is_valid_epoch_ms,
    floor_to_multiple,
    utc_date,
)
from hearthwatt.functions.measures import (
    WH_PER_KWH,
    consumed_energy_wh,
    exported_energy_wh,
    finite_or_null,
    zero_if_null,
)
from hearthwatt.jobs import job
from hearthwatt.model import (
    POINT_KEY,
    POINTS,
    READINGS,
    RECORD_KEY,
    DEVICE_KEY,
    SERIES_KEY,
    SERIES_DDL,
)
from hearthwatt.operators.keys import union_all
from hearthwatt.operators.skew import join_dimension
from hearthwatt.plans.points import (
    build_archive_point_rows,
    get_dated_points,
    get_latest_points,
    build_topic_point_rows,
)
from hearthwatt.plans.telemetry import clean_readings, with_reading_fields
from hearthwatt.sources.inputs import read_table
from hearthwatt.sources.scratch import materialize_table
from hearthwatt.sources.table import Table
from hearthwatt.sources.topics import Topics
from hearthwatt.sources.warehouse import Snapshot, Transaction, Warehouse

RETENTION_DAYS = 90
DEFAULT_REFRESH_DAY = date(2024, 2, 1)

DAILY_POINT_TOTALS = Table(
    "daily_point_totals",
    f"{SERIES_DDL}, day date, points bigint, energy_abs_kwh double, all_archived boolean",
    key=(*SERIES_KEY, "day"),
    time="day",
    days_per_folder=1,
)
# Archive row counts per series and day as of the last load. The archive is append-only.
ARCHIVE_DAYS = Table(
    "archive_days",
    f"{SERIES_DDL}, day date, readings bigint",
    DAILY_POINT_TOTALS.key,
    version=("readings",),
)
POINTS_PAST_RETENTION = Table(
    "points_past_retention", POINTS.ddl, POINTS.key, time="tm", version=POINTS.version
)
HOURLY_ROLLUP = Table(
    "hourly_rollup",
    f"{SERIES_DDL}, hour_ms bigint, points bigint, drawn_kwh double, fed_kwh double, mean_voltage double, "
    "max_abs_power double",
    key=(*SERIES_KEY, "hour_ms"),
    time="hour_ms",
)


def store_archive_points(tx: Transaction, readings: DataFrame) -> None:
    """Append the latest reading for each point to the point table, skipping previously loaded readings."""
    if tx.folders(POINTS):
        readings = materialize_table(
            get_latest_points(readings).join(
                tx.versions(POINTS), ["reading_id", "tm"], "left_anti"
            )
        )
    tx.append(
        POINTS,
        build_archive_point_rows(get_latest_points(_repartition_by_time(readings))),
        by_time=True,
    )


def replay_records(tx: Transaction, records: DataFrame) -> None:
    """Merge the latest record for each point into the point table, rewriting only the days with new records.

    A point that replaces an archived point keeps the archived ``reading_id`` for lineage.
    """
    replayed = tx.cached(
        POINTS.conform(build_topic_point_rows(with_reading_fields(records)))
    )
    existing_versions = tx.versions_near(POINTS, replayed).filter(F.isnotnull("topic"))
    new_versions = (
        replayed
        if existing_versions.isEmpty()
        else materialize_table(
            replayed.join(existing_versions, list(RECORD_KEY), "left_anti")
        )
    )
    affected_days = POINTS.days_of(new_versions)
    value_columns = [
        name
        for name in POINTS.schema.names
        if name not in (*POINT_KEY, *POINTS.version)
    ]
    merged = (
        _repartition_by_time(
            new_versions.unionByName(tx.versions(POINTS, affected_days))
        )
        .groupBy("tm", *SERIES_KEY)
        .agg(
            F.max(F.struct(*POINTS.version, *value_columns))
            .withField("reading_id", F.max("reading_id"))
            .alias("winner")
        )
    )
    tx.replace(
        POINTS,
        merged.select(*POINT_KEY, "winner.*"),
        tx.folders(POINTS, affected_days),
        by_time=True,
    )


def _repartition_by_time(versions: DataFrame) -> DataFrame:
    """Range-partition by time, so one shuffle co-locates each point's versions and limits the days each task writes."""
    return versions.repartitionByRange("tm", *DEVICE_KEY)


def get_merge_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each point's current values and whether the topic replay ``kept``, ``inserted`` or ``replaced`` it."""
    value_columns = ("energy_wh", "pmax", "voltage", "current")

    def classify_outcome(arrived_at: ColumnLike, reading_id: ColumnLike) -> Column:
        single_source_outcome = first_matching_reason(
            kept=F.isnull(arrived_at), inserted=F.isnull(reading_id)
        )
        return F.coalesce(single_source_outcome, F.lit("replaced")).alias("outcome")

    resolved, unresolved = snapshot.settled_and_contested(POINTS)
    latest_version = F.max(F.struct(*POINTS.version, *value_columns))
    deduplicated = unresolved.groupBy("tm", *SERIES_KEY).agg(
        *(latest_version[name].alias(name) for name in value_columns),
        classify_outcome(F.max("arrived_at"), F.max("reading_id")),
    )
    return resolved.select(
        *POINT_KEY, *value_columns, classify_outcome("arrived_at", "reading_id")
    ).unionByName(deduplicated)


def append_archive(tx: Transaction, readings: DataFrame) -> None:
    """Append all point versions for each series and day that has new clean ``readings`` in the archive.

    The day may already be rolled up into a daily total. If that total came only from archive data, it
    is deleted so that it can be recomputed from the readings.
    """
    series_day_key = list(ARCHIVE_DAYS.key)
    dated_readings = readings.withColumn("day", utc_date("tm"))
    changed_counts = tx.absent(
        ARCHIVE_DAYS,
        dated_readings.groupBy(*series_day_key).agg(F.count("*").alias("readings")),
    )
    if tx.folders(ARCHIVE_DAYS):
        changed_counts = materialize_table(changed_counts)
        dated_readings = join_dimension(
            dated_readings,
            changed_counts,
            series_day_key,
            "left_semi",
            spread_by=["reading_id"],
        )
        totals = tx.read(DAILY_POINT_TOTALS, DAILY_POINT_TOTALS.days_of(changed_counts))
        stale_totals = totals.filter("all_archived").join(
            changed_counts, series_day_key, "left_semi"
        )
        tx.upsert(
            DAILY_POINT_TOTALS,
            DAILY_POINT_TOTALS.empty(tx.spark),
            removing=stale_totals,
        )
    tx.append(ARCHIVE_DAYS, changed_counts)
    tx.append(
        POINTS,
        tx.absent(POINTS, build_archive_point_rows(dated_readings)),
        unique_keys=False,
    )


def apply_retention(tx: Transaction, keep_from: date) -> None:
    """Drop superseded versions and roll up the points before ``keep_from`` into daily totals per series.

    Days already compacted or rolled up are neither read nor rewritten. A point whose series and day
    already has a total is indistinguishable from a duplicate, so it is moved to ``points_past_retention``.
    """
    expired_days = [
        f.first_day
        for f in tx.folders(POINTS)
        if 0 <= f.first_day < epoch_day(keep_from)
    ]
    if expired_days:
        expired_points = tx.read(POINTS, set(expired_days)).withColumn(
            "day", utc_date("tm")
        )
        if tx.folders(DAILY_POINT_TOTALS, expired_days):
            existing_totals = tx.read(DAILY_POINT_TOTALS, set(expired_days))
            tx.append(
                POINTS_PAST_RETENTION,
                expired_points.join(
                    existing_totals, list(DAILY_POINT_TOTALS.key), "left_semi"
                ),
            )
        totals = expired_points.groupBy(*DAILY_POINT_TOTALS.key).agg(
            F.count("*").alias("points"),
            F.sum(zero_if_null(finite_or_null("energy_abs_kwh"))).alias(
                "energy_abs_kwh"
            ),
            F.every(F.isnull("arrived_at")).alias("all_archived"),
        )
        tx.insert_absent(DAILY_POINT_TOTALS, totals)
        tx.truncate(POINTS, tx.folders(POINTS, expired_days))
    tx.compact(POINTS)


def summarize_storage_by_day(snapshot: Snapshot) -> DataFrame:
    """Summarize stored rows, points and energy per day and storage tier."""
    raw = snapshot.read(POINTS).select(
        utc_date("tm").alias("day"),
        F.lit("raw").alias("tier"),
        F.lit(1).alias("points"),
        zero_if_null(finite_or_null("energy_abs_kwh")).alias("energy_abs_kwh"),
    )
    daily = snapshot.read(DAILY_POINT_TOTALS).withColumn("tier", F.lit("daily"))
    return (
        union_all([raw, daily])
        .groupBy("day", "tier")
        .agg(
            F.count("*").alias("stored_rows"),
            F.sum("points").alias("points"),
            F.sum("energy_abs_kwh").alias("energy_abs_kwh"),
        )
    )


def hourly_rollup(points: DataFrame) -> DataFrame:
    """Aggregate point count, consumed and exported energy, mean voltage and peak power per series and UTC hour."""
    return points.groupBy(*SERIES_KEY, _hour_ms()).agg(
        F.count("*").alias("points"),
        F.sum(consumed_energy_wh() / WH_PER_KWH).alias("drawn_kwh"),
        F.sum(exported_energy_wh() / WH_PER_KWH).alias("fed_kwh"),
        F.avg(finite_or_null("v")).alias("mean_voltage"),
        F.max(F.abs(finite_or_null("v") * finite_or_null("i"))).alias("max_abs_power"),
    )


def roll_up_affected_hours(readings: DataFrame, new_readings: DataFrame) -> DataFrame:
    """Recompute the rollup for each series and hour in ``new_readings``, pruning other time ranges from the scan."""
    affected_keys = materialize_table(
        clean_readings(new_readings)
        .filter(is_valid_epoch_ms("tm"))
        .select(*SERIES_KEY, _hour_ms())
        .distinct()
    )
    time_filter = F.lit(False)
    for first_hour_ms, last_hour_ms in coalesce_intervals(
        HOURLY_ROLLUP.spans_of(affected_keys).values(), most=32
    ):
        time_filter |= F.col("tm").between(first_hour_ms, last_hour_ms + HOUR_MS - 1)
    points = get_dated_points(readings.filter(time_filter)).select("*", _hour_ms())
    return hourly_rollup(
        points.join(affected_keys, list(HOURLY_ROLLUP.key), "left_semi")
    )


def _hour_ms() -> Column:
    return floor_to_multiple("tm", HOUR_MS).alias("hour_ms")


@job
def points_replay_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill the point table: load the archived points, then replay all topics and merge their records.

    Topic points take precedence over archived points. Each step adds only versions that are not
    already stored, so the job is idempotent and can be safely interrupted and rerun.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tx:
        store_archive_points(tx, read_table(spark, source, READINGS))
    with warehouse.transaction() as tx:
        replay_records(tx, Topics(source).read(spark))
    return get_merge_outcomes(warehouse.snapshot())


@job
def points_compact_retain(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = DEFAULT_BILLING_DAY,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Append the archive to the point table, then compact it and roll up expired days into daily totals.

    Late-arriving and revised readings are reflected in their daily totals.
    """
    readings = clean_readings(read_table(spark, source, READINGS)).filter(
        is_valid_epoch_ms("tm")
    )
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tx:
        append_archive(tx, readings)
    with warehouse.transaction() as tx:
        apply_retention(tx, as_of - timedelta(days=retention_days))
    return summarize_storage_by_day(warehouse.snapshot())


@job
def device_hourly_rollup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    refresh_from: date = DEFAULT_REFRESH_DAY,
) -> DataFrame:
    """Incrementally refresh the hourly dashboard table with readings received on or after ``refresh_from``.

    If the table does not exist yet, it is first built from the readings received before that day.
    """
    readings = read_table(spark, source, READINGS)
    is_new = F.col("received_at") >= F.timestamp_millis(F.lit(epoch_ms(refresh_from)))
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tx:
        tx.adopt(
            HOURLY_ROLLUP, hourly_rollup(get_dated_points(readings.filter(~is_new)))
        )
        tx.upsert(
            HOURLY_ROLLUP, roll_up_affected_hours(readings, readings.filter(is_new))
        )
    return warehouse.read(HOURLY_ROLLUP)
