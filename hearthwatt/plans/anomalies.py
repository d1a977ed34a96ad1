"""Detect anomalies in readings and process user-submitted fault reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions import first_matching_reason
from hearthwatt.functions.clock import (
    DAY_MS,
    HOUR_MS,
    utc_epoch_day,
    epoch_ms,
    floor_div,
)
from hearthwatt.functions.measures import HIGH_POWER_W, LOW_VOLTAGE_V
from hearthwatt.jobs import job
from hearthwatt.model import (
    ANOMALIES,
    ANOMALY_KEY,
    ANOMALY_LOG,
    ANOMALY_TYPES,
    BATTERIES,
    DEVICES,
    FILED,
    FROM_SOLAR_DAYS,
    GENERATORS,
    HOMES,
    MAX_SEVERITY,
    MIN_SEVERITY,
    READINGS,
)
from hearthwatt.operators.keys import join_null_safe, anti_join_null_safe
from hearthwatt.operators.skew import join_dimension
from hearthwatt.operators.temporal import (
    count_events_in_intervals,
    join_events_as_of,
    merge_spans,
)
from hearthwatt.plans.points import (
    get_dated_points,
    get_latest_points,
    with_point_fields,
)
from hearthwatt.plans.quarantine import (
    append_or_quarantine,
    filter_by_origin,
    build_quarantine_table,
)
from hearthwatt.plans.solar import (
    DRAIN_SHARE,
    LOW_YIELD_SHARE,
    find_drain_days,
    generator_days,
    find_low_yield_days,
)
from hearthwatt.sources.inputs import read_table, read_tables
from hearthwatt.sources.scratch import materialize_checkpoint
from hearthwatt.sources.table import Table
from hearthwatt.sources.warehouse import Transaction, Warehouse

POWER_SPIKE, LOW_GENERATION, BATTERY_DRAIN, DEVICE_FAILURE, VOLTAGE_DROP = ANOMALY_TYPES

VOLTS_PER_SEVERITY = 3.0
WATTS_PER_SEVERITY = 600.0
SHARE_PER_SEVERITY = 0.1
FAILURE_SEVERITY = 3

LAST_READING_MAX_AGE_MS = DAY_MS
INCIDENT_GAP_MS = HOUR_MS

DETECTED_ANOMALIES = Table(
    "detected_anomalies",
    "anomaly_id bigint, reading_id bigint, home_id string, device_id string, tm bigint, anomaly_type string, "
    "description string, severity int, resolved boolean",
    key=("reading_id", "tm", "anomaly_type"),
    serial="anomaly_id",
    time="tm",
    days_per_folder=30,
)
REJECTED_REPORTS = build_quarantine_table(ANOMALY_LOG)

_READING_TO_REPORT_COLUMNS = {"hogar": "home_id", "id_disp": "device_id"}


def default_description() -> Column:
    """Build the default anomaly description. Returns null if severity is null."""
    return F.concat(
        F.lit("Detected "),
        "anomaly_type",
        F.lit(" with severity "),
        F.col("severity").cast("string"),
    )


def has_valid_severity() -> Column:
    """Return whether ``severity`` is within the valid range, or null if it is null."""
    return F.col("severity").between(MIN_SEVERITY, MAX_SEVERITY)


def _severity(excess: Column, step_size: float) -> Column:
    """Return ``ceil(excess / step_size)`` clamped to the severity range. NaN sorts highest, so it gets the maximum."""
    return F.ceil(
        F.greatest(
            F.least(excess / step_size, F.lit(MAX_SEVERITY)), F.lit(MIN_SEVERITY)
        )
    ).cast("int")


def _with_anomaly_defaults(findings: DataFrame) -> DataFrame:
    return findings.withColumns(
        {"description": default_description(), "resolved": F.lit(False)}
    )


def detect_anomalies(points: DataFrame) -> DataFrame:
    """Return one unresolved anomaly per flag set on a point. Requires the columns from ``with_point_fields``."""
    voltage_deficit = LOW_VOLTAGE_V - F.col("voltage")
    excess_watts = F.col("abs_power") - HIGH_POWER_W
    severities = {
        VOLTAGE_DROP: F.when(
            F.col("low_voltage_flag") == 1,
            _severity(voltage_deficit, VOLTS_PER_SEVERITY),
        ),
        POWER_SPIKE: F.when(
            F.col("high_power_flag") == 1, _severity(excess_watts, WATTS_PER_SEVERITY)
        ),
        DEVICE_FAILURE: F.when(F.col("has_measurements") == 0, FAILURE_SEVERITY),
    }
    rules = F.array(
        *(
            F.struct(F.lit(n).alias("anomaly_type"), s.alias("severity"))
            for n, s in severities.items()
        )
    )
    return (
        points.filter(
            "low_voltage_flag = 1 OR high_power_flag = 1 OR has_measurements = 0"
        )
        .withColumnsRenamed(_READING_TO_REPORT_COLUMNS)
        .select("*", F.inline(rules))
        .filter(F.col("severity").isNotNull())
        .transform(_with_anomaly_defaults)
    )


def detect_solar_anomalies(
    readings: DataFrame, generators: DataFrame, batteries: DataFrame
) -> DataFrame:
    """Return one unresolved anomaly per home, day and type for low generation and battery drain.

    ``detected_at`` is the start of the day. ``device_id`` is null because generators and batteries are not devices.
    """

    def build_anomalies(
        days: DataFrame, anomaly_type: str, excess_share: Column
    ) -> DataFrame:
        return days.select(
            "home_id",
            F.lit(None).cast("string").alias("device_id"),
            F.timestamp_millis(F.unix_date("day").cast("long") * DAY_MS).alias(
                "detected_at"
            ),
            F.lit(anomaly_type).alias("anomaly_type"),
            _severity(F.round(excess_share, 9), SHARE_PER_SEVERITY).alias("severity"),
        )

    shortfall = LOW_YIELD_SHARE - F.try_divide("day_yield", "fleet_median")
    excess_drain = F.try_divide("net_loss_wh", "capacity") - DRAIN_SHARE
    low_yield = build_anomalies(
        find_low_yield_days(generator_days(readings, generators)),
        LOW_GENERATION,
        shortfall,
    )
    drain = build_anomalies(
        find_drain_days(readings, batteries), BATTERY_DRAIN, excess_drain
    )
    return _with_anomaly_defaults(
        low_yield.union(drain)
        .groupBy(*ANOMALY_KEY)
        .agg(F.max("severity").alias("severity"))
    )


def sync_anomalies(
    tx: Transaction, table: Table, existing: DataFrame, detected: DataFrame
) -> None:
    """Sync ``existing``, the rows of ``table`` from earlier runs, with the newly ``detected`` anomalies.

    New anomalies are inserted and stale ones deleted. The rest keep their ids, even if their severity changes.
    """
    if not tx.folders(table):
        tx.append(table, detected)
        return
    detected = tx.cached(detected)
    tx.append(table, anti_join_null_safe(detected, existing, table.key))
    outdated = tx.cached(
        anti_join_null_safe(existing, detected, [*table.key, "severity"])
    )
    if not outdated.isEmpty():
        severities = detected.select(*table.key, "severity", "description")
        updated = join_null_safe(
            outdated.drop("severity", "description"), severities, table.key, "inner"
        )
        tx.upsert(table, updated, removing=outdated)


def group_into_incidents(anomalies: DataFrame, reports: DataFrame) -> DataFrame:
    """Merge anomalies of the same device and type into incidents when they are less than an hour apart.

    The ``reports`` column counts fault reports of that type from the incident's first day through the day after
    it ends. A report matches if it references the device, or the same home with no device.
    """
    device_key = ["home_id", "device_id", "anomaly_type"]
    home_key = ["home_id", "anomaly_type"]
    hourly_spans = anomalies.groupBy(*device_key, floor_div("tm", INCIDENT_GAP_MS)).agg(
        F.min("tm").alias("start_tm"),
        F.max("tm").alias("end_tm"),
        F.count("*").alias("anomalies"),
        F.max("severity").alias("severity"),
    )
    aggregates = F.sum("anomalies").alias("anomalies"), F.max("severity").alias(
        "worst_severity"
    )
    incidents = materialize_checkpoint(
        merge_spans(hourly_spans, device_key, INCIDENT_GAP_MS, *aggregates)
    )

    bounds = ("first_day", "day_after")
    intervals = incidents.withColumns(
        {
            "first_day": utc_epoch_day("start_tm"),
            "day_after": utc_epoch_day("end_tm") + 1,
        }
    )
    dated = reports.withColumn("day", utc_epoch_day(F.unix_millis("detected_at")))
    counted = intervals
    for name, key, df in (
        ("of_device", device_key, dated),
        ("of_home", home_key, dated.filter("device_id IS NULL")),
    ):
        events = df.select("anomaly_id", *key, "day").dropna().distinct()
        counts = count_events_in_intervals(
            intervals, events, key, bounds, "day", bucket_width=32
        )
        counts = counts.select(*key, *bounds, F.col("events").alias(name))
        counted = join_dimension(
            counted,
            counts,
            [*key, *bounds],
            "inner",
            spread_by=["device_id"],
            traffic=intervals,
        )
    return counted.select(
        *incidents.columns, (F.col("of_device") + F.col("of_home")).alias("reports")
    )


def validate_reports(
    reports: DataFrame, homes: DataFrame, devices: DataFrame
) -> DataFrame:
    """Deduplicate fault reports and set a rejection ``reason`` on those that violate anomaly table constraints."""
    enriched = reports.dropDuplicates(["anomaly_id"])
    for parent, key in ((homes, "home_id"), (devices, "device_id")):
        parent_keys = parent.select(key, F.lit(True).alias(f"{key}_known"))
        enriched = join_dimension(
            enriched, parent_keys, [key], spread_by=["anomaly_id"], traffic=reports
        )
    reason = first_matching_reason(
        no_home=F.col("home_id").isNull(),
        no_time=F.col("detected_at").isNull(),
        no_type=F.col("anomaly_type").isNull(),
        severity_range=~has_valid_severity(),
        unknown_home=F.col("home_id_known").isNull(),
        unknown_device=F.col("device_id").isNotNull()
        & F.col("device_id_known").isNull(),
    )
    return enriched.select(*reports.columns, reason.alias("reason"))


def with_report_defaults(reports: DataFrame) -> DataFrame:
    """Fill a null ``resolved`` with false and a null ``description`` with the default description."""
    description = F.coalesce("description", default_description())
    return reports.fillna({"resolved": False}).withColumn("description", description)


def join_latest_readings(reports: DataFrame, readings: DataFrame) -> DataFrame:
    """As-of join each device-level report to the device's latest reading in the 24 hours up to the report."""
    device_key = ["home_id", "device_id"]
    report_times = (
        reports.select(
            "anomaly_id", *device_key, F.unix_millis("detected_at").alias("detected_ms")
        )
        .dropna()
        .distinct()
    )
    events = readings.withColumnsRenamed(_READING_TO_REPORT_COLUMNS).select(
        *device_key, "tm", "reading_id", "v", "i"
    )
    latest = join_events_as_of(
        report_times,
        events,
        device_key,
        "detected_ms",
        ["tm", "reading_id"],
        LAST_READING_MAX_AGE_MS,
    )
    return join_dimension(
        report_times, latest, [*device_key, "detected_ms"], spread_by=["anomaly_id"]
    ).select(
        "anomaly_id",
        *device_key,
        "reading_id",
        (F.col("detected_ms") - F.col("tm")).alias("age_ms"),
        "v",
        "i",
    )


def open_reports(reports: DataFrame) -> DataFrame:
    """Return report counts, highest open severity and oldest open report per home and type with open reports."""
    is_open = ~F.col("resolved").eqNullSafe(True)
    oldest = F.min(F.when(is_open, F.struct("detected_at", "anomaly_id")))
    return (
        reports.dropna(subset=["home_id", "anomaly_type", "detected_at"])
        .dropDuplicates(["anomaly_id", "home_id", "anomaly_type"])
        .groupBy("home_id", "anomaly_type")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(is_open).alias("open_reports"),
            F.max(F.when(is_open & has_valid_severity(), F.col("severity"))).alias(
                "worst_severity"
            ),
            oldest["anomaly_id"].alias("oldest_open_id"),
            oldest["detected_at"].alias("oldest_open_at"),
        )
        .filter(F.col("open_reports") > 0)
    )


@job
def anomalies_from_readings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Record exactly one anomaly for each low voltage, high power and missing measurement.

    When a reading is superseded by a revision, its anomalies are deleted.
    """
    points = with_point_fields(get_latest_points(read_table(spark, source, READINGS)))
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tx:
        sync_anomalies(
            tx,
            DETECTED_ANOMALIES,
            tx.read(DETECTED_ANOMALIES),
            detect_anomalies(points),
        )
    return warehouse.read(DETECTED_ANOMALIES)


@job
def solar_anomalies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    before: date | None = None,
) -> DataFrame:
    """Keep the low-generation and battery-drain anomalies in the anomaly table up to date.

    Pass ``before`` to evaluate only earlier, complete days. Anomalies invalidated by late readings are deleted.
    """
    readings, generators, batteries = read_tables(
        spark, source, READINGS, GENERATORS, BATTERIES
    )
    in_scope = F.col("origin") == FROM_SOLAR_DAYS
    if before:
        readings = readings.filter(F.col("tm") < epoch_ms(before))
        in_scope &= F.unix_millis("detected_at") < epoch_ms(before)
    detected = detect_solar_anomalies(readings, generators, batteries).withColumn(
        "origin", F.lit(FROM_SOLAR_DAYS)
    )
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tx:
        sync_anomalies(tx, ANOMALIES, tx.read(ANOMALIES).filter(in_scope), detected)
    return filter_by_origin(warehouse.read(ANOMALIES), FROM_SOLAR_DAYS).drop(
        "anomaly_id", "device_id"
    )


@job
def anomaly_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Group detected anomalies into incidents, with fault report counts that identify unreported ones."""
    readings, reports = read_tables(spark, source, READINGS, ANOMALY_LOG)
    return group_into_incidents(
        detect_anomalies(with_point_fields(get_dated_points(readings))), reports
    )


@job
def anomaly_log_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append submitted fault reports to the anomaly table with defaults applied, and quarantine invalid ones."""
    validated = validate_reports(
        *read_tables(spark, source, ANOMALY_LOG, HOMES, DEVICES)
    )
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tx:
        append_or_quarantine(
            tx, ANOMALIES, REJECTED_REPORTS, validated, with_report_defaults
        )
    return filter_by_origin(warehouse.read(ANOMALIES), FILED)


@job
def anomaly_last_reading(spark: SparkSession, source: str) -> DataFrame:
    """Join each fault report to its device's latest reading as of the report time."""
    return join_latest_readings(*read_tables(spark, source, ANOMALY_LOG, READINGS))


@job
def anomaly_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Show the service backlog: open fault reports per home and type, with severity and age."""
    return open_reports(read_table(spark, source, ANOMALY_LOG))
