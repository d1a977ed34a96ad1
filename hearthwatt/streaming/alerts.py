"""Streaming jobs that raise alerts from readings and confirm anomaly reports against readings."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.clock import HOUR_MS, ms_bounds_around, floor_div
from hearthwatt.functions.measures import (
    finite_or_null,
    is_finite,
    is_high_power,
    is_low_voltage,
    is_positive,
    power_w,
)
from hearthwatt.jobs import job
from hearthwatt.model import ANOMALY_LOG, DEVICES, READINGS, DEVICE_KEY
from hearthwatt.operators.keys import first_per_key, union_all
from hearthwatt.operators.skew import join_dimension
from hearthwatt.operators.spacing import throttle_events
from hearthwatt.operators.temporal import count_events_in_intervals
from hearthwatt.plans.anomalies import POWER_SPIKE, VOLTAGE_DROP
from hearthwatt.plans.registry import with_sender_columns
from hearthwatt.plans.telemetry import is_accepted
from hearthwatt.sources.inputs import read_table, stream_table
from hearthwatt.sources.table import Table
from hearthwatt.sources.warehouse import Transaction
from hearthwatt.streaming.runner import CATCH_UP, Pace, run_stream, run_stream_in_order

ALERT_COOLDOWN_US = 6 * HOUR_MS * 1000
EVIDENCE_WINDOW_MS = HOUR_MS

OVERLOAD_ALERTS = Table(
    "overload_alerts",
    "reading_id bigint, home_id string, device_id string, device_type string, tm bigint, abs_power double, "
    "max_power double, overload_ratio double",
    key=("reading_id",),
    time="tm",
)
SUPPLY_ALERTS = Table(
    "supply_alerts",
    "reading_id bigint, anomaly_type string, hogar string, id_disp string, received_at timestamp",
    key=("reading_id", "anomaly_type"),
    time="received_at",
)
LATE_TRIGGERS = Table(
    "late_triggers",
    f"{SUPPLY_ALERTS.ddl}, reason string",
    SUPPLY_ALERTS.key,
    time="received_at",
)
FAULT_EVIDENCE = Table(
    "fault_evidence",
    "reading_id bigint, home_id string, anomaly_type string, tm bigint",
    key=("reading_id", "anomaly_type"),
    time="tm",
)
# A report's evidence count never decreases, so it serves as the version column.
REPORT_VERDICTS = Table(
    "report_verdicts",
    "anomaly_id bigint, home_id string, anomaly_type string, evidence_readings bigint, first_tm bigint, "
    "confirmed boolean, detected_at timestamp",
    key=("anomaly_id",),
    time="detected_at",
    version=("evidence_readings",),
)


def detect_overloads(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the distinct readings in which a registered device's measured power exceeds its rating."""
    rated_devices = with_sender_columns(
        devices.filter(is_positive("max_power")), "device_id"
    )
    valid_readings = readings.filter(is_accepted() & is_finite("v") & is_finite("i"))
    return (
        join_dimension(
            valid_readings, rated_devices, DEVICE_KEY, "inner", spread_by=["reading_id"]
        )
        .withColumn("abs_power", F.abs(power_w()))
        .filter(F.col("abs_power") > F.col("max_power"))
        .withColumn("overload_ratio", F.col("abs_power") / F.col("max_power"))
        .withColumnsRenamed({"hogar": "home_id", "id_disp": "device_id"})
        .transform(OVERLOAD_ALERTS.conform)
        .distinct()
    )


def explode_anomaly_types(readings: DataFrame) -> DataFrame:
    """Return one row per accepted reading and matching ``anomaly_type`` (zero to two rows per reading)."""
    anomaly_types = F.array(
        F.when(is_low_voltage(), VOLTAGE_DROP), F.when(is_high_power(), POWER_SPIKE)
    )
    anomalous_readings = readings.filter(
        is_accepted() & (is_low_voltage() | is_high_power())
    )
    return anomalous_readings.withColumn(
        "anomaly_type", F.explode(anomaly_types)
    ).dropna(subset="anomaly_type")


def report_verdicts(reports: DataFrame, evidence: DataFrame) -> DataFrame:
    """Evaluate each report against the ``evidence`` for its home and type within an hour before or after it."""
    key = ["home_id", "anomaly_type"]
    bounds = ("from_tm", "to_tm")
    intervals = reports.withColumns(
        dict(zip(bounds, ms_bounds_around("detected_at", EVIDENCE_WINDOW_MS)))
    )
    evidence_counts = count_events_in_intervals(
        intervals, evidence, key, bounds, "tm", EVIDENCE_WINDOW_MS
    )
    return join_dimension(
        intervals, evidence_counts, [*key, *bounds], "inner", spread_by=["anomaly_id"]
    ).select(
        *reports.columns,
        F.col("events").alias("evidence_readings"),
        F.col("first_time").alias("first_tm"),
        (F.col("events") > 0).alias("confirmed"),
    )


def _include_adjacent_days(days: Collection[int]) -> set[int]:
    return {day + offset for day in days for offset in (-1, 0, 1)}


def _explode_adjacent_slots(time_col: Column, slot_width: int) -> Column:
    """Explode a time into three rows: its time slot, the previous slot and the next slot."""
    slot = floor_div(time_col, slot_width)
    return F.explode(F.array(slot - 1, slot, slot + 1)).alias("slot")


def _raise_alerts(tx: Transaction, arrived: DataFrame) -> None:
    """Raise alerts for triggers that have no alert within the cooldown, using the alert table as state."""
    key = ["hogar", "anomaly_type"]
    at_us = F.unix_micros("received_at")
    triggers = tx.cached(
        first_per_key(
            arrived.withColumn("at_us", at_us), [*key, "at_us"], ["reading_id"]
        )
    )
    if tx.folders(SUPPLY_ALERTS):
        existing_alerts = tx.read(
            SUPPLY_ALERTS, _include_adjacent_days(SUPPLY_ALERTS.days_of(triggers))
        )
        # Alerts are at least one cooldown apart, so each slot collects at most three.
        alert_slots = existing_alerts.select(
            *key, "received_at", _explode_adjacent_slots(at_us, ALERT_COOLDOWN_US)
        )
        alerts_by_slot = alert_slots.groupBy(*key, "slot").agg(
            F.collect_list(at_us).alias("alerts")
        )
        candidates = triggers.withColumn("slot", floor_div(at_us, ALERT_COOLDOWN_US))
        candidates = join_dimension(
            candidates, alerts_by_slot, [*key, "slot"], spread_by=["at_us"]
        )
        follows_alert, precedes_alert = (
            F.exists(
                "alerts",
                lambda alert: (sign * (at_us - alert)).between(
                    0, ALERT_COOLDOWN_US - 1
                ),
            ).eqNullSafe(True)
            for sign in (1, -1)
        )
        unsuppressed = tx.cached(
            candidates.filter(~follows_alert).select(
                *triggers.columns, precedes_alert.alias("late")
            )
        )
        tx.insert_absent(
            LATE_TRIGGERS,
            unsuppressed.filter("late").withColumn(
                "reason", F.lit("behind_raised_alert")
            ),
        )
        triggers = unsuppressed.filter("NOT late").drop("late")
    tx.append(SUPPLY_ALERTS, throttle_events(triggers, key, "at_us", ALERT_COOLDOWN_US))


def _prefilter_by_evidence_window(
    df: DataFrame, time_col: Column, other_df: DataFrame, other_time_col: Column
) -> DataFrame:
    """Keep the rows that may be within the evidence window of an ``other_df`` row with the same home and type."""
    key = ["home_id", "anomaly_type"]
    candidate_slots = other_df.select(
        *key, _explode_adjacent_slots(other_time_col, EVIDENCE_WINDOW_MS)
    ).distinct()
    with_slot = df.withColumn("slot", floor_div(time_col, EVIDENCE_WINDOW_MS))
    return join_dimension(
        with_slot, candidate_slots, [*key, "slot"], "left_semi", spread_by=df.columns
    ).select(*df.columns)


def _confirm_reports(tx: Transaction, batch: DataFrame, _: int) -> None:
    """Evaluate the batch's reports and re-evaluate the stored reports that new evidence may affect."""
    batch = tx.cached(batch.distinct())
    columns = ["anomaly_id", "home_id", "anomaly_type", "detected_at"]
    detected_ms = F.unix_millis("detected_at")
    reports = batch.dropna(subset="anomaly_id").select(*columns)
    new_evidence = evidence = tx.absent(
        FAULT_EVIDENCE, FAULT_EVIDENCE.conform(batch.dropna(subset="reading_id"))
    )
    if tx.folders(REPORT_VERDICTS):
        existing = tx.versions(
            REPORT_VERDICTS,
            _include_adjacent_days(FAULT_EVIDENCE.days_of(tx.cached(new_evidence))),
        )
        affected_reports = _prefilter_by_evidence_window(
            existing.select(*columns), detected_ms, new_evidence, F.col("tm")
        )
        reports = tx.cached(reports.union(affected_reports).distinct())
    if tx.folders(FAULT_EVIDENCE):
        existing = tx.read(
            FAULT_EVIDENCE, _include_adjacent_days(REPORT_VERDICTS.days_of(reports))
        )
        evidence = union_all(
            [
                new_evidence,
                _prefilter_by_evidence_window(
                    existing, F.col("tm"), reports, detected_ms
                ),
            ]
        )
    tx.append(FAULT_EVIDENCE, new_evidence)
    tx.append(REPORT_VERDICTS, report_verdicts(reports, evidence))


@job
def stream_overload_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Raise one alert for each reading in which a device draws more than its registered maximum."""

    def append_alerts(tx: Transaction, batch: DataFrame, _: int) -> None:
        tx.insert_absent(
            OVERLOAD_ALERTS, detect_overloads(batch, read_table(spark, source, DEVICES))
        )

    readings = stream_table(spark, source, READINGS, pace.bytes_per_batch).select(
        "reading_id", *DEVICE_KEY, "tm", "v", "i"
    )
    return run_stream("overload_alerts", readings, target, append_alerts, pace).read(
        OVERLOAD_ALERTS
    )


@job
def stream_alert_throttle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Raise low-voltage and high-power alerts, at most one per home and type every six hours.

    The backlog is processed in ``received_at`` order, regardless of file order. Alerts cannot be retracted,
    so a late trigger that precedes an existing alert by less than six hours goes to ``late_triggers``.
    """
    triggers = SUPPLY_ALERTS.conform(
        explode_anomaly_types(
            stream_table(spark, source, READINGS, pace.bytes_per_batch)
        )
    )
    return run_stream_in_order(
        "alert_throttle", triggers, target, _raise_alerts, pace
    ).read(SUPPLY_ALERTS)


@job
def stream_anomaly_confirmation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Confirm voltage drop and power spike reports against readings, regardless of which arrives first."""
    readings, reports = (
        stream_table(spark, source, table, pace.bytes_per_batch)
        for table in (READINGS, ANOMALY_LOG)
    )
    evidence = explode_anomaly_types(
        readings.withColumns({"v": finite_or_null("v"), "i": finite_or_null("i")})
    )
    verifiable_reports = reports.filter(
        F.col("anomaly_type").isin(VOLTAGE_DROP, POWER_SPIKE)
    )
    combined = union_all(
        [
            FAULT_EVIDENCE.conform(evidence.withColumnRenamed("hogar", "home_id")),
            verifiable_reports.select(
                "anomaly_id", "home_id", "anomaly_type", "detected_at"
            ).dropna(),
        ]
    )
    tables = run_stream(
        "anomaly_confirmation", combined, target, _confirm_reports, pace
    )
    return tables.read(REPORT_VERDICTS).drop("detected_at")
