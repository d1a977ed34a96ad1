"""Per-home streaming aggregations: running billing totals and sliding voltage windows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    DEFAULT_BILLING_DAY,
    HOUR_MS,
    billing_period_start,
    ms_bounds_around,
    utc_date,
)
from hearthwatt.functions.measures import (
    WH_PER_KWH,
    is_finite,
    is_low_voltage,
    absolute_energy_wh,
    zero_if_null,
)
from hearthwatt.jobs import job
from hearthwatt.model import POINT_KEY, READINGS, DEVICE_KEY, SERIES_DDL
from hearthwatt.operators.keys import union_all
from hearthwatt.operators.skew import join_dimension
from hearthwatt.plans.config import BATTERY, GENERATOR
from hearthwatt.plans.points import get_dated_points
from hearthwatt.plans.registry import read_supply_units
from hearthwatt.plans.telemetry import is_accepted
from hearthwatt.sources.inputs import stream_table
from hearthwatt.sources.table import REVISION, Table
from hearthwatt.sources.warehouse import Transaction
from hearthwatt.streaming.runner import CATCH_UP, Pace, run_stream

MAX_LATENESS_MS = 2 * HOUR_MS
WINDOW_LENGTH, WINDOW_STEP = "2 hours", "1 hour"

# Retains every point as it was aggregated, so that a revision can retract it no matter how late it arrives.
ENERGY_POINTS = Table(
    "energy_points",
    f"{SERIES_DDL}, tm bigint, reading_id bigint, e double, kind string",
    key=POINT_KEY,
    time="tm",
    version=("reading_id",),
)
# Totals are decimals so that retractions are exact. Values that would overflow are summed separately as doubles.
PERIOD_ENERGY = Table(
    "period_energy",
    "hogar string, period_start date, points bigint, consumption_kwh decimal(38,18), generation_kwh decimal(38,18), "
    "outsize_consumption_kwh double, outsize_generation_kwh double, revision bigint",
    key=("hogar", "period_start"),
    time="period_start",
    version=(REVISION,),
)
_ENERGY_COLUMNS = ("consumption_kwh", "generation_kwh")

TIMELY_READINGS = Table(
    "timely_readings",
    "reading_id bigint, hogar string, tm bigint, v double",
    key=("reading_id",),
    time="tm",
)
UNTIMELY_READINGS = Table(
    "untimely_readings", READINGS.ddl, READINGS.key, time="received_at"
)
# Each batch appends the windows it changed. The reading count never decreases, so it serves as the version column.
VOLTAGE_WINDOWS = Table(
    "voltage_windows",
    "hogar string, window_start_ms bigint, readings bigint, low_readings bigint, min_voltage double, "
    "mean_voltage double, voltage_sum double",
    key=("hogar", "window_start_ms"),
    time="window_start_ms",
    version=("readings",),
)


def _energy_deltas(points: DataFrame, sign: int, billing_day: date) -> DataFrame:
    """Return each point's signed delta to the totals for its home and 30-day period, excluding batteries."""
    kwh = sign * absolute_energy_wh() / WH_PER_KWH
    decimal_kwh = kwh.try_cast("decimal(27,18)")
    roles = dict(
        zip(_ENERGY_COLUMNS, (F.col("kind").isNull(), F.col("kind") == GENERATOR))
    )
    return points.filter(~F.col("kind").eqNullSafe(BATTERY)).select(
        "hogar",
        billing_period_start(utc_date("tm"), billing_day).alias("period_start"),
        F.lit(sign).alias("points"),
        *(
            F.when(has_role, decimal_kwh).alias(name)
            for name, has_role in roles.items()
        ),
        *(
            F.when(has_role & decimal_kwh.isNull(), kwh).alias(f"outsize_{name}")
            for name, has_role in roles.items()
        ),
    )


def _sum_period_totals(*dfs: DataFrame) -> DataFrame:
    sum_cols = (
        "points",
        *_ENERGY_COLUMNS,
        *(f"outsize_{name}" for name in _ENERGY_COLUMNS),
    )
    return (
        union_all(dfs)
        .groupBy(*PERIOD_ENERGY.key)
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in sum_cols))
    )


def _update_totals(
    tx: Transaction, batch: DataFrame, supply_units: DataFrame, billing_day: date
) -> None:
    """Add the batch's new and revised points to the totals and retract the points they supersede."""
    incoming = tx.cached(get_dated_points(batch))
    existing = tx.cached(tx.current(ENERGY_POINTS, incoming))
    joined = incoming.join(
        existing.select(*POINT_KEY, F.col("reading_id").alias("old_id")),
        list(POINT_KEY),
        "left",
    )
    newer = joined.filter("old_id IS NULL OR old_id < reading_id")
    upserts = tx.cached(
        join_dimension(
            newer, supply_units, DEVICE_KEY, spread_by=["reading_id"], traffic=incoming
        )
    )
    superseded = existing.join(upserts, list(POINT_KEY), "left_semi")
    deltas = tx.cached(
        _sum_period_totals(
            _energy_deltas(upserts, 1, billing_day),
            _energy_deltas(superseded, -1, billing_day),
        )
    )
    tx.append(ENERGY_POINTS, upserts)
    tx.append(
        PERIOD_ENERGY, _sum_period_totals(deltas, tx.current(PERIOD_ENERGY, deltas))
    )


def merge_window_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates for the same home and window."""
    return partial_aggregates.groupBy(*VOLTAGE_WINDOWS.key).agg(
        F.sum("readings").alias("readings"),
        F.sum("low_readings").alias("low_readings"),
        F.min("min_voltage").alias("min_voltage"),
        (F.sum("voltage_sum") / F.sum("readings")).alias("mean_voltage"),
        F.sum("voltage_sum").alias("voltage_sum"),
    )


def voltage_windows(readings: DataFrame) -> DataFrame:
    """Aggregate voltage per home over two-hour sliding windows that start every hour on the hour."""
    windowed = readings.withColumn(
        "window", F.window(F.timestamp_millis("tm"), WINDOW_LENGTH, WINDOW_STEP)
    )
    return merge_window_aggregates(
        windowed.select(
            "hogar",
            F.unix_millis("window.start").alias("window_start_ms"),
            F.lit(1).alias("readings"),
            is_low_voltage().cast("int").alias("low_readings"),
            F.col("v").alias("min_voltage"),
            F.col("v").alias("voltage_sum"),
        )
    )


def _update_windows(tx: Transaction, batch: DataFrame, _: int) -> None:
    """Merge the batch's new on-time readings into their window aggregates."""
    is_timely = F.col("tm").between(*ms_bounds_around("received_at", MAX_LATENESS_MS))
    tx.insert_absent(
        TIMELY_READINGS, TIMELY_READINGS.conform(batch.filter(is_timely)).distinct()
    )
    tx.insert_absent(
        UNTIMELY_READINGS, batch.filter(~is_timely).dropDuplicates(["reading_id"])
    )
    windows = voltage_windows(tx.appended(TIMELY_READINGS))
    if tx.folders(VOLTAGE_WINDOWS):
        windows = tx.cached(windows)
        windows = merge_window_aggregates(
            union_all([windows, tx.current(VOLTAGE_WINDOWS, windows)])
        )
    tx.append(VOLTAGE_WINDOWS, windows)


@job
def stream_energy_by_home(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    billing_day: date = DEFAULT_BILLING_DAY,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain running consumption and generation totals per home and billing period."""

    def process_batch(tx: Transaction, batch: DataFrame, _: int) -> None:
        _update_totals(tx, batch, read_supply_units(spark, source), billing_day)

    readings = stream_table(spark, source, READINGS, pace.bytes_per_batch).select(
        *POINT_KEY, "reading_id", "e"
    )
    totals = run_stream("energy_by_home", readings, target, process_batch, pace).read(
        PERIOD_ENERGY
    )
    energy_cols = (
        (F.col(name) + F.col(f"outsize_{name}")).alias(name) for name in _ENERGY_COLUMNS
    )
    return totals.select(*PERIOD_ENERGY.key, "points", *energy_cols)


@job
def stream_sliding_voltage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Monitor each home's voltage over two-hour sliding windows.

    Readings received more than two hours before or after their event time are quarantined. Unlike a
    watermark, this check depends only on the reading itself, so a replay produces the same windows.
    """
    readings = stream_table(spark, source, READINGS, pace.bytes_per_batch).filter(
        is_accepted() & is_finite("v")
    )
    tables = run_stream("sliding_voltage", readings, target, _update_windows, pace)
    return tables.read(VOLTAGE_WINDOWS).drop("voltage_sum")
