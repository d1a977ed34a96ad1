"""Per-home and fleet-wide energy reports. Days, hours and months are UTC.

Points are pre-aggregated by time bucket before joining or ranking by home. This limits skew, since
the row count of even the largest home is bounded by the number of buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import (
    HALF_HOUR_MS,
    HOUR_MS,
    is_valid_epoch_ms,
    floor_to_multiple,
    utc_date,
    utc_month,
)
from hearthwatt.functions.measures import (
    WH_PER_KWH,
    consumed_energy_wh,
    is_finite,
    absolute_energy_wh,
    zero_if_null,
    round_total,
)
from hearthwatt.jobs import job
from hearthwatt.model import HOMES, READINGS, DEVICE_KEY, TARIFFS, UNKNOWN
from hearthwatt.operators.keys import last_per_key
from hearthwatt.plans.config import BATTERY
from hearthwatt.plans.points import get_dated_points
from hearthwatt.plans.registry import (
    with_sender_columns,
    aggregate_consumption,
    read_supply_units,
    join_points_to_senders,
    with_tariff,
)
from hearthwatt.sources.inputs import read_table, read_tables

TOP_CONSUMERS = 10
CARRY_FORWARD_MS = HOUR_MS

HISTORY_DAYS = 28
MIN_HISTORY_DAYS = 5
MIN_SPREAD_KWH = 1e-6
OUTLIER_Z = 3.0


def compute_daily_balance(readings: DataFrame, supply_units: DataFrame) -> DataFrame:
    """Compute each home's daily consumption, generation, self-consumption, import and export, netted hourly."""
    is_generation = F.col("kind").isNotNull()
    kwh = absolute_energy_wh() / WH_PER_KWH
    consumed, generated = F.col("used"), F.col("made")
    flows = {
        "consumption_kwh": consumed,
        "generation_kwh": generated,
        "self_used_kwh": F.least(consumed, generated),
        "grid_import_kwh": F.greatest(consumed - generated, F.lit(0.0)),
        "grid_export_kwh": F.greatest(generated - consumed, F.lit(0.0)),
    }
    return (
        join_points_to_senders(
            readings.filter(is_valid_epoch_ms("tm")), supply_units, "left"
        )
        .filter(~F.col("kind").eqNullSafe(BATTERY))
        .groupBy("hogar", floor_to_multiple("tm", HOUR_MS).alias("hour_ms"))
        .agg(
            F.sum(F.when(is_generation, 0.0).otherwise(kwh)).alias("used"),
            F.sum(F.when(is_generation, kwh).otherwise(0.0)).alias("made"),
        )
        .groupBy("hogar", utc_date("hour_ms").alias("day"))
        .agg(*(round_total(F.sum(flow), 6).alias(name) for name, flow in flows.items()))
    )


def compute_fleet_subtotals(
    readings: DataFrame, homes: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Aggregate point counts, distinct homes and energy over a cube of month, tariff and device type."""
    dimensions = ("month_start", "tariff_name", "tipo_disp")
    return (
        get_dated_points(readings)
        .groupBy("hogar", utc_month("tm").alias("month_start"), "tipo_disp")
        .agg(
            F.count("*").alias("points"),
            F.sum(absolute_energy_wh() / WH_PER_KWH).alias("kwh"),
        )
        .join(with_sender_columns(with_tariff(homes, tariffs)), "hogar", "left")
        .fillna({"tariff_name": UNKNOWN})
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.sum("points").alias("points"),
            F.count_distinct("hogar").alias("homes"),
            F.sum("kwh").alias("energy_abs_kwh"),
        )
        .select("grouping_level", *dimensions, "points", "homes", "energy_abs_kwh")
    )


def find_top_consumers(
    readings: DataFrame,
    homes: DataFrame,
    tariffs: DataFrame,
    supply_units: DataFrame,
    places: int,
) -> DataFrame:
    """Return the top ``places`` homes by consumption for each tariff and month.

    Spark applies the per-group limit in each task before the shuffle.
    """
    rank_window = Window.partitionBy("tariff_name", "month_start").orderBy(
        F.desc("consumption_kwh"), "home_id"
    )
    return (
        aggregate_consumption(
            utc_month("tm"), readings.filter(is_valid_epoch_ms("tm")), supply_units
        )
        .withColumnsRenamed({"hogar": "home_id", "period": "month_start"})
        .withColumn("consumption_kwh", round_total("kwh", 6))
        .join(with_tariff(homes, tariffs, "inner"), "home_id")
        .select(
            "tariff_name",
            "month_start",
            F.row_number().over(rank_window).alias("place"),
            "home_id",
            "consumption_kwh",
        )
        .filter(F.col("place") <= places)
    )


def compute_peak_demand(readings: DataFrame, supply_units: DataFrame) -> DataFrame:
    """Compute each home's monthly peak half-hour demand and its coincident demand at the fleet peak."""
    demand = (
        join_points_to_senders(
            readings.filter(is_valid_epoch_ms("tm")), supply_units, "left_anti"
        )
        .groupBy("hogar", floor_to_multiple("tm", HALF_HOUR_MS).alias("slot_ms"))
        .agg((F.sum(absolute_energy_wh()) * (HOUR_MS / HALF_HOUR_MS)).alias("watts"))
    )
    month = utc_month("slot_ms").alias("month_start")
    watts = round_total("watts", 3)
    peak = F.max(F.struct(watts.alias("watts"), (-F.col("slot_ms")).alias("earliness")))
    fleet_peaks = (
        demand.groupBy("slot_ms")
        .agg(F.sum("watts").alias("watts"))
        .groupBy(month)
        .agg((-peak["earliness"]).alias("fleet_peak_ms"))
        .select("fleet_peak_ms")
    )
    # Safe to broadcast: one row per month, and the supported date range has only 96,360 months.
    return (
        demand.join(
            F.broadcast(fleet_peaks), F.col("slot_ms") == F.col("fleet_peak_ms"), "left"
        )
        .groupBy("hogar", month)
        .agg(
            peak["watts"].alias("peak_w"),
            (-peak["earliness"]).alias("peak_ms"),
            zero_if_null(
                F.max(F.when(F.col("fleet_peak_ms").isNotNull(), watts))
            ).alias("coincident_w"),
        )
    )


def resample_power(readings: DataFrame) -> DataFrame:
    """Resample each device's power and voltage to a half-hour grid, using its latest point under an hour old."""
    first_grid_ms = floor_to_multiple(F.col("tm") + (HALF_HOUR_MS - 1), HALF_HOUR_MS)
    grid = F.array(
        *(
            first_grid_ms + offset_ms
            for offset_ms in range(0, CARRY_FORWARD_MS, HALF_HOUR_MS)
        )
    )
    candidates = (
        get_dated_points(readings)
        .filter(is_finite("v") & is_finite("i"))
        .select(
            *DEVICE_KEY, F.explode(grid).alias("grid_ms"), "tm", "reading_id", "v", "i"
        )
    )
    return last_per_key(
        candidates, [*DEVICE_KEY, "grid_ms"], ["tm", "reading_id"]
    ).select(
        *DEVICE_KEY,
        "grid_ms",
        (F.col("v") * F.col("i")).alias("power_w"),
        F.col("v").alias("voltage"),
        (F.col("grid_ms") - F.col("tm")).alias("age_ms"),
    )


def aggregate_daily_draw(readings: DataFrame) -> DataFrame:
    """Aggregate ``points`` and ``drawn_kwh`` per home and day. Days without points are omitted."""
    by_home_day = get_dated_points(readings).groupBy(
        "hogar", utc_date("tm").alias("day")
    )
    return by_home_day.agg(
        F.count("*").alias("points"),
        F.sum(consumed_energy_wh() / WH_PER_KWH).alias("drawn_kwh"),
    )


def find_outlier_days(daily_draw: DataFrame) -> DataFrame:
    """Return the days when a home's draw is over three standard deviations from its prior four-week mean."""
    history_window = (
        Window.partitionBy("hogar")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-HISTORY_DAYS, -1)
    )
    return (
        daily_draw.withColumn("drawn_kwh", round_total("drawn_kwh", 6))
        .withColumns(
            {
                "history_days": F.count("*").over(history_window).cast("int"),
                "mean_kwh": F.avg("drawn_kwh").over(history_window),
                "spread": F.stddev_samp("drawn_kwh").over(history_window),
            }
        )
        .filter(
            (F.col("history_days") >= MIN_HISTORY_DAYS)
            & (F.col("spread") > MIN_SPREAD_KWH)
        )
        .withColumn(
            "z_score", F.try_divide(F.col("drawn_kwh") - F.col("mean_kwh"), "spread")
        )
        .filter(F.abs("z_score") > OUTLIER_Z)
        .drop("points", "spread")
    )


@job
def home_daily_balance(spark: SparkSession, source: str) -> DataFrame:
    """Report each home's daily energy balance with the grid, excluding batteries."""
    return compute_daily_balance(
        read_table(spark, source, READINGS), read_supply_units(spark, source)
    )


@job
def fleet_energy_subtotals(spark: SparkSession, source: str) -> DataFrame:
    """Report energy and active homes by month, tariff and device type, with every subtotal."""
    return compute_fleet_subtotals(
        *read_tables(spark, source, READINGS, HOMES, TARIFFS)
    )


@job
def top_consumers(
    spark: SparkSession, source: str, *, places: int = TOP_CONSUMERS
) -> DataFrame:
    """Rank the top homes by consumption for each tariff and month."""
    readings, homes, tariffs = read_tables(spark, source, READINGS, HOMES, TARIFFS)
    return find_top_consumers(
        readings, homes, tariffs, read_supply_units(spark, source), places
    )


@job
def home_peak_demand(spark: SparkSession, source: str) -> DataFrame:
    """Report each home's monthly peak demand and its contribution to the fleet peak."""
    return compute_peak_demand(
        read_table(spark, source, READINGS), read_supply_units(spark, source)
    )


@job
def power_resample(spark: SparkSession, source: str) -> DataFrame:
    """Resample irregular readings to a half-hour grid, forward-filling short gaps."""
    return resample_power(read_table(spark, source, READINGS))


@job
def consumption_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Flag the days when a home's consumption is unusually high or low relative to its recent history."""
    return find_outlier_days(aggregate_daily_draw(read_table(spark, source, READINGS)))
