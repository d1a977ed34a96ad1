"""Solar generator yield, battery state of charge, and daily anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.clock import is_valid_epoch_ms, utc_date
from hearthwatt.functions.measures import (
    consumed_energy_wh,
    exported_energy_wh,
    is_positive,
    absolute_energy_wh,
    net_wh,
    zero_if_null,
    round_total,
)
from hearthwatt.jobs import job
from hearthwatt.model import BATTERIES, GENERATOR_SHADES, GENERATORS, READINGS
from hearthwatt.operators.clamped_sum import with_clamped_sum
from hearthwatt.operators.ordered import compute_medians
from hearthwatt.plans.registry import with_sender_columns, join_points_to_senders
from hearthwatt.sources.inputs import read_table, read_tables
from hearthwatt.sources.scratch import materialize_checkpoint

MIN_GENERATORS_TO_COMPARE = 3
LOW_YIELD_SHARE = 0.5
DRAIN_SHARE = 0.5
INITIAL_CHARGE_SHARE = 0.5


def get_generator_points(readings: DataFrame, generators: DataFrame) -> DataFrame:
    """Join points with a valid timestamp to generators with a valid power rating, keeping all generator columns."""
    valid_generators = with_sender_columns(
        generators.filter(is_positive("max_power")), "generator_id"
    )
    points = join_points_to_senders(
        readings.filter(is_valid_epoch_ms("tm")), valid_generators
    )
    return points.withColumnsRenamed({"id_disp": "generator_id", "hogar": "home_id"})


def generator_days(readings: DataFrame, generators: DataFrame) -> DataFrame:
    """Compute each generator's ``day_yield``, in Wh per rated watt, for every day with readings."""
    return (
        get_generator_points(readings, generators)
        .groupBy("generator_id", utc_date("tm").alias("day"), "home_id")
        .agg((F.sum(absolute_energy_wh()) / F.max("max_power")).alias("day_yield"))
    )


def count_shades(shades: DataFrame) -> DataFrame:
    """Count ``shades`` per generator. Generators without shades are omitted."""
    return shades.groupBy("generator_id").agg(F.count("*").cast("int").alias("shades"))


def aggregate_yield_by_shades(daily_yields: DataFrame, shades: DataFrame) -> DataFrame:
    """Compute the mean daily yield by month and shade count."""
    return (
        daily_yields.join(count_shades(shades), "generator_id", "left")
        .groupBy(
            F.trunc("day", "month").alias("month_start"),
            zero_if_null("shades").alias("shades"),
        )
        .agg(
            F.count_distinct("generator_id").alias("generators"),
            F.count("*").alias("generator_days"),
            F.avg("day_yield").alias("mean_yield"),
        )
    )


def find_low_yield_days(daily_yields: DataFrame) -> DataFrame:
    """Return generator days with a yield below half the fleet's exact median for that day."""
    daily_yields = materialize_checkpoint(daily_yields)
    fleet_medians = compute_medians(
        daily_yields.groupBy("day", "day_yield").count(),
        ["day"],
        "day_yield",
        "fleet_median",
    )
    # Safe to broadcast: one 12-byte row per day, and there are fewer than three million possible dates.
    baselines = F.broadcast(
        fleet_medians.filter(F.col("count") >= MIN_GENERATORS_TO_COMPARE).drop("count")
    )
    low_yield_days = daily_yields.join(baselines, "day").filter(
        F.col("day_yield") < F.col("fleet_median") * LOW_YIELD_SHARE
    )
    return low_yield_days.select(*daily_yields.columns, "fleet_median")


def get_battery_points(readings: DataFrame, batteries: DataFrame) -> DataFrame:
    """Join points to batteries with a valid capacity, keeping all battery columns."""
    points = join_points_to_senders(
        readings,
        with_sender_columns(batteries.filter(is_positive("capacity")), "battery_id"),
    )
    return points.withColumnsRenamed({"id_disp": "battery_id", "hogar": "home_id"})


def compute_state_of_charge(readings: DataFrame, batteries: DataFrame) -> DataFrame:
    """Compute the battery charge after each point, starting at half capacity and clamped to [0, capacity]."""
    points = get_battery_points(readings, batteries)
    points_with_charge = with_clamped_sum(
        points.select(
            "reading_id", "battery_id", "tm", "capacity", net_wh().alias("net_wh")
        ),
        "charge_wh",
        key=["battery_id"],
        order=["tm", "reading_id"],
        change=F.col("net_wh"),
        start=F.col("capacity") * INITIAL_CHARGE_SHARE,
        ceiling=F.col("capacity"),
    )
    return points_with_charge.select(
        "reading_id", "battery_id", "tm", round_total("charge_wh", 3).alias("charge_wh")
    )


def find_drain_days(readings: DataFrame, batteries: DataFrame) -> DataFrame:
    """Return the days on which a battery's net discharge exceeded half its capacity."""
    return (
        get_battery_points(readings.filter(is_valid_epoch_ms("tm")), batteries)
        .groupBy("battery_id", utc_date("tm").alias("day"), "home_id", "capacity")
        .agg(
            F.sum(consumed_energy_wh()).alias("charged_wh"),
            F.sum(exported_energy_wh()).alias("discharged_wh"),
        )
        .withColumn(
            "net_loss_wh", round_total(F.col("discharged_wh") - F.col("charged_wh"), 3)
        )
        .filter(F.col("net_loss_wh") > F.col("capacity") * DRAIN_SHARE)
    )


@job
def generator_yield_by_shades(spark: SparkSession, source: str) -> DataFrame:
    """Report the impact of shading: daily yield per rated watt, by month and shade count."""
    daily_yields = generator_days(*read_tables(spark, source, READINGS, GENERATORS))
    return aggregate_yield_by_shades(
        daily_yields, read_table(spark, source, GENERATOR_SHADES)
    )


@job
def low_generation_days(spark: SparkSession, source: str) -> DataFrame:
    """Find the days on which a generator's yield was below half the fleet median."""
    return find_low_yield_days(
        generator_days(*read_tables(spark, source, READINGS, GENERATORS))
    )


@job
def battery_state_of_charge(spark: SparkSession, source: str) -> DataFrame:
    """Track the energy stored in each battery from its readings."""
    return compute_state_of_charge(*read_tables(spark, source, READINGS, BATTERIES))


@job
def battery_drain_days(spark: SparkSession, source: str) -> DataFrame:
    """Find the days on which a battery's net discharge exceeded half its capacity."""
    return find_drain_days(*read_tables(spark, source, READINGS, BATTERIES)).drop(
        "capacity"
    )
