"""Queries on the stored registry of homes and equipment, and its joins with telemetry.

Readings are matched to equipment on both device id and home id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions import first_matching_reason
from hearthwatt.functions.clock import DAY_MS, DEFAULT_BILLING_DAY, epoch_ms
from hearthwatt.functions.measures import WH_PER_KWH, absolute_energy_wh, zero_if_null
from hearthwatt.jobs import job
from hearthwatt.model import (
    BATTERIES,
    DEVICES,
    GENERATORS,
    HOMES,
    READINGS,
    REGISTRY_TABLES,
    DEVICE_KEY,
    TARIFFS,
)
from hearthwatt.operators.keys import first_per_key, union_all
from hearthwatt.operators.skew import (
    count_key_frequencies,
    can_broadcast,
    join_dimension,
)
from hearthwatt.plans.config import BATTERY, DEVICE, GENERATOR
from hearthwatt.plans.points import get_latest_points
from hearthwatt.plans.telemetry import is_accepted
from hearthwatt.sources.inputs import read_tables
from hearthwatt.sources.scratch import materialize_table

SILENT_AFTER_DAYS = 30

EQUIPMENT_TABLES = {DEVICE: DEVICES, GENERATOR: GENERATORS, BATTERY: BATTERIES}
# Maps announcement columns to the corresponding columns of each equipment table.
EQUIPMENT_COLUMNS = {
    DEVICE: {"item_id": "device_id", "label": "device_type", "amount": "max_power"},
    GENERATOR: {"item_id": "generator_id", "amount": "max_power"},
    BATTERY: {"item_id": "battery_id", "amount": "capacity"},
}


def stored_equipment(**tables: DataFrame) -> DataFrame:
    """Union the equipment tables, keyed by kind, into one DataFrame with the announcement column names."""
    return union_all(
        df.select(
            F.lit(kind).alias("kind"),
            "home_id",
            *(
                F.col(source_column).alias(name)
                for name, source_column in EQUIPMENT_COLUMNS[kind].items()
            ),
        )
        for kind, df in tables.items()
    )


def with_sender_columns(equipment: DataFrame, id_column: str = "item_id") -> DataFrame:
    """Rename the home and equipment id columns to match the join keys of the readings."""
    return equipment.withColumnsRenamed({"home_id": "hogar", id_column: "id_disp"})


def join_points_to_senders(
    readings: DataFrame, senders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the latest points in ``readings`` to ``senders``, handling skew from high-volume senders."""
    points = get_latest_points(_prefilter_readings(readings, senders, how))
    return join_dimension(
        points, senders, DEVICE_KEY, how, spread_by=["reading_id"], traffic=readings
    )


def _prefilter_readings(readings: DataFrame, senders: DataFrame, how: str) -> DataFrame:
    """Drop the readings that a later join with ``senders`` would drop, if this needs no shuffle."""
    if how == "left" or not can_broadcast(senders):
        return readings
    return readings.join(
        F.broadcast(senders), list(DEVICE_KEY), "left_semi" if how == "inner" else how
    )


def build_supply_units(generators: DataFrame, batteries: DataFrame) -> DataFrame:
    """Return generator and battery senders with their ``kind``. A sender that is both counts as a generator."""
    units = with_sender_columns(
        stored_equipment(generator=generators, battery=batteries)
    )
    kind = F.when(F.bool_or(F.col("kind") == GENERATOR), GENERATOR).otherwise(BATTERY)
    return units.groupBy(*DEVICE_KEY).agg(kind.alias("kind"))


def aggregate_consumption(
    period: Column, readings: DataFrame, supply_units: DataFrame
) -> DataFrame:
    """Aggregate ``points`` and ``kwh`` per home and ``period``, excluding senders in ``supply_units``.

    Points are pre-aggregated, so the join processes one row per sender and period.
    """
    return (
        get_latest_points(_prefilter_readings(readings, supply_units, "left_anti"))
        .groupBy(*DEVICE_KEY, period.alias("period"))
        .agg(
            F.count("*").alias("points"),
            F.sum(absolute_energy_wh() / WH_PER_KWH).alias("kwh"),
        )
        .join(supply_units, list(DEVICE_KEY), "left_anti")
        .groupBy("hogar", "period")
        .agg(F.sum("points").alias("points"), F.sum("kwh").alias("kwh"))
    )


def with_tariff(homes: DataFrame, tariffs: DataFrame, how: str = "left") -> DataFrame:
    """Add ``tariff_name`` and ``price_per_kwh`` to rows with a ``home_id`` and a ``tariff_id``."""
    prices = tariffs.select("tariff_id", "tariff_name", "price_per_kwh")
    return join_dimension(homes, prices, ["tariff_id"], how, spread_by=["home_id"])


def build_home_inventory(
    tariffs: DataFrame,
    homes: DataFrame,
    devices: DataFrame,
    generators: DataFrame,
    batteries: DataFrame,
    shades: DataFrame,
) -> DataFrame:
    """Return one row per home with its tariff and equipment.

    The ``device_ids`` array grows with the home's device count. Spark prunes its aggregation
    if the column is not selected.
    """
    devices_by_home = devices.groupBy("home_id").agg(
        F.count("*").alias("devices"),
        F.sort_array(F.collect_list("device_id")).alias("device_ids"),
    )
    shade_counts = shades.groupBy("generator_id").agg(F.count("*").alias("shades"))
    generator_by_home = first_per_key(
        generators.join(shade_counts, "generator_id", "left"),
        ["home_id"],
        ["generator_id"],
    )
    battery_by_home = first_per_key(batteries, ["home_id"], ["battery_id"])
    return (
        with_tariff(homes, tariffs)
        .join(devices_by_home, "home_id", "left")
        .join(generator_by_home, "home_id", "left")
        .join(battery_by_home, "home_id", "left")
        .select(
            "home_id",
            "tariff_name",
            "price_per_kwh",
            zero_if_null("devices").alias("devices"),
            F.coalesce("device_ids", F.array()).alias("device_ids"),
            F.col("generator_id").isNotNull().alias("has_generator"),
            F.col("max_power").alias("generator_power"),
            F.col("capacity").alias("battery_capacity"),
            zero_if_null("shades").alias("shades"),
        )
    )


def enrich_points(
    readings: DataFrame, homes: DataFrame, tariffs: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Enrich each point with its sender's role and rating, its home's tariff and its energy cost."""
    kind = F.col("kind")
    precedence = F.array_position(F.lit([GENERATOR, BATTERY, DEVICE]), kind)
    senders = first_per_key(
        with_sender_columns(equipment).withColumn("precedence", precedence),
        DEVICE_KEY,
        ["precedence"],
    )
    home_tariffs = with_sender_columns(
        materialize_table(with_tariff(homes, tariffs, "inner"))
    )
    key_frequencies = count_key_frequencies(readings, DEVICE_KEY)
    if not (can_broadcast(senders) or can_broadcast(home_tariffs)):
        key_frequencies = materialize_table(key_frequencies)
    points = join_dimension(
        get_latest_points(readings),
        senders,
        DEVICE_KEY,
        spread_by=["reading_id"],
        traffic=key_frequencies,
    )
    energy_kwh = absolute_energy_wh() / WH_PER_KWH
    is_consumer = kind.isNull() | (kind == DEVICE)
    return join_dimension(
        points,
        home_tariffs,
        ["hogar"],
        spread_by=["reading_id"],
        traffic=key_frequencies,
    ).select(
        "reading_id",
        *DEVICE_KEY,
        "tm",
        F.when(kind == DEVICE, "load")
        .otherwise(F.coalesce(kind, F.lit("unregistered")))
        .alias("unit_role"),
        F.col("label").alias("device_type"),
        F.col("amount").alias("rating"),
        "tariff_name",
        energy_kwh.alias("energy_abs_kwh"),
        F.when(is_consumer, energy_kwh * F.col("price_per_kwh")).alias("gross_cost"),
    )


def find_unknown_senders(
    readings: DataFrame, homes: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Find senders whose home or id is not registered, or whose id is registered only under other homes."""
    senders = sender_stats = materialize_table(
        readings.filter(is_accepted())
        .groupBy(*DEVICE_KEY)
        .agg(
            F.count_distinct("reading_id").alias("readings"),
            F.min("tm").alias("first_tm"),
            F.max("tm").alias("last_tm"),
        )
    )
    # The collected set is bounded: an id has at most one owner in each of the three equipment tables.
    owners = (
        with_sender_columns(equipment)
        .groupBy("id_disp")
        .agg(F.collect_set("hogar").alias("owners"))
    )
    mismatch_reason = first_matching_reason(
        unknown_home=F.col("tariff_id").isNull(),
        unknown_device=F.col("owners").isNull(),
        other_home=~F.array_contains("owners", F.col("hogar")),
    )
    for dimension, join_key in (
        (with_sender_columns(homes), "hogar"),
        (owners, "id_disp"),
    ):
        senders = join_dimension(
            senders, dimension, [join_key], spread_by=DEVICE_KEY, traffic=sender_stats
        )
    return senders.select(
        *DEVICE_KEY, mismatch_reason.alias("problem"), "readings", "first_tm", "last_tm"
    ).dropna(subset="problem")


def match_unknown_senders(
    unknown_senders: DataFrame, equipment: DataFrame
) -> DataFrame:
    """Return unknown senders that match exactly one equipment row, ignoring case and surrounding spaces."""

    def normalize_key(*columns: str) -> Column:
        return F.array(*(F.lower(F.trim(name)) for name in columns)).alias("folded")

    unambiguous_equipment = (
        equipment.groupBy(normalize_key("home_id", "item_id"))
        .agg(
            F.count("*").alias("matches"),
            F.min(F.struct("kind", "home_id", "item_id")).alias("match"),
        )
        .filter(F.col("matches") == 1)
        .select("folded", "match.*")
    )
    return (
        unknown_senders.select(*DEVICE_KEY, "readings", normalize_key(*DEVICE_KEY))
        .join(unambiguous_equipment, "folded")
        .filter("hogar <> home_id OR id_disp <> item_id")
        .select(
            *DEVICE_KEY,
            "readings",
            "kind",
            "home_id",
            F.col("item_id").alias("equipment_id"),
        )
    )


def find_silent_equipment(
    readings: DataFrame, equipment: DataFrame, as_of: date
) -> DataFrame:
    """Find equipment with no readings before ``as_of``, or none in the preceding 30 days."""
    last_seen = (
        readings.filter(F.col("tm") < epoch_ms(as_of))
        .groupBy(F.col("hogar").alias("home_id"), F.col("id_disp").alias("item_id"))
        .agg(F.max("tm").alias("last_tm"))
    )
    status = first_matching_reason(
        never=F.col("last_tm").isNull(),
        silent=F.col("last_tm") < epoch_ms(as_of) - SILENT_AFTER_DAYS * DAY_MS,
    )
    return (
        equipment.join(last_seen, ["home_id", "item_id"], "left")
        .select(
            "kind",
            F.col("item_id").alias("equipment_id"),
            "home_id",
            "last_tm",
            status.alias("status"),
        )
        .dropna(subset="status")
    )


def read_equipment(spark: SparkSession, source: str) -> DataFrame:
    """Read all three equipment tables from ``source`` and combine them with :func:`stored_equipment`."""
    return stored_equipment(
        **dict(
            zip(
                EQUIPMENT_TABLES, read_tables(spark, source, *EQUIPMENT_TABLES.values())
            )
        )
    )


def read_supply_units(spark: SparkSession, source: str) -> DataFrame:
    """Read the generators and batteries from ``source`` and combine them with :func:`build_supply_units`."""
    return build_supply_units(*read_tables(spark, source, GENERATORS, BATTERIES))


@job
def home_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Return one record per home with its tariff, price, devices, generator, battery and shades."""
    return build_home_inventory(*read_tables(spark, source, *REGISTRY_TABLES))


@job
def points_enriched(spark: SparkSession, source: str) -> DataFrame:
    """Enrich every point with its role, registered type, rating, tariff and cost."""
    return enrich_points(
        *read_tables(spark, source, READINGS, HOMES, TARIFFS),
        read_equipment(spark, source),
    )


@job
def unregistered_devices(spark: SparkSession, source: str) -> DataFrame:
    """Find senders that are missing from the registry or registered under another home."""
    return find_unknown_senders(
        *read_tables(spark, source, READINGS, HOMES), read_equipment(spark, source)
    )


@job
def sender_id_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Identify the registered equipment for senders whose ids are padded or in the wrong case.

    Ids are matched exactly everywhere else, so these senders are billed incorrectly until their ids are fixed.
    """
    equipment = read_equipment(spark, source)
    return match_unknown_senders(
        find_unknown_senders(*read_tables(spark, source, READINGS, HOMES), equipment),
        equipment,
    )


@job
def silent_devices(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_BILLING_DAY
) -> DataFrame:
    """List registered equipment that has never reported or has not reported for 30 days."""
    return find_silent_equipment(
        *read_tables(spark, source, READINGS), read_equipment(spark, source), as_of
    )
