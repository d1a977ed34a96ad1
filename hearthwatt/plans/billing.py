"""Billing for 30-day periods. Homes pay their tariff price for net grid import; export is not credited."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions import first_matching_reason
from hearthwatt.functions.clock import (
    BILLING_PERIOD_DAYS,
    DEFAULT_BILLING_DAY,
    billing_period_start,
    epoch_ms,
    utc_date,
)
from hearthwatt.functions.measures import finite_or_null, is_finite, zero_if_null
from hearthwatt.functions.money import (
    OUT_OF_RANGE,
    billable_kwh,
    cost,
    to_decimal_kwh,
    compute_excess_kwh,
)
from hearthwatt.jobs import job
from hearthwatt.model import (
    BILL_DRAFTS,
    BILL_KEY,
    ENERGY_BILLS,
    FILED,
    FROM_READINGS,
    GENERATORS,
    HOMES,
    POINT_KEY,
    READINGS,
    DEVICE_KEY,
    TARIFFS,
)
from hearthwatt.operators.ordered import with_range_blocks, with_row_number
from hearthwatt.operators.skew import join_dimension, with_group_aggregates
from hearthwatt.plans.config import GENERATOR
from hearthwatt.plans.points import get_latest_points
from hearthwatt.plans.quarantine import (
    append_or_quarantine,
    filter_by_origin,
    build_quarantine_table,
)
from hearthwatt.plans.registry import read_supply_units, with_tariff
from hearthwatt.plans.telemetry import clean_readings
from hearthwatt.sources.inputs import read_table, read_tables
from hearthwatt.sources.scratch import materialize_checkpoint, materialize_table
from hearthwatt.sources.table import Table
from hearthwatt.sources.warehouse import Transaction, Warehouse

PERIODS_PER_RUN = 6
REJECTED_DRAFTS = build_quarantine_table(BILL_DRAFTS)
REJECTED_BILLS = Table(
    "refused_bills",
    "home_id string, billing_period_start date, reason string",
    BILL_KEY,
)


def get_period_starts(billing_day: date) -> list[date]:
    """Return the start dates of the periods in a billing run, oldest first."""
    return [
        billing_day - timedelta(days=BILLING_PERIOD_DAYS * offset)
        for offset in range(PERIODS_PER_RUN, 0, -1)
    ]


def aggregate_sender_usage(
    points: DataFrame, supply_units: DataFrame, billing_day: date, *group_cols: str
) -> DataFrame:
    """Sum ``kwh`` as an exact decimal per sender, billing period and ``group_cols``.

    ``kwh`` is null if any reading is out of range. ``kind`` is null for senders with no match in ``supply_units``.
    """
    in_range = billable_kwh(zero_if_null(F.max(F.abs(finite_or_null("e"))))).isNotNull()
    return (
        points.filter(
            F.col("tm").between(
                epoch_ms(get_period_starts(billing_day)[0]), epoch_ms(billing_day) - 1
            )
        )
        .groupBy(
            *DEVICE_KEY,
            *group_cols,
            billing_period_start(utc_date("tm"), billing_day).alias(
                "billing_period_start"
            ),
        )
        .agg(
            F.when(
                in_range,
                zero_if_null(F.sum(billable_kwh("e"))).try_cast("decimal(30,6)"),
            ).alias("kwh")
        )
        .join(supply_units, list(DEVICE_KEY), "left")
        .withColumnRenamed("hogar", "home_id")
    )


def _usage_totals() -> list[Column]:
    role_filters = {
        "consumed": F.col("kind").isNull(),
        "generated": F.col("kind") == GENERATOR,
    }
    overflows = F.count_if(
        (role_filters["consumed"] | role_filters["generated"]) & F.col("kwh").isNull()
    ).alias("overflows")
    return [
        *(
            F.sum(F.when(has_role, F.col("kwh"))).alias(name)
            for name, has_role in role_filters.items()
        ),
        overflows,
    ]


def _with_charges(totals: DataFrame) -> DataFrame:
    in_range = zero_if_null("overflows") == 0
    consumption, generation = (
        F.when(in_range, F.round(zero_if_null(name), 2))
        for name in ("consumed", "generated")
    )
    grid_import = compute_excess_kwh(consumption, generation)
    return totals.withColumns(
        {
            "total_consumption_kwh": consumption,
            "generation_kwh": generation,
            "grid_import_kwh": grid_import,
            "grid_export_kwh": compute_excess_kwh(generation, consumption),
            "total_cost": cost(grid_import, "price_per_kwh"),
        }
    )


def _filter_priced_tariffs(tariffs: DataFrame) -> DataFrame:
    return tariffs.filter(is_finite("price_per_kwh"))


def compute_bills(
    usage: DataFrame, homes: DataFrame, tariffs: DataFrame, billing_day: date
) -> DataFrame:
    """Compute one bill per period for each home with a priced tariff, including periods with no usage.

    ``total_cost`` is null if the energy or the price is out of range.
    """
    home_periods = (
        with_tariff(homes, _filter_priced_tariffs(tariffs), "inner")
        .withColumn(
            "billing_period_start", F.explode(F.lit(get_period_starts(billing_day)))
        )
        .withColumn(
            "billing_period_end",
            F.date_add("billing_period_start", BILLING_PERIOD_DAYS),
        )
    )
    totals = usage.groupBy(*BILL_KEY).agg(*_usage_totals())
    return _with_charges(home_periods.join(totals, list(BILL_KEY), "left"))


def store_bills(tx: Transaction, bills: DataFrame) -> None:
    """Insert bills computed from readings if not already stored, and quarantine those that are out of range."""
    bills = tx.cached(bills).withColumns(
        {"origin": F.lit(FROM_READINGS), "reason": F.lit(OUT_OF_RANGE)}
    )
    tx.insert_absent(ENERGY_BILLS, bills.filter(F.col("total_cost").isNotNull()))
    tx.insert_absent(REJECTED_BILLS, bills.filter(F.col("total_cost").isNull()))


def compute_bill_corrections(
    readings: DataFrame,
    homes: DataFrame,
    tariffs: DataFrame,
    supply_units: DataFrame,
    billing_day: date,
) -> DataFrame:
    """Return the bills up to ``billing_day`` whose cost changed due to readings received after the period ended.

    ``correction`` is positive for a debit, negative for a credit, and null if out of range.
    """
    period_end = F.date_add(
        billing_period_start(utc_date("tm"), billing_day), BILLING_PERIOD_DAYS
    )
    is_on_time = utc_date(F.unix_millis("received_at")) < period_end

    points = (
        clean_readings(readings)
        .groupBy(*POINT_KEY)
        .agg(
            F.max_by("e", F.when(is_on_time, F.col("reading_id"))).alias("issued"),
            F.max_by("e", "reading_id").alias("final"),
        )
    )
    usage = aggregate_sender_usage(
        points.unpivot(POINT_KEY, ["issued", "final"], "state", "e"),
        supply_units,
        billing_day,
        "state",
    )
    totals = usage.groupBy(*BILL_KEY, "state").agg(*_usage_totals())
    pivoted_bills = (
        _with_charges(
            totals.join(
                with_tariff(homes, _filter_priced_tariffs(tariffs), "inner"), "home_id"
            )
        )
        .groupBy(*BILL_KEY)
        .agg(
            *(
                F.max(F.when(F.col("state") == state, F.col(source_col))).alias(
                    f"{state}_{suffix}"
                )
                for state in ("issued", "final")
                for suffix, source_col in (
                    ("import_kwh", "grid_import_kwh"),
                    ("cost", "total_cost"),
                )
            )
        )
    )
    correction = F.col("final_cost") - F.col("issued_cost")
    changed_bills = pivoted_bills.withColumn("correction", correction).filter(
        ~correction.eqNullSafe(0)
    )
    amount_cols = changed_bills.drop(*BILL_KEY).columns
    return changed_bills.withColumns(
        {name: F.col(name).cast("double") for name in amount_cols}
    )


def aggregate_revenue_by_tariff(bills: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`compute_bills` by tariff and billing period.

    ``solar_savings`` is the extra amount the homes would have paid without their own generation. The sums
    exclude ``unbillable_homes``, whose energy or price is out of range.
    """
    measures = {
        "consumption_kwh": F.col("total_consumption_kwh"),
        "grid_import_kwh": F.col("grid_import_kwh"),
        "unpaid_export_kwh": F.col("grid_export_kwh"),
        "revenue": F.col("total_cost"),
        "solar_savings": cost("total_consumption_kwh", "price_per_kwh")
        - F.col("total_cost"),
    }
    is_billed = F.col("total_cost").isNotNull()
    return bills.groupBy("tariff_id", "tariff_name", "billing_period_start").agg(
        F.count("*").alias("homes"),
        F.count_if(F.col("total_cost") > 0).alias("paying_homes"),
        *(
            F.try_sum(F.when(is_billed, amount)).cast("double").alias(name)
            for name, amount in measures.items()
        ),
        F.count_if(~is_billed).alias("unbillable_homes"),
    )


def allocate_device_costs(
    usage: DataFrame, homes: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Allocate each bill's cost in cents to its consuming devices using the largest remainder method.

    Shares are null if the bill is out of range.
    """
    bill_key = list(BILL_KEY)
    prices = materialize_table(
        with_tariff(homes, _filter_priced_tariffs(tariffs), "inner").select(
            "home_id", "price_per_kwh"
        )
    )
    priced_usage = join_dimension(
        materialize_checkpoint(usage),
        prices,
        ["home_id"],
        "inner",
        spread_by=["id_disp"],
    )
    usage_with_charges = _with_charges(
        with_group_aggregates(
            priced_usage, bill_key, *_usage_totals(), spread_by=["id_disp"]
        )
    )

    def scale_to_integer(col_name: str, scale: int) -> Column:
        return F.try_multiply(F.col(col_name), F.lit(10**scale)).cast("decimal(38,0)")

    denominator = F.greatest(scale_to_integer("consumed", 6), F.lit(1))
    bill_cents = scale_to_integer("total_cost", 2).try_cast("long")
    bill_cents = F.when(F.try_multiply(bill_cents, denominator).isNotNull(), bill_cents)
    numerator = bill_cents * scale_to_integer("kwh", 6)
    shares = materialize_checkpoint(
        usage_with_charges.filter(F.col("kind").isNull()).select(
            *bill_key,
            "id_disp",
            F.col("kwh").cast("double").alias("device_kwh"),
            bill_cents.alias("bill_cents"),
            F.call_function("div", numerator, denominator).alias("whole_cents"),
            (numerator % denominator).alias("remainder"),
        )
    )

    order_by = [F.desc("remainder"), "id_disp"]
    unallocated_cents = (F.max("bill_cents") - F.sum("whole_cents")).alias(
        "spare_cents"
    )
    shares_with_blocks = with_group_aggregates(
        with_range_blocks(shares, "block", bill_key, order_by),
        bill_key,
        unallocated_cents,
        spread_by=["id_disp"],
    )
    gets_extra_cent = F.col("turn") <= F.col("spare_cents")
    return with_row_number(
        shares_with_blocks, "turn", bill_key, order_by, "block"
    ).select(
        *bill_key,
        "id_disp",
        "device_kwh",
        (F.col("whole_cents") + gets_extra_cent.cast("long")).alias("cost_cents"),
    )


def validate_drafts(
    drafts: DataFrame, homes: DataFrame, tariffs: DataFrame, generators: DataFrame
) -> DataFrame:
    """Deduplicate drafts, join each home's tariff and generator flag, and set ``reason`` on unbillable rows."""
    dimensions = (
        (homes.withColumnRenamed("tariff_id", "home_tariff_id"), "home_id"),
        (
            _filter_priced_tariffs(tariffs).select(
                F.col("tariff_id").alias("home_tariff_id"), "price_per_kwh"
            ),
            "home_tariff_id",
        ),
        (
            generators.select("home_id", F.lit(True).alias("has_generator")).distinct(),
            "home_id",
        ),
    )
    enriched_drafts = drafts.dropDuplicates(["bill_id", "home_id"])
    for dimension, join_key in dimensions:
        enriched_drafts = join_dimension(
            enriched_drafts,
            dimension,
            [join_key],
            spread_by=["bill_id"],
            traffic=drafts if join_key == "home_id" else None,
        )
    start = F.col("billing_period_start")
    end = F.col("billing_period_end")
    reason = first_matching_reason(
        unknown_home=F.col("home_tariff_id").isNull(),
        no_price=F.col("price_per_kwh").isNull(),
        no_period=start.isNull() | end.isNull(),
        no_consumption=finite_or_null("total_consumption_kwh").isNull(),
        period_order=start >= end,
        **{OUT_OF_RANGE: cost(_draft_grid_import_kwh(), "price_per_kwh").isNull()},
    )
    return enriched_drafts.withColumn("reason", reason)


def price_drafts(judged: DataFrame) -> DataFrame:
    """Price valid drafts at each home's tariff. Generation and export are zero for homes without a generator."""
    solar_cols = {
        name: _zero_unless_has_generator(name)
        for name in ("generation_kwh", "grid_export_kwh")
    }
    net_usage = judged.withColumns(
        {
            "tariff_id": F.col("home_tariff_id"),
            "grid_import_kwh": _draft_grid_import_kwh(),
            **solar_cols,
        }
    )
    return net_usage.withColumn("total_cost", cost("grid_import_kwh", "price_per_kwh"))


def _zero_unless_has_generator(kwh_col: str) -> Column:
    return zero_if_null(F.when(F.col("has_generator"), finite_or_null(kwh_col)))


def _draft_grid_import_kwh() -> Column:
    return compute_excess_kwh(
        to_decimal_kwh("total_consumption_kwh"),
        to_decimal_kwh(_zero_unless_has_generator("generation_kwh")),
    )


def _read_usage(spark: SparkSession, source: str, billing_day: date) -> DataFrame:
    points = get_latest_points(read_table(spark, source, READINGS))
    return aggregate_sender_usage(points, read_supply_units(spark, source), billing_day)


@job
def energy_bills_from_readings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    billing_day: date = DEFAULT_BILLING_DAY,
) -> DataFrame:
    """Bill every home for the six periods up to ``billing_day``. Existing bills are never overwritten."""
    homes, tariffs = read_tables(spark, source, HOMES, TARIFFS)
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tx:
        usage = _read_usage(spark, source, billing_day)
        store_bills(tx, compute_bills(usage, homes, tariffs, billing_day))
    in_current_run = F.col("billing_period_start").isin(get_period_starts(billing_day))
    return (
        filter_by_origin(warehouse.read(ENERGY_BILLS), FROM_READINGS)
        .filter(in_current_run)
        .drop("bill_id")
    )


@job
def bill_pricing_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Price the meter totals in the bill drafts and append them to the bill table. Quarantine invalid drafts."""
    validated_drafts = validate_drafts(
        *read_tables(spark, source, BILL_DRAFTS, HOMES, TARIFFS, GENERATORS)
    )
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tx:
        append_or_quarantine(
            tx, ENERGY_BILLS, REJECTED_DRAFTS, validated_drafts, price_drafts
        )
    return filter_by_origin(warehouse.read(ENERGY_BILLS), FILED)


@job
def bill_corrections(
    spark: SparkSession, source: str, *, billing_day: date = DEFAULT_BILLING_DAY
) -> DataFrame:
    """Compute the debit or credit for each bill changed by late or revised readings after its period ended."""
    readings, homes, tariffs = read_tables(spark, source, READINGS, HOMES, TARIFFS)
    return compute_bill_corrections(
        readings, homes, tariffs, read_supply_units(spark, source), billing_day
    )


@job
def tariff_revenue(
    spark: SparkSession, source: str, *, billing_day: date = DEFAULT_BILLING_DAY
) -> DataFrame:
    """Preview a billing run's revenue and solar savings per tariff and period."""
    usage = _read_usage(spark, source, billing_day)
    return aggregate_revenue_by_tariff(
        compute_bills(usage, *read_tables(spark, source, HOMES, TARIFFS), billing_day)
    )


@job
def device_cost_shares(
    spark: SparkSession, source: str, *, billing_day: date = DEFAULT_BILLING_DAY
) -> DataFrame:
    """Itemise each bill by device so that the line items sum exactly to the bill total."""
    return allocate_device_costs(
        _read_usage(spark, source, billing_day),
        *read_tables(spark, source, HOMES, TARIFFS),
    )
