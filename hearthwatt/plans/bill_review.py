"""Check bill drafts for period overlaps and gaps, and reconcile meter totals against device readings.

Range joins are keyed on home and date bucket to avoid comparing rows that are far apart in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.clock import utc_epoch_day, floor_div
from hearthwatt.functions.measures import finite_or_null, zero_if_null, round_total
from hearthwatt.jobs import job
from hearthwatt.model import BILL_DRAFTS, READINGS
from hearthwatt.operators.ordered import preceding_rows_window
from hearthwatt.operators.skew import with_group_aggregates
from hearthwatt.plans.registry import aggregate_consumption, read_supply_units
from hearthwatt.sources.inputs import read_table, read_tables

_BUCKET_DAYS = 32
DRAFTS_PER_SALT_BUCKET = 256
_PERIOD_SALT_BUCKETS = 1_024


def _get_valid_periods(drafts: DataFrame) -> DataFrame:
    """Return deduplicated drafts with a home and a non-empty period, adding their first and last epoch day."""
    return (
        drafts.filter(
            F.col("home_id").isNotNull()
            & (F.col("billing_period_start") < F.col("billing_period_end"))
        )
        .dropDuplicates(["bill_id", "home_id"])
        .withColumns(
            {
                "first": F.unix_date("billing_period_start"),
                "last": F.unix_date("billing_period_end") - 1,
            }
        )
    )


def _bucket(day_column: str) -> Column:
    return floor_div(day_column, _BUCKET_DAYS)


def _explode_period_buckets(periods: DataFrame) -> DataFrame:
    return periods.withColumn(
        "bucket", F.explode(F.sequence(_bucket("first"), _bucket("last")))
    )


def find_overlapping_drafts(
    drafts: DataFrame, drafts_per_salt: int = DRAFTS_PER_SALT_BUCKET
) -> DataFrame:
    """Return one row per pair of drafts for the same home with overlapping billing periods.

    Two periods overlap exactly when one starts within the other, so each overlap is found once, in the
    bucket of the later start. Skewed buckets are salted by the bill id of the drafts that start in them.
    """
    periods = _explode_period_buckets(
        _get_valid_periods(drafts).select("bill_id", "home_id", "first", "last")
    )
    salt_count = F.ceil(F.count("*") / drafts_per_salt).alias("lanes")
    periods = with_group_aggregates(
        periods, ["home_id", "bucket"], salt_count, spread_by=["bill_id"]
    )
    draft = F.struct("first", "bill_id", "last")
    active_in_bucket = periods.select(
        "home_id",
        "bucket",
        draft.alias("a"),
        F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
    )
    starting_in_bucket = periods.filter(F.col("bucket") == _bucket("first")).select(
        "home_id",
        "bucket",
        draft.alias("b"),
        F.pmod(F.hash("bill_id"), F.col("lanes")).alias("lane"),
    )
    return (
        active_in_bucket.join(starting_in_bucket, ["home_id", "bucket", "lane"])
        .filter((F.col("a") < F.col("b")) & (F.col("b.first") <= F.col("a.last")))
        .select(
            F.least("a.bill_id", "b.bill_id").alias("bill_id"),
            F.greatest("a.bill_id", "b.bill_id").alias("other_bill_id"),
            "home_id",
            F.date_from_unix_date("b.first").alias("overlap_start"),
            (F.least("a.last", "b.last") - F.col("b.first") + 1).alias("overlap_days"),
            (
                (F.col("a.first") == F.col("b.first"))
                & (F.col("a.last") == F.col("b.last"))
            ).alias("same_period"),
        )
    )


def find_gaps_between_drafts(drafts: DataFrame) -> DataFrame:
    """Return one row per gap between a home's billing periods. ``gap_end`` is exclusive.

    Only the longest draft per start date matters, so pre-aggregating leaves few rows to sort per home.
    """
    gap_start = F.max("last").over(preceding_rows_window(["home_id"], ["first"])) + 1
    return (
        _get_valid_periods(drafts)
        .groupBy("home_id", "first")
        .agg(F.max("last").alias("last"))
        .withColumns(
            {
                "gap_start": F.date_from_unix_date(gap_start),
                "gap_end": F.date_from_unix_date("first"),
            }
        )
        .select(
            "home_id",
            "gap_start",
            "gap_end",
            F.datediff("gap_end", "gap_start").alias("gap_days"),
        )
        .filter(F.col("gap_days") > 0)
    )


def reconcile_drafts(
    drafts: DataFrame, readings: DataFrame, supply_units: DataFrame
) -> DataFrame:
    """Compare each draft with the consumption computed from readings for its home and period.

    Each period is aggregated once, however many drafts share it. The result is then replicated to every
    salt value (``lane``) used by those drafts for a salted join.
    """
    daily = (
        aggregate_consumption(utc_epoch_day("tm"), readings, supply_units)
        .withColumnRenamed("period", "day")
        .withColumn("day_bucket", _bucket("day"))
    )
    period_key = ["home_id", "first", "last"]
    salted = _get_valid_periods(drafts).withColumn(
        "lane", F.pmod(F.hash("bill_id"), F.lit(_PERIOD_SALT_BUCKETS))
    )
    join_condition = F.expr(
        "home_id = hogar AND bucket = day_bucket AND day BETWEEN first AND last"
    )
    metered = (
        _explode_period_buckets(
            salted.groupBy(*period_key).agg(
                F.sort_array(F.collect_set("lane")).alias("lane")
            )
        )
        .join(daily, join_condition)
        .groupBy(*period_key, "lane")
        .agg(
            F.count("*").alias("days"),
            F.sum("points").alias("points"),
            F.sum("kwh").alias("kwh"),
        )
        .withColumn("lane", F.explode("lane"))
    )
    return salted.join(metered, [*period_key, "lane"], "left").select(
        "bill_id",
        "home_id",
        (F.col("last") - F.col("first") + 1).alias("period_days"),
        zero_if_null("days").cast("int").alias("days_with_data"),
        zero_if_null("points").alias("points"),
        round_total(zero_if_null("kwh"), 6).alias("metered_kwh"),
        round_total(
            finite_or_null("total_consumption_kwh") - zero_if_null("kwh"), 6
        ).alias("gap_kwh"),
    )


@job
def bill_period_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Find overlapping billing periods that would double-bill a home."""
    return find_overlapping_drafts(read_table(spark, source, BILL_DRAFTS))


@job
def unbilled_periods(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps between a home's bill drafts that would go unbilled."""
    return find_gaps_between_drafts(read_table(spark, source, BILL_DRAFTS))


@job
def bill_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each bill draft against device-reported consumption and report data coverage."""
    return reconcile_drafts(
        *read_tables(spark, source, BILL_DRAFTS, READINGS),
        read_supply_units(spark, source),
    )
