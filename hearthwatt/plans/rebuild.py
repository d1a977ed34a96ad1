"""Full rebuild of all tables using only the raw topics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions import first_matching_reason
from hearthwatt.functions.clock import DEFAULT_BILLING_DAY, is_valid_epoch_ms
from hearthwatt.functions.measures import zero_if_null
from hearthwatt.jobs import job
from hearthwatt.model import (
    ANOMALIES,
    BATTERIES,
    DEVICES,
    ENERGY_BILLS,
    FROM_READINGS,
    GENERATORS,
    HOMES,
    POINTS,
    TARIFFS,
)
from hearthwatt.operators.keys import union_all
from hearthwatt.operators.skew import join_dimension
from hearthwatt.plans.anomalies import detect_anomalies
from hearthwatt.plans.billing import (
    REJECTED_BILLS,
    compute_bills,
    aggregate_sender_usage,
    store_bills,
)
from hearthwatt.plans.context import bootstrap
from hearthwatt.plans.ingest import store_records, decode_and_validate_records
from hearthwatt.plans.point_upkeep import ARCHIVE_DAYS, DAILY_POINT_TOTALS
from hearthwatt.plans.registry import build_supply_units, with_tariff
from hearthwatt.plans.telemetry import REJECTED_RECORDS
from hearthwatt.sources.scratch import materialize_table
from hearthwatt.sources.table import Table
from hearthwatt.sources.topics import Topics
from hearthwatt.sources.warehouse import Snapshot, Transaction, Warehouse

REJECTED_ANOMALIES = Table(
    "unplaced_anomalies",
    "home_id string, tipo_disp string, device_id string, tm bigint, anomaly_type string, severity int, reason string",
    key=("home_id", "tipo_disp", "device_id", "tm", "anomaly_type"),
)


def rebuild(tx: Transaction, records: DataFrame, billing_day: date) -> None:
    """Overwrite the point table and all eight context tables with data derived from ``records``.

    The records are read and decoded once, so all tables reflect the same end offsets.
    """
    for table in (
        POINTS,
        DAILY_POINT_TOTALS,
        ARCHIVE_DAYS,
        REJECTED_RECORDS,
        REJECTED_ANOMALIES,
        REJECTED_BILLS,
    ):
        tx.truncate(table)
    validated = materialize_table(decode_and_validate_records(records))
    store_records(tx, validated)
    bootstrap(tx, validated, "recreate")

    points = tx.read(POINTS)
    supply_units = build_supply_units(tx.read(GENERATORS), tx.read(BATTERIES))
    usage = aggregate_sender_usage(
        points.withColumnRenamed("energy_wh", "e"), supply_units, billing_day
    )
    store_bills(tx, compute_bills(usage, tx.read(HOMES), tx.read(TARIFFS), billing_day))
    _store_anomalies(tx, detect_anomalies(points))


def _store_anomalies(tx: Transaction, anomalies: DataFrame) -> None:
    """Store anomalies, rejecting those with an unknown home or invalid timestamp and nulling unknown device ids."""
    anomalies = validated = tx.cached(
        anomalies.select(*REJECTED_ANOMALIES.key, "description", "severity", "resolved")
    )
    for parent in (HOMES, DEVICES):
        parent_ids = tx.read(parent).select(
            parent.id_column, F.lit(True).alias(f"in_{parent.name}")
        )
        validated = join_dimension(
            validated,
            parent_ids,
            [parent.id_column],
            spread_by=REJECTED_ANOMALIES.key,
            traffic=anomalies,
        )
    validated = validated.withColumn(
        "reason",
        first_matching_reason(
            unknown_home=F.isnull("in_homes"), no_time=~is_valid_epoch_ms("tm")
        ),
    )
    tx.append(REJECTED_ANOMALIES, validated.filter(F.isnotnull("reason")))
    output_columns = {
        "device_id": F.when(F.col("in_devices"), F.col("device_id")),
        "detected_at": F.timestamp_millis("tm"),
        "origin": F.lit(FROM_READINGS),
    }
    tx.append(
        ANOMALIES, validated.filter(F.isnull("reason")).withColumns(output_columns)
    )


def summarize_homes(snapshot: Snapshot) -> DataFrame:
    """Summarize each stored home's tariff, equipment, point and anomaly counts, and bill totals."""
    bill_columns = {
        "consumption_kwh": "total_consumption_kwh",
        "generation_kwh": "generation_kwh",
        "total_cost": "total_cost",
    }
    facts = union_all(
        [
            snapshot.read(DEVICES).selectExpr("home_id", "1 devices"),
            snapshot.read(GENERATORS).selectExpr("home_id", "1 generators"),
            snapshot.read(POINTS).selectExpr("hogar home_id", "1 points"),
            snapshot.read(ANOMALIES).selectExpr("home_id", "1 anomalies"),
            snapshot.read(REJECTED_ANOMALIES).selectExpr("home_id", "1 anomalies"),
            snapshot.read(ENERGY_BILLS).selectExpr(
                "home_id",
                *(
                    f"CAST({column} AS decimal(37,2)) {name}"
                    for name, column in bill_columns.items()
                ),
            ),
        ]
    )
    totals = facts.groupBy("home_id").agg(
        *(F.sum(name).alias(name) for name in facts.columns[1:])
    )
    return (
        with_tariff(snapshot.read(HOMES), snapshot.read(TARIFFS))
        .join(totals, "home_id", "left")
        .select(
            "home_id",
            "tariff_name",
            zero_if_null("devices").alias("devices"),
            F.col("generators").isNotNull().alias("has_generator"),
            zero_if_null("points").alias("points"),
            zero_if_null("anomalies").alias("anomalies"),
            *(zero_if_null(name).cast("double").alias(name) for name in bill_columns),
        )
    )


@job
def rebuild_from_topics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    billing_day: date = DEFAULT_BILLING_DAY,
    topic_prefix: str = "",
) -> DataFrame:
    """Rebuild context, points, anomalies and bills from the raw topics, and return a summary per home.

    The old tables stay in place until all new ones are written.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tx:
        rebuild(tx, Topics(source, prefix=topic_prefix).read(spark), billing_day)
    return summarize_homes(warehouse.snapshot())
