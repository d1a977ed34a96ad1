"""Audits for the constraints that a relational database would enforce and Parquet does not.

Most return the violating rows, so valid tables give an empty result. Rows are filtered before
deduplication so that only violations are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.measures import zero_if_null
from hearthwatt.jobs import job
from hearthwatt.model import (
    ANOMALIES,
    ANOMALY_KEY,
    ANOMALY_LOG,
    ANOMALY_TYPES,
    BATTERIES,
    BILL_DRAFTS,
    BILL_KEY,
    DEVICES,
    ENERGY_BILLS,
    FOREIGN_KEYS,
    GENERATOR_SHADES,
    GENERATORS,
    HOMES,
    REGISTRY_TABLES,
    TARIFFS,
    ForeignKey,
)
from hearthwatt.operators.keys import union_all
from hearthwatt.operators.skew import join_dimension
from hearthwatt.plans.anomalies import has_valid_severity
from hearthwatt.sources.inputs import read_table, read_tables
from hearthwatt.sources.table import Table
from hearthwatt.sources.warehouse import Snapshot, Warehouse

Tables = Mapping[Table, DataFrame]

REQUIRED_COLUMNS = {
    TARIFFS: ("tariff_id", "tariff_name", "price_per_kwh"),
    HOMES: ("home_id", "tariff_id"),
    DEVICES: ("device_id", "home_id", "device_type", "max_power"),
    GENERATORS: ("generator_id", "home_id", "max_power"),
    BATTERIES: ("battery_id", "home_id", "capacity"),
    GENERATOR_SHADES: ("shade_id", "generator_id", "shade_index", "shade_label"),
    ANOMALY_LOG: ("home_id", "detected_at", "anomaly_type"),
    BILL_DRAFTS: (
        "home_id",
        "tariff_id",
        "billing_period_start",
        "billing_period_end",
        "total_consumption_kwh",
    ),
}
REQUIRED_COLUMNS |= {
    ANOMALIES: ("anomaly_id", *REQUIRED_COLUMNS[ANOMALY_LOG]),
    ENERGY_BILLS: ("bill_id", *REQUIRED_COLUMNS[BILL_DRAFTS], "total_cost"),
}
# Keys that must be unique in each table, in addition to its primary key.
NATURAL_KEYS = {
    TARIFFS: TARIFFS.key,
    GENERATORS: ("home_id",),
    BATTERIES: ("home_id",),
    GENERATOR_SHADES: GENERATOR_SHADES.key,
    ANOMALY_LOG: ANOMALY_KEY,
    BILL_DRAFTS: BILL_KEY,
}
INCOMING = (ANOMALY_LOG, BILL_DRAFTS)


def _row_identity(table: Table) -> list[Column]:
    return [
        F.lit(table.name).alias("table_name"),
        F.col(table.id_column).alias("row_id"),
    ]


def find_null_violations(table: Table, rows: DataFrame) -> DataFrame:
    """Return one row per record and required column that violates a NOT NULL constraint."""
    null_columns = F.array(
        *(F.when(F.col(name).isNull(), name) for name in REQUIRED_COLUMNS[table])
    )
    violations = rows.select(
        *_row_identity(table), F.explode(null_columns).alias("column_name")
    )
    return violations.dropna(subset="column_name").distinct()


def find_check_violations(tables: Tables) -> DataFrame:
    """Return one row per CHECK constraint violation in an anomaly table and a bill table. Nulls pass all checks."""
    anomalies, bills = tables
    period_days = F.datediff("billing_period_end", "billing_period_start")
    rules = (
        (anomalies, "severity_range", has_valid_severity(), F.col("severity")),
        (
            anomalies,
            "anomaly_type",
            F.col("anomaly_type").isin(*ANOMALY_TYPES),
            F.col("anomaly_type"),
        ),
        (bills, "period_order", period_days > 0, period_days),
    )
    return union_all(
        tables[table]
        .filter(~is_valid)
        .select(
            *_row_identity(table),
            F.lit(rule).alias("rule"),
            value.cast("string").alias("bad_value"),
        )
        for table, rule, is_valid, value in rules
    ).distinct()


def find_unique_violations(table: Table, rows: DataFrame) -> DataFrame:
    """Return duplicate primary keys and natural keys shared by more than one id."""
    row_id = table.id_column
    natural_key = NATURAL_KEYS[table]
    # The natural key check skips rows with a null in any required key column.
    required = [name for name in natural_key if name in REQUIRED_COLUMNS[table]]
    rules = {
        "primary_key": (rows.groupBy(row_id), F.count("*")),
        "natural_key": (
            rows.dropna(subset=required).groupBy(*natural_key),
            F.count_distinct(row_id),
        ),
    }
    return union_all(
        grouped.agg(
            F.min(row_id).alias("first_id"),
            F.max(row_id).alias("last_id"),
            count_expr.alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select(
            F.lit(table.name).alias("table_name"),
            F.lit(rule).alias("rule"),
            "first_id",
            "last_id",
            "copies",
        )
        for rule, (grouped, count_expr) in rules.items()
    )


def constraint_counts(table: Table, rows: DataFrame) -> DataFrame:
    """Count checked rows and violations for each required column and unique key of a table.

    Each duplicate of a key after the first counts as a violation. Rows with a null in the key are not checked.
    """
    required = REQUIRED_COLUMNS[table]
    nulls = rows.agg(
        F.count("*").alias("checked"),
        *(F.count_if(F.isnull(name)).alias(name) for name in required),
    )
    counts = [
        nulls.unpivot("checked", required, "column_names", "violations").withColumn(
            "rule", F.lit("not_null")
        )
    ]
    keys = {"primary_key": (table.id_column,), "natural_key": NATURAL_KEYS.get(table)}
    for rule, key in keys.items():
        if key:
            key_counts = rows.dropna(subset=key).groupBy(*key).count()
            checked = zero_if_null(F.sum("count"))
            totals = key_counts.agg(
                checked.alias("checked"), (checked - F.count("*")).alias("violations")
            )
            counts.append(
                totals.withColumns(
                    {"rule": F.lit(rule), "column_names": F.lit(", ".join(key))}
                )
            )
    summary = union_all(counts).withColumn("table_name", F.lit(table.name))
    return summary.select("table_name", "rule", "column_names", "checked", "violations")


def find_orphan_rows(tables: Tables) -> DataFrame:
    """Return rows that reference a missing parent, for all foreign keys among the given tables."""

    def find_orphans_for_key(foreign_key: ForeignKey) -> DataFrame:
        child = foreign_key.child
        column = foreign_key.column
        child_rows = tables[child].select(child.id_column, column).dropna(subset=column)
        parent_keys = tables[foreign_key.parent].select(column)
        return join_dimension(
            child_rows, parent_keys, [column], "left_anti", spread_by=[child.id_column]
        ).selectExpr(
            f"'{child.name}' table_name",
            f"'{column}' column_name",
            f"CAST({child.id_column} AS string) row_id",
            f"CAST({column} AS string) missing_value",
        )

    return union_all(
        find_orphans_for_key(fk)
        for fk in FOREIGN_KEYS
        if {fk.child, fk.parent} <= tables.keys()
    ).distinct()


def find_stored_violations(snapshot: Snapshot) -> DataFrame:
    """Return each ``rule`` violated by a stored anomaly or bill, with the column or value as ``detail``."""
    audited = {table: snapshot.read(table) for table in (ANOMALIES, ENERGY_BILLS)}
    orphans = find_orphan_rows(
        audited
        | {parent: snapshot.read(parent) for parent in (TARIFFS, HOMES, DEVICES)}
    )
    violations = [
        find_check_violations(audited).withColumnRenamed("bad_value", "detail"),
        orphans.filter(
            F.col("table_name").isin(ANOMALIES.name, ENERGY_BILLS.name)
        ).selectExpr(
            "table_name",
            "TRY_CAST(row_id AS bigint) row_id",
            "'foreign_key' rule",
            "column_name detail",
        ),
    ]
    for table, rows in audited.items():
        duplicate_ids = rows.groupBy(*_row_identity(table)).count().filter("count > 1")
        violations += [
            find_null_violations(table, rows).selectExpr(
                "table_name", "row_id", "'not_null' rule", "column_name detail"
            ),
            duplicate_ids.selectExpr(
                "table_name",
                "row_id",
                "'primary_key' rule",
                f"'{table.id_column}' detail",
            ),
        ]
    return union_all(violations)


def find_batteries_without_generator(
    batteries: DataFrame, generators: DataFrame, homes: DataFrame
) -> DataFrame:
    """Return batteries whose home has no generator, with a flag for whether the home is registered."""
    known_homes = homes.select("home_id", F.lit(True).alias("home_known"))
    unmatched = batteries.join(generators, "home_id", "left_anti").join(
        known_homes, "home_id", "left"
    )
    return unmatched.select("battery_id", "home_id", "capacity", "home_known").fillna(
        {"home_known": False}
    )


def find_misattributed_reports(reports: DataFrame, devices: DataFrame) -> DataFrame:
    """Return fault reports whose device is unknown or belongs to a different home."""
    device_reports = reports.select("anomaly_id", "home_id", "device_id").dropna()
    owners = devices.select("device_id", F.col("home_id").alias("owner_home_id"))
    owner = F.col("owner_home_id")
    problem = F.when(owner.isNull(), "unknown_device").otherwise("other_home")
    return (
        join_dimension(device_reports, owners, ["device_id"], spread_by=["anomaly_id"])
        .filter(~owner.eqNullSafe(F.col("home_id")))
        .select(*device_reports.columns, problem.alias("problem"), owner)
        .distinct()
    )


@job
def not_null_violations(spark: SparkSession, source: str) -> DataFrame:
    """Audit incoming fault reports and bill drafts for nulls in required columns."""
    return union_all(
        find_null_violations(table, read_table(spark, source, table))
        for table in INCOMING
    )


@job
def check_violations(spark: SparkSession, source: str) -> DataFrame:
    """Audit severities, anomaly types and the order of billing dates."""
    return find_check_violations(
        dict(zip(INCOMING, read_tables(spark, source, *INCOMING)))
    )


@job
def unique_violations(spark: SparkSession, source: str) -> DataFrame:
    """Audit fault reports and bill drafts for duplicate primary keys and natural keys."""
    return union_all(
        find_unique_violations(table, read_table(spark, source, table))
        for table in INCOMING
    )


@job
def registry_constraint_report(spark: SparkSession, source: str) -> DataFrame:
    """Count NOT NULL and unique constraint violations in the six registry tables.

    Other jobs rely on these constraints, so run this first on each new export.
    """
    return union_all(
        map(
            constraint_counts,
            REGISTRY_TABLES,
            read_tables(spark, source, *REGISTRY_TABLES),
        )
    )


@job
def fk_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Audit all nine foreign keys and list the rows whose parent is missing."""
    audited = (*REGISTRY_TABLES, *INCOMING)
    return find_orphan_rows(dict(zip(audited, read_tables(spark, source, *audited))))


@job
def stored_table_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit a warehouse's anomalies and bills for primary key, NOT NULL, CHECK and foreign key violations."""
    return find_stored_violations(Warehouse(spark, source).snapshot())


@job
def battery_without_generator(spark: SparkSession, source: str) -> DataFrame:
    """Audit the rule that a home may have a battery only if it has a generator."""
    return find_batteries_without_generator(
        *read_tables(spark, source, BATTERIES, GENERATORS, HOMES)
    )


@job
def anomaly_device_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Audit that the device in a fault report belongs to the report's home."""
    return find_misattributed_reports(*read_tables(spark, source, ANOMALY_LOG, DEVICES))
