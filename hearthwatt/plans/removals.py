"""Delete registry rows on request, applying the ``ON DELETE`` action of each foreign key.

The jobs read each table from the target, falling back to the source if it does not exist yet, and commit
all changed tables in one transaction. Deletes propagate to every dependent table in the target, such as
the loaded anomalies and bills. Feeds are reread from the source on every run, so the deleted ids are
persisted and reapplied to them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.jobs import job
from hearthwatt.model import (
    ANOMALY_LOG,
    BATTERIES,
    BILL_DRAFTS,
    DEVICES,
    FOREIGN_KEYS,
    GENERATOR_SHADES,
    GENERATORS,
    HOMES,
    REMOVAL_REQUESTS,
    TARIFFS,
    ForeignKey,
    OnDelete,
)
from hearthwatt.operators.keys import union_all
from hearthwatt.operators.skew import join_dimension
from hearthwatt.sources.inputs import read_table
from hearthwatt.sources.scratch import materialize_table
from hearthwatt.sources.table import Table
from hearthwatt.sources.warehouse import Snapshot, Warehouse

# Delete children before parents, so one batch of requests can remove a home's equipment and then the home.
REMOVAL_STAGES = ((DEVICES, GENERATORS, BATTERIES), (HOMES,), (TARIFFS,))

DELETED_IDS = Table(
    "deleted_ids", "table_name string, entity_id string", ("table_name", "entity_id")
)


@dataclass
class RemovalResult:
    """The result of applying removal requests to a set of tables.

    Attributes:
        remaining: the rows left in each table. Tables subject to ``SET NULL`` have a ``detached`` column.
        verdicts: the outcome for each requested id: ``deleted``, ``refused`` or ``absent``.
        cascaded: the child rows removed by cascading deletes.
    """

    remaining: dict[Table, DataFrame]
    verdicts: list[DataFrame] = field(default_factory=list)
    cascaded: list[DataFrame] = field(default_factory=list)


def apply_removals(
    tables: Mapping[Table, DataFrame], requests: DataFrame
) -> RemovalResult:
    """Apply removal requests to the given tables, enforcing the foreign keys between them."""
    result = RemovalResult(dict(tables))
    for stage in REMOVAL_STAGES:
        parents = [table for table in stage if table in tables]
        if not parents:
            continue
        outcomes = materialize_table(
            union_all(
                _evaluate_removal_requests(result.remaining, parent, requests)
                for parent in parents
            )
        )
        result.verdicts.append(outcomes)
        for parent in parents:
            deleted_ids = _select_table_ids(
                parent, outcomes.filter(F.col("verdict") == "deleted")
            )
            result.remaining[parent] = result.remaining[parent].join(
                deleted_ids, parent.id_column, "left_anti"
            )
            for fk in _get_referencing_keys(parent, tables):
                _propagate_deletes(result, fk, deleted_ids)
    return result


def _select_table_ids(table: Table, entities: DataFrame) -> DataFrame:
    typed_id = F.col("entity_id").try_cast(table.schema[table.id_column].dataType)
    return entities.filter(F.col("table_name") == table.name).select(
        typed_id.alias(table.id_column)
    )


def _get_referencing_keys(
    parent: Table, tables: Mapping[Table, DataFrame]
) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.parent == parent and fk.child in tables]


def _evaluate_removal_requests(
    tables: Mapping[Table, DataFrame], parent: Table, requests: DataFrame
) -> DataFrame:
    """Determine the outcome for each requested id by counting its requests, stored rows and blocking child rows."""
    entity_id = F.col(parent.id_column).cast("string").alias("entity_id")
    blocking_tables = [
        tables[fk.child]
        for fk in _get_referencing_keys(parent, tables)
        if fk.on_delete is OnDelete.RESTRICT
    ]
    tagged_inputs = [
        ("request", requests),
        ("row", tables[parent]),
        *(("blocker", df) for df in blocking_tables),
    ]
    request_count, stored_count, blocking_count = (
        F.count_if(F.col("role") == role) for role in ("request", "row", "blocker")
    )
    outcome = (
        F.when(stored_count == 0, "absent")
        .when(blocking_count > 0, "refused")
        .otherwise("deleted")
    )
    return (
        union_all(
            df.select(entity_id, F.lit(role).alias("role"))
            for role, df in tagged_inputs
        )
        .dropna(subset="entity_id")
        .groupBy(F.lit(parent.name).alias("table_name"), "entity_id")
        .agg(
            F.when(request_count > 0, outcome).alias("verdict"),
            F.when(stored_count > 0, blocking_count)
            .otherwise(0)
            .alias("blocking_rows"),
        )
        .dropna(subset="verdict")
    )


def _propagate_deletes(
    result: RemovalResult, fk: ForeignKey, deleted_ids: DataFrame
) -> None:
    child, column = fk.child, fk.column
    child_rows = result.remaining[child]

    def join_deleted(parent_ids: DataFrame, how: str) -> DataFrame:
        return join_dimension(
            child_rows, parent_ids, [column], how, spread_by=[child.id_column]
        )

    if fk.on_delete is OnDelete.CASCADE:
        cascaded_rows = join_deleted(deleted_ids, "left_semi").select(
            F.lit(child.name), child.id_column, column
        )
        result.cascaded.append(cascaded_rows.toDF("table_name", "row_id", "parent_id"))
        result.remaining[child] = join_deleted(deleted_ids, "left_anti")
    elif fk.on_delete is OnDelete.SET_NULL:
        flagged_rows = join_deleted(
            deleted_ids.withColumn("orphaned", F.lit(True)), "left"
        )
        is_detached = F.coalesce(
            "orphaned", "detached" if "detached" in child_rows.columns else F.lit(False)
        )
        updated_rows = flagged_rows.withColumns(
            {"detached": is_detached, column: F.when(~is_detached, F.col(column))}
        )
        result.remaining[child] = updated_rows.drop("orphaned")


def _read_current_rows(snapshot: Snapshot, source: str, table: Table) -> DataFrame:
    """Read a table with earlier deletes applied. Re-registered ids no longer count as deleted."""
    if table not in (ANOMALY_LOG, BILL_DRAFTS):
        return (
            snapshot.read(table)
            if snapshot.exists(table)
            else read_table(snapshot.spark, source, table)
        )
    result = RemovalResult(
        {
            table: read_table(snapshot.spark, source, table).dropDuplicates(
                list(table.key)
            )
        }
    )
    for fk in FOREIGN_KEYS:
        if fk.child == table and snapshot.exists(DELETED_IDS):
            deleted_ids = _select_table_ids(fk.parent, snapshot.read(DELETED_IDS))
            _propagate_deletes(
                result,
                fk,
                deleted_ids.join(snapshot.read(fk.parent), fk.column, "left_anti"),
            )
    return result.remaining[table]


def _run_removals(
    spark: SparkSession,
    source: str,
    target: str | None,
    output_tables: tuple[Table, ...],
    consulted: tuple[Table, ...] = (),
) -> RemovalResult:
    with Warehouse(spark, target).transaction() as tx:
        child_tables = (
            fk.child
            for fk in FOREIGN_KEYS
            if fk.parent in output_tables and tx.exists(fk.child)
        )
        affected_tables = list(dict.fromkeys((*output_tables, *child_tables)))
        tables = {
            table: _read_current_rows(tx, source, table)
            for table in (*affected_tables, *consulted)
        }
        result = apply_removals(tables, read_table(spark, source, REMOVAL_REQUESTS))
        for table in affected_tables:
            tx.replace(table, result.remaining[table])
        tx.insert_absent(
            DELETED_IDS,
            union_all(result.verdicts).filter(F.col("verdict") == "deleted"),
        )
    return result


@job
def delete_restrict(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete requested registry rows, rejecting requests for homes that still have equipment or tariffs still in use."""
    registry_tables = (DEVICES, GENERATORS, BATTERIES, HOMES, TARIFFS)
    return union_all(
        _run_removals(
            spark, source, target, registry_tables, consulted=(BILL_DRAFTS,)
        ).verdicts
    )


@job
def delete_cascade(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete requested equipment and homes, and list the shades, fault reports and bill drafts deleted by cascade."""
    tables = (
        DEVICES,
        GENERATORS,
        BATTERIES,
        HOMES,
        GENERATOR_SHADES,
        ANOMALY_LOG,
        BILL_DRAFTS,
    )
    return union_all(_run_removals(spark, source, target, tables).cascaded)


@job
def delete_set_null(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete requested devices but keep their fault reports, setting ``device_id`` to null."""
    reports = _run_removals(spark, source, target, (DEVICES, ANOMALY_LOG)).remaining[
        ANOMALY_LOG
    ]
    return reports.select(
        "anomaly_id", "home_id", "device_id", "detected_at", "anomaly_type", "detached"
    )
