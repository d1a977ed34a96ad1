"""Append rows with preassigned ids to a table, quarantining those that violate its constraints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.model import FILED
from hearthwatt.operators.keys import first_per_key, anti_join_null_safe
from hearthwatt.sources.table import Table
from hearthwatt.sources.warehouse import Transaction


def build_quarantine_table(source_table: Table) -> Table:
    """Define the table that stores rejected ``source_table`` rows unchanged, with the rejection reason."""
    return Table(
        f"refused_{source_table.name}",
        f"{source_table.ddl}, reason string",
        source_table.key,
    )


def append_or_quarantine(
    tx: Transaction,
    table: Table,
    quarantine: Table,
    validated: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
) -> None:
    """Append each distinct ``validated`` row either to ``table``, after applying ``prepare``, or to ``quarantine``.

    A row is rejected if it has a ``reason``, or if its key conflicts with another ``FILED`` row that is
    already stored or has a lower id. Computed rows have a different origin and ids, so they never conflict.
    Rows stored by an earlier run are skipped, which makes reruns idempotent.
    """
    validated = tx.cached(validated).withColumn("origin", F.lit(FILED))
    deduplicated = first_per_key(
        table.conform(prepare(validated.filter(F.col("reason").isNull()))),
        table.key,
        [table.serial],
    )
    tx.insert_absent(
        table, anti_join_null_safe(deduplicated, tx.read(table), [table.serial])
    )
    rejected = anti_join_null_safe(validated, tx.read(table), [table.serial, "origin"])
    tx.insert_absent(quarantine, rejected.fillna({"reason": "key_taken"}))


def filter_by_origin(df: DataFrame, origin: str) -> DataFrame:
    """Filter stored anomalies or bills by origin and drop the ``origin`` column."""
    return df.filter(F.col("origin") == origin).drop("origin")
