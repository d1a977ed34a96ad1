"""Helpers for passing input rows through an operator regardless of their column names.

An operator nests each input row in a single ``row`` struct, so its intermediate columns cannot collide
with the caller's. Drop large columns beforehand if they are not needed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions import ColumnLike

# Columns added by :func:`with_document_key` that identify a document and define the sort order.
DOCUMENT_KEY = ["doc", "variant"]

_MAX_ID = 2**63 - 1
_ROW_BITS = 33


def folded(rows: DataFrame, **derived_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add columns derived from the input."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in derived_columns.items()),
    )


def unnest_rows(rows: DataFrame, *kept: str, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the ``kept`` and result columns, replacing any with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    for name, column in ({name: F.col(name) for name in kept} | result_columns).items():
        columns[name] = column.alias(name)
    return rows.select(*columns.values())


def with_document_key(docs: DataFrame, one_row_each: bool = False) -> DataFrame:
    """Nest rows containing ``doc_id`` and ``text`` in a struct and add the non-null ``DOCUMENT_KEY`` columns.

    Rows with the same id and text count as one document; ``one_row_each`` keeps an arbitrary one of them.
    The key sorts by id with nulls last, and breaks ties between different texts by hash.
    The hash is set to 0 when ids are already unique, since it would add data to every shuffle.
    """
    ids_are_unique = has_unique_ids(docs)
    variant = F.lit(0) if ids_are_unique else F.xxhash64("doc_id", "text")
    keyed_df = folded(
        docs,
        doc=F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)),
        variant=variant.cast("long"),
    )
    return (
        keyed_df.dropDuplicates(DOCUMENT_KEY)
        if one_row_each and not ids_are_unique
        else keyed_df
    )


def has_unique_ids(docs: DataFrame) -> bool:
    """Return whether every ``doc_id`` is unique and non-null, without reading the text column."""
    n_rows, n_distinct_ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    return n_rows == n_distinct_ids


def select_document_texts(keyed_df: DataFrame) -> DataFrame:
    """Select the document key and ``text`` from keyed documents."""
    return keyed_df.select(
        *DOCUMENT_KEY, F.col("row.text").cast("string").alias("text")
    )


def parquet_write_order(rows: DataFrame) -> Column:
    """Return a non-consecutive id that increases in the order Spark wrote ``rows`` to Parquet.

    Scans order files by size, so the write order has to be recovered from the file names. Falls back to
    ``monotonically_increasing_id`` for rows that are not read directly from Parquet.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        rows.select(metadata["row_index"])
    except AnalysisException:
        return F.monotonically_increasing_id()
    part_number = F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "long"
    )
    return (
        F.shiftleft(F.coalesce(part_number, F.lit(0)), _ROW_BITS)
        + metadata["row_index"]
    )


def doc_id_from_key(doc_key: ColumnLike) -> Column:
    """Recover the nullable ``doc_id`` from the first column of the document key."""
    return F.nullif(doc_key, F.lit(_MAX_ID))
