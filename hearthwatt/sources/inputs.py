"""Batch and streaming readers for input tables stored as ``NAME.parquet`` files or directories.

The source directory may also be a warehouse root, so one job can read the context tables written by another.
Feeds, which external producers append files to, are read directly from those files. If there is no readings
archive, the ingested points are used as a fallback, so every batch job can also run on topic data alone.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.model import CONTEXT_TABLES, POINTS, READINGS, RECORD_KEY
from hearthwatt.sources.table import Table
from hearthwatt.sources.warehouse import Warehouse


def read_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read one table with its declared schema."""
    return read_tables(spark, source, table)[0]


def read_tables(spark: SparkSession, source: str, *tables: Table) -> list[DataFrame]:
    """Read several tables in the given order. A published context table takes precedence over its export."""
    warehouse = Warehouse(spark, source)
    snapshot = warehouse.snapshot()

    def load_table(table: Table) -> DataFrame:
        if table in CONTEXT_TABLES and snapshot.exists(table):
            return snapshot.read(table)
        if (
            table == READINGS
            and snapshot.exists(POINTS)
            and not warehouse.log.find(".", f"{table.name}.parquet")
        ):
            return points_as_readings(snapshot.read(POINTS))
        return spark.read.schema(table.ddl).parquet(
            f"{source.rstrip('/')}/{table.name}.parquet"
        )

    return [load_table(table) for table in tables]


def points_as_readings(points: DataFrame) -> DataFrame:
    """Convert stored points to the schema of the readings archive.

    Points store missing values as 0, so their flags are used to restore a null voltage or, failing that, current.
    Points from a topic use the hash of their record key as ``reading_id``. Points from an archive use the
    Unix epoch as ``received_at``.
    """
    is_voltage_missing = (F.col("voltage") == 0) & (F.col("low_voltage_flag") == 0)
    is_current_missing = ~is_voltage_missing & (F.col("has_measurements") == 0)
    restored_cols = {
        "reading_id": F.when(F.isnull("arrived_at"), F.col("reading_id")).otherwise(
            F.xxhash64(*RECORD_KEY)
        ),
        "e": F.col("energy_wh"),
        "v": F.when(~is_voltage_missing, F.col("voltage")),
        "i": F.when(~is_current_missing, F.col("current")),
        "received_at": F.coalesce("arrived_at", F.timestamp_millis(F.lit(0))),
    }
    return READINGS.conform(points.withColumns(restored_cols))


def stream_table(
    spark: SparkSession, source: str, table: Table, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream a table starting from its oldest file, picking up new files as they arrive."""
    reader = spark.readStream.schema(table.ddl)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
    escaped_dir = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", source.rstrip("/"))
    return reader.parquet(f"{escaped_dir}/{{{table.name}.parquet}}")
