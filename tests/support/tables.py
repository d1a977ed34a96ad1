"""Build small input tables from Python rows. Omitted columns default to null."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthwatt.sources.table import Table

Rows = Iterable[Mapping[str, object]]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_ms(text: str) -> int:
    return (parse_utc(text) - parse_utc("1970-01-01")) // timedelta(milliseconds=1)


def from_epoch_ms(epoch_ms: int) -> datetime:
    return parse_utc("1970-01-01") + timedelta(milliseconds=epoch_ms)


def records(*payloads: object, topic: str = "site", start: int = 0) -> list[dict]:
    """Build topic records with consecutive offsets, one second apart. Dicts are serialized as JSON and strings encoded as UTF-8."""

    def encode_payload(payload: object) -> bytes | None:
        text = json.dumps(payload) if isinstance(payload, dict) else payload
        return text.encode() if isinstance(text, str) else text

    return [
        {
            "topic": topic,
            "partition_no": 0,
            "msg_offset": offset,
            "arrived_at": parse_utc("2024-02-01") + timedelta(seconds=offset),
            "payload": encode_payload(payload),
        }
        for offset, payload in enumerate(payloads, start)
    ]


def readings(*overrides: Mapping[str, object], start: int = 1) -> list[dict]:
    """Build one reading per override, with consecutive ids. Defaults to a valid reading for device D."""
    defaults = {
        "hogar": "H",
        "tipo_disp": "nevera",
        "id_disp": "D",
        "e": 100.0,
        "pmax": 250.0,
        "v": 230.0,
        "i": 1.0,
    }
    timestamps = {
        "tm": to_epoch_ms("2024-02-01"),
        "received_at": parse_utc("2024-02-01"),
    }
    return [
        {"reading_id": reading_id, **defaults, **timestamps, **override}
        for reading_id, override in enumerate(overrides, start)
    ]


def create_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))
    )


def create_df_from_tuples(
    spark: SparkSession, ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    column_names = StructType.fromDDL(ddl).names
    return create_df(
        spark, Table("rows", ddl, ()), (dict(zip(column_names, row)) for row in rows)
    )


def write_tables(source_dir: Path, tables: Mapping[Table, Rows]) -> str:
    """Append one Parquet file to each table under ``source_dir``, and return the path for use as a job's source."""
    for table, rows in tables.items():
        table_dir = source_dir / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / "_unfinished")
        (table_dir / "_unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(source_dir)
