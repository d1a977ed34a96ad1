"""Ingest a batch of raw records: store valid readings as points and quarantine everything else."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.model import ARRIVAL_ORDER, POINTS, READING_FIELDS
from hearthwatt.plans.config import may_be_config
from hearthwatt.plans.points import build_topic_point_rows
from hearthwatt.plans.telemetry import (
    REJECTED_RECORDS,
    is_accepted,
    with_reading_fields,
    with_reject_reason,
)
from hearthwatt.sources.warehouse import Transaction


def decode_and_validate_records(records: DataFrame) -> DataFrame:
    """Decode records and add a ``reason`` to rejects. Only rejects and possible config messages keep ``payload``."""
    decoded = with_reading_fields(records.select(*ARRIVAL_ORDER, "payload"))
    payload = F.when(~is_accepted() | may_be_config(), F.col("payload"))
    return with_reject_reason(decoded).select(
        *ARRIVAL_ORDER, *READING_FIELDS, "reason", payload.alias("payload")
    )


def store_records(tx: Transaction, decoded_records: DataFrame) -> None:
    """Write accepted records to the point table and rejects to the quarantine table. This is idempotent."""
    tx.append(POINTS, build_topic_point_rows(decoded_records))
    tx.upsert(REJECTED_RECORDS, decoded_records.filter(~is_accepted()))
