"""Read raw topic records from a Kafka cluster or its Parquet archive."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.model import TOPIC_RECORDS
from hearthwatt.sources.inputs import read_table, stream_table

KAFKA_SCHEME = "kafka://"
# Approximate size of a reading, needed because the Kafka source limits batches by record count, not bytes.
_TYPICAL_RECORD_BYTES = 150
# Cap the records per task so that a high-volume topic with a single partition is still read in parallel.
_RECORDS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Topics:
    """A topic subscription that always starts from the earliest offset.

    Attributes:
        source: ``kafka://host:port[,host:port]``, or a directory containing ``topic_records.parquet``.
            Consumer settings go in the query string: ``kafka://host:port?group.id=meters&client.rack=a``.
        topic: a single topic to read, without its prefix. If unset, all topics with the prefix are read.
        prefix: the deployment-specific topic name prefix.
    """

    source: str
    topic: str | None = None
    prefix: str = ""

    @property
    def is_kafka(self) -> bool:
        """Whether the records come from a broker rather than the archive."""
        return self.source.startswith(KAFKA_SCHEME)

    @property
    def fingerprint(self) -> str:
        """A subscription id that identifies a stream's checkpoint. It is stable across source address changes."""
        return hashlib.sha256(
            repr((self.is_kafka, self.prefix, self.topic)).encode()
        ).hexdigest()[:12]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records from the earliest to the latest offset as a batch."""
        if self.is_kafka:
            return from_kafka(
                spark.read.format("kafka").options(**self.kafka_options()).load()
            )
        return self._chosen(read_table(spark, self.source, TOPIC_RECORDS))

    def stream(
        self, spark: SparkSession, bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Stream all records, starting from the earliest offset."""
        if self.is_kafka:
            return from_kafka(
                spark.readStream.format("kafka")
                .options(**self.kafka_options(bytes_per_batch))
                .load()
            )
        return self._chosen(
            stream_table(spark, self.source, TOPIC_RECORDS, bytes_per_batch)
        )

    def kafka_options(self, bytes_per_batch: int | None = None) -> dict[str, str]:
        """Build the options for Spark's Kafka connector. Offsets missing from the broker do not fail the job."""
        servers, _, query_string = self.source.removeprefix(KAFKA_SCHEME).partition("?")
        options = {
            "kafka.bootstrap.servers": servers,
            **{
                f"kafka.{name}": value
                for name, value in parse_qsl(query_string, strict_parsing=True)
            },
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
        }
        if "kafka.group.id" not in options:
            options["groupIdPrefix"] = "hearthwatt"
        if self.topic is None:
            options["subscribePattern"] = f"{re.escape(self.prefix)}.*"
        else:
            options["subscribe"] = self.prefix + self.topic
        if bytes_per_batch:
            options["maxOffsetsPerTrigger"] = str(
                max(1, bytes_per_batch // _TYPICAL_RECORD_BYTES)
            )
        return options

    def _chosen(self, records: DataFrame) -> DataFrame:
        if self.topic is not None:
            return records.filter(F.col("topic") == self.prefix + self.topic)
        return (
            records.filter(F.col("topic").startswith(self.prefix))
            if self.prefix
            else records
        )


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the archive schema."""
    return records.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("payload"),
    )
