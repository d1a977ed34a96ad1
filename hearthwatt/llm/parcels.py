"""Batched shuffle of large numbers of small records into task-sized buckets.

Each Spark row adds tens of bytes of overhead and has to be sorted, so a task serializes the records for
each bucket into one compressed Arrow batch (the ``parcel`` column). With very many buckets those batches
would be tiny, so records are shuffled as plain rows instead. Each bucket gets the same records either way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthwatt.llm.arrays import release_memory, run_offsets, sort_with_indices

MAX_PARCELLED_BUCKETS = 1_024

Batches = Iterator[pa.RecordBatch]


class BucketShuffle:
    """Shuffles records with the DDL schema ``columns`` into at least ``needed`` buckets."""

    def __init__(self, spark: SparkSession, columns: str, needed: int) -> None:
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._tasks = max(
            min(needed, shuffle_partitions), spark.sparkContext.defaultParallelism
        )
        # Give every task the same number of buckets. Hash partitioning so few keys would cause heavy skew.
        self.buckets = math.ceil(needed / self._tasks) * self._tasks
        self.is_parcelled = self.buckets <= MAX_PARCELLED_BUCKETS
        self.row_columns = (
            f"bucket int, {'parcel binary' if self.is_parcelled else columns}"
        )

    def rows(self, records: pa.RecordBatch, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Encode records and their bucket ids as shuffle rows with the schema ``row_columns``. Runs inside a task."""
        if not self.is_parcelled:
            return records.add_column(
                0, "bucket", pa.array(bucket_ids.astype(np.int32))
            )
        bucket_ids, order = sort_with_indices(bucket_ids)
        records, offsets = records.take(order), run_offsets(bucket_ids)
        payloads = pa.array(
            [
                _serialize_batch(records[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ],
            pa.binary(),
        )
        return pa.record_batch(
            {"bucket": bucket_ids[offsets[:-1]].astype(np.int32), "parcel": payloads}
        )

    def deliver(
        self, rows: DataFrame, handler: Callable[[Batches], Batches], result_schema: str
    ) -> DataFrame:
        """Shuffle the rows and call ``handler`` once per bucket with an iterator over its record batches."""

        def process_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Python workers are reused, and the previous or next stage may load full texts into memory.
            release_memory()
            yield from handler(
                _deserialize_batches(batches)
                if self.is_parcelled
                else (b.drop_columns("bucket") for b in batches)
            )
            release_memory()

        return (
            rows.repartitionById(self._tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(process_bucket, result_schema)
        )


def _serialize_batch(records: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_batch(records)
    return sink.getvalue().to_pybytes()


def _deserialize_batches(batches: Batches) -> Batches:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for payload in batch["parcel"]:
            yield from pa.ipc.open_stream(payload.as_buffer(), options=options)
