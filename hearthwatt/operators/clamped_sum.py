"""A running sum that is clamped to its bounds after every row.

No window function can do this, since each step depends on the clamped result of the previous one. But
a step is a function ``x -> min(max(x + shift, floor), ceiling)``, and such functions are closed under
composition. So rows are range-partitioned into blocks, each block's steps are composed independently,
and the per-block functions are composed to find each block's initial value. No task needs all rows of a key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.operators.keys import last_per_key
from hearthwatt.sources.scratch import materialize_checkpoint

_STEP_COLUMNS = ("_shift", "_floor", "_ceiling")


def with_clamped_sum(
    df: DataFrame,
    output_col: str,
    key: Sequence[str],
    order: Sequence[str],
    *,
    change: Column,
    start: Column,
    ceiling: Column,
) -> DataFrame:
    """Add a running sum of ``change`` that begins at ``start`` and is clamped to ``0..ceiling`` after each row.

    ``start`` and ``ceiling`` are constant per key. Neither they nor ``key`` or ``change`` may be null.
    """
    block_key = [*key, "_block"]
    steps = df.select(
        "*",
        start.alias("_start"),
        F.least(F.greatest(change, -ceiling), ceiling).cast("double").alias("_shift"),
        F.lit(0.0).alias("_floor"),
        ceiling.cast("double").alias("_ceiling"),
    )
    blocks = _compose_steps(steps.repartitionByRange(*key, *order), key, order)
    block_prefixes = materialize_checkpoint(
        blocks.withColumn("_block", F.spark_partition_id())
    )
    block_summaries = last_per_key(
        block_prefixes.select(*block_key, *order, "_start", *_STEP_COLUMNS),
        block_key,
        order,
    )
    previous_block_sum = F.lag(_apply_step("_start")).over(
        Window.partitionBy(*key).orderBy("_block")
    )
    carry_ins = (
        _compose_steps(block_summaries.repartition(*key), key, ["_block"])
        .select(*block_key, previous_block_sum.alias("_entry"))
        .filter(F.col("_entry").isNotNull())
    )
    # Only a block's first key can continue from another block, so the broadcast has at most one row per partition.
    return (
        block_prefixes.join(F.broadcast(carry_ins), block_key, "left")
        .withColumn("_entry", F.coalesce("_entry", "_start"))
        .select(*df.columns, _apply_step("_entry").alias(output_col))
    )


def _apply_step(value_col: str) -> Column:
    return F.least(F.greatest(F.col(value_col) + F.col("_shift"), "_floor"), "_ceiling")


def _compose_steps(
    steps: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compose each row's step with all preceding steps in its group and partition (an inclusive prefix scan)."""

    def prefix_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_row: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            # A group may continue from the previous batch, whose last row holds the composition so far.
            table = pa.Table.from_batches([*last_row, batch])
            key_changes = [
                pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
                for name in group_cols
            ]
            group_ids = np.concatenate([[0], np.any(key_changes, axis=0).cumsum()])
            shift, floor, ceiling = (
                table[name].to_numpy().copy() for name in _STEP_COLUMNS
            )
            stride = 1
            while (
                left_idx := np.flatnonzero(group_ids[stride:] == group_ids[:-stride])
            ).size:
                right_idx = left_idx + stride
                bounds = (
                    np.stack([floor[left_idx], ceiling[left_idx]]) + shift[right_idx]
                )
                floor[right_idx], ceiling[right_idx] = bounds.clip(
                    floor[right_idx], ceiling[right_idx]
                )
                shift[right_idx] += shift[left_idx]
                stride *= 2
            composed = dict(zip(_STEP_COLUMNS, (shift, floor, ceiling)))
            columns = [composed.get(name, table[name]) for name in table.column_names]
            (result,) = (
                pa.table(columns, schema=table.schema)
                .slice(len(last_row))
                .combine_chunks()
                .to_batches()
            )
            last_row = [result[-1:]]
            yield result

    return steps.sortWithinPartitions(*group_cols, *order).mapInArrow(
        prefix_scan, steps.schema
    )
