"""Running aggregates and exact ranks within groups of any size.

A plain window sorts a whole group in one task. Here a group is split into ordered blocks: time
buckets where these are known to be small, otherwise :func:`with_range_blocks`. Rows are sorted only
within their block, and just one summary row per block passes through a window over the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthwatt.functions import ColumnLike, column
from hearthwatt.operators.keys import join_null_safe
from hearthwatt.sources.scratch import materialize_checkpoint

# Values are bucketed on a log scale, with this many blocks per unit.
_BLOCKS_PER_LOG_UNIT = 1_024


def preceding_rows_window(
    partition: Sequence[ColumnLike], order: Sequence[ColumnLike]
) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*partition)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_range_blocks(
    df: DataFrame, output_col: str, key: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Add a block id that is non-decreasing in ``key`` and ``order``, which must uniquely identify a row.

    Each block is one range partition, so sizes are balanced for any value distribution. Partition
    boundaries are sampled, so the result is checkpointed to keep them stable for downstream steps.
    """
    return materialize_checkpoint(
        df.repartitionByRange(*key, *order).withColumn(
            output_col, F.spark_partition_id()
        )
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: ColumnLike,
    key: Sequence[str],
    order: Sequence[ColumnLike],
    block: ColumnLike,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows of the same ``key``, or null for the first row.

    ``block`` must be non-decreasing in ``order``.
    """
    with_prefix = _with_block_prefix_aggregate(df, key, block, F.max(value), F.max)
    local_max = F.max(value).over(preceding_rows_window([*key, "_block"], order))
    return with_prefix.withColumn(output_col, F.greatest(local_max, "_carry")).drop(
        "_block", "_carry"
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    key: Sequence[str],
    order: Sequence[ColumnLike],
    block: ColumnLike,
) -> DataFrame:
    """Add a 1-based row number per ``key``. ``block`` must be non-decreasing in ``order``."""
    with_prefix = _with_block_prefix_aggregate(df, key, block, F.count("*"), F.sum)
    local_row_number = F.row_number().over(
        Window.partitionBy(*key, "_block").orderBy(*order)
    )
    return with_prefix.withColumn(
        output_col, local_row_number + F.coalesce("_carry", F.lit(0))
    ).drop("_block", "_carry")


def _with_block_prefix_aggregate(
    df: DataFrame,
    key: Sequence[str],
    block: ColumnLike,
    block_agg: Column,
    combine_fn: Callable[[str], Column],
) -> DataFrame:
    """Add ``_block`` and ``_carry``, the combined aggregate of the key's preceding blocks."""
    with_block = df.withColumn("_block", column(block))
    prefix_aggregates = (
        with_block.groupBy(*key, "_block")
        .agg(block_agg.alias("_carry"))
        .withColumn(
            "_carry", combine_fn("_carry").over(preceding_rows_window(key, ["_block"]))
        )
        .filter(F.col("_carry").isNotNull())
    )
    return with_block.join(prefix_aggregates, [*key, "_block"], "left")


def compute_order_statistics(
    histogram: DataFrame,
    key: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact order statistics per ``key``: the ``count`` of values and a column for each of ``ranks``.

    The ``count`` column of ``histogram`` holds the frequency of each finite value in ``value_col``; nulls
    are not counted. Each entry of ``ranks`` maps the number of values to a 1-based ascending rank.
    Only blocks that contain a requested rank are sorted.
    """
    magnitude = F.floor(
        F.log1p(F.abs(F.col(value_col).cast("double"))) * _BLOCKS_PER_LOG_UNIT
    )
    with_block = histogram.select(
        *key,
        value_col,
        F.when(F.col(value_col).isNull(), 0).otherwise(F.col("count")).alias("_count"),
        F.when(F.col(value_col) < 0, -magnitude).otherwise(magnitude).alias("_block"),
    )

    def contains_rank(rank_fn: Callable[[Column], Column]) -> Column:
        return (rank_fn(F.col("_size")) - F.col("_before")).between(1, F.col("_count"))

    def sum_counts(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("_count").over(window), F.lit(0))

    target_blocks = (
        with_block.groupBy(*key, "_block")
        .agg(F.sum("_count").alias("_count"))
        .withColumns(
            {
                "_before": sum_counts(preceding_rows_window(key, ["_block"])),
                "_size": sum_counts(Window.partitionBy(*key)),
            }
        )
        .filter(F.array_contains(F.array(*map(contains_rank, ranks.values())), True))
        .drop("_count")
    )
    return (
        join_null_safe(with_block, target_blocks, [*key, "_block"], "inner")
        .withColumn(
            "_before",
            F.col("_before")
            + sum_counts(preceding_rows_window([*key, "_block"], [value_col])),
        )
        .groupBy(*key, F.col("_size").alias("count"))
        .agg(
            *(
                F.max(F.when(contains_rank(rank_fn), F.col(value_col))).alias(name)
                for name, rank_fn in ranks.items()
            )
        )
    )


def percentile_rank(percent: int) -> Callable[[Column], Column]:
    """Return the rank function ``n -> ceil(n * percent / 100)`` for :func:`compute_order_statistics`."""
    return lambda size: F.call_function("div", size * percent + 99, F.lit(100))


def compute_medians(
    histogram: DataFrame, key: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the ``count`` and exact median per ``key``, averaging the two middle values for an even count."""
    lower_rank = percentile_rank(50)
    middle_values = compute_order_statistics(
        histogram,
        key,
        value_col,
        {"_lower": lower_rank, "_upper": lambda size: lower_rank(size + 1)},
    )
    return middle_values.select(
        *key, "count", (F.col("_lower") / 2 + F.col("_upper") / 2).alias(output_col)
    )
