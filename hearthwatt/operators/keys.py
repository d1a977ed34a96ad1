"""Key-based operators: deduplication, null-safe joins and surrogate ids."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKETS = 16_384


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row by ``order`` for each ``key``.

    This is an aggregation, so each task shuffles one candidate per key regardless of key frequency.
    """
    return _select_row_per_key(df, key, order, F.min)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row by ``order`` for each ``key``. Nulls in ``order`` sort first."""
    return _select_row_per_key(df, key, order, F.max)


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    types = dict(df.dtypes)
    struct_cols = [name for name in dict.fromkeys([*order, *types]) if name not in key]
    # This is a sort-based aggregation, which is fastest when a time or offset column precedes string ids.
    group_cols = sorted(key, key=lambda name: types[name] != "bigint")
    deduplicated = df.groupBy(*group_cols).agg(
        agg_fn(F.struct(*struct_cols)).alias("_winner")
    )
    return deduplicated.select(
        *(name if name in key else f"_winner.{name}" for name in df.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` using null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose ``key`` is not in ``right``, using null-safe equality."""
    return join_null_safe(left, right.select(*key), key, "left_anti")


def with_surrogate_ids(
    df: DataFrame,
    output_col: str,
    key: Sequence[str],
    above: int,
    num_buckets: int = ID_BUCKETS,
) -> DataFrame:
    """Add a unique integer id greater than ``above`` as ``output_col``. Rows must be unique by ``key``.

    Keys are hashed into buckets, and bucket ``b`` assigns offsets ``b + 1``, ``b + 1 + num_buckets`` and
    so on. This needs one shuffle and no global sort, and is deterministic across task retries. Like a
    database sequence it may leave gaps; a single bucket leaves none.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(num_buckets))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("long") - 1
    )
    return df.withColumn(output_col, row_index * num_buckets + bucket + (above + 1))
