"""Salted joins and group aggregates that spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is split into salt buckets (lanes) of about this size.
ROWS_PER_LANE = 20_000
MAX_LANES = 65_536
# Only the most frequent keys are salted. Any other key has under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
TOTAL_LANES = 1_024

_FACTS = "_facts"


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size shown by ``explain("cost")``. It is based on file sizes and ignores filter selectivity."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one or a few rows per key.

    A dimension within the size threshold is broadcast. Otherwise the join is salted: fact rows with a
    hot key are salted by a hash of ``spread_by``, and only the dimension rows of hot keys are
    replicated for each salt value. Hot keys are detected in ``traffic``, which defaults to ``facts``;
    pass an upstream stage of the facts if that is cheaper to scan. ``how`` must not keep unmatched
    dimension rows.

    The salt includes the input partition id, so exact duplicates are spread as well. A retried task
    has the same partition and the same rows, so it assigns the same salts.
    """
    on = list(on)
    if can_broadcast(dimension):
        return facts.join(F.broadcast(dimension), on, how)

    hot_keys = F.broadcast(_find_hot_keys(facts if traffic is None else traffic, on))
    num_salts = F.coalesce("_lanes", F.lit(1))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = rows.join(
            hot_keys, _hash_key(on) == F.col("_key_hash"), "left"
        )
        return with_salt_counts.select(*rows.columns, salt.alias("_lane"))

    salted_facts = with_salt(
        facts, F.pmod(F.hash(*spread_by, F.spark_partition_id()), num_salts)
    )
    replicated_dimension = with_salt(
        dimension, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dimension, [*on, "_lane"], how).drop("_lane")


def count_key_frequencies(facts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count rows per ``key``. Materialize the result to reuse it as ``traffic`` for joins on any of those columns."""
    return facts.groupBy(*key).agg(F.count("*").alias(_FACTS))


def _hash_key(key: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(name).cast("string") for name in key))


def _find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each hot key's hash and salt bucket count: at most MAX_HOT_KEYS rows of 12 bytes."""
    row_count = F.sum(_FACTS) if _FACTS in rows.columns else F.count("*")
    return (
        rows.groupBy(_hash_key(key).alias("_key_hash"))
        .agg(
            F.least(F.ceil(row_count / ROWS_PER_LANE), F.lit(MAX_LANES))
            .cast("int")
            .alias("_lanes")
        )
        .filter(F.col("_lanes") > 1)
        .orderBy(F.desc("_lanes"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], *aggregates: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add group aggregates to each row, as a window would, without shuffling a whole group to one task.

    Rows are salted by ``spread_by``, and a group's aggregates are replicated for each salt value it uses.
    Rows with a null key are dropped.
    """
    salted = rows.withColumn("_lane", F.pmod(F.hash(*spread_by), F.lit(TOTAL_LANES)))
    groups = salted.groupBy(*key).agg(
        *aggregates, F.collect_set("_lane").alias("_lane")
    )
    return salted.join(
        groups.withColumn("_lane", F.explode("_lane")), [*key, "_lane"]
    ).drop("_lane")
