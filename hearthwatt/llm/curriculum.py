"""Mix sources with weights that vary over training, using only built-in Spark functions.

Training time runs from 0 to 1. A source's schedule is a piecewise linear weight function with evenly
spaced knots. Its integral determines how many words the source contributes, and its normalised cumulative
integral (CDF) determines when. Inverting the CDF gives each document its own position, so a single
range-partitioned sort interleaves all sources without a sequential merge.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.llm.rows import has_unique_ids, unnest_rows
from hearthwatt.llm.words import word_count
from hearthwatt.llm.workspace import settled
from hearthwatt.operators.ordered import (
    preceding_rows_window,
    with_range_blocks,
    with_row_number,
)
from hearthwatt.operators.skew import join_dimension

# Maps a source and its rank (zero-based, in code point order, nulls last) to its schedule.
ScheduleSelector = Callable[[Column, Column], Column]

# Each source's documents are shuffled into blocks, so the source-wide prefix sum only runs over block totals.
_BLOCKS_PER_PARTITION = 8


def schedules_by_name(
    weights: Mapping[str | None, Sequence[float]], default: Sequence[float] = (0,)
) -> ScheduleSelector:
    """Select schedules by source name, such as ``{"web": [3, 1], "books": [1, 1, 4]}``."""

    def select_schedule(source: Column, _rank: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), _build_schedule(knots))
            for name, knots in weights.items()
        )
        return F.coalesce(*cases, _build_schedule(default))

    return select_schedule


def round_robin_schedules(*weights: Sequence[float]) -> ScheduleSelector:
    """Assign schedules to sources round-robin, in rank order."""
    return lambda _source, rank: F.get(
        F.array(*map(_build_schedule, weights)), (rank % len(weights)).cast("int")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: ScheduleSelector,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each row is sampled during training. Rows are sorted by their first position.

    ``budget`` times the total word count is allocated to sources in proportion to the areas under their
    schedules. Each source is capped at ``max_repeats`` times its own word count; the excess is redistributed
    among the others. A source cycles through its documents in shuffled order and samples a whole document
    if its midpoint falls within the target. It therefore misses the target by at most half a document.

    Returns ``doc_id``, ``source``, ``size`` (word count of ``text``), the source's ``source_size`` and ``target``,
    ``positions`` (the training time of each sample) and ``taken`` (words sampled). No text is shuffled. The
    result is deterministic for a given ``seed``.

    Null is treated as a regular source. Texts without words are never sampled. Rows with a null or duplicate
    ``doc_id`` are included. Rows with the same id, text and source are spread over training like distinct
    rows, but which of them gets which position is unspecified.
    """
    planned = _assign_positions(
        _with_size_and_shuffle_key(docs, ["doc_id", "source"], seed),
        schedules,
        budget,
        max_repeats,
    )
    sorted_plan = planned.orderBy(F.get("positions", 0).asc_nulls_last(), "ticket")
    sampled_words = F.col("size") * F.size("positions")
    return unnest_rows(
        sorted_plan, "size", "source_size", "target", "positions", taken=sampled_words
    )


def mix_in_training_order(
    docs: DataFrame,
    schedules: ScheduleSelector,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix planned by :func:`plan_curriculum`: one unchanged row per sample, range-sorted by position."""
    planned = _assign_positions(
        _with_size_and_shuffle_key(docs, ["*"], seed), schedules, budget, max_repeats
    )
    return unnest_rows(
        planned.withColumn("position", F.explode("positions")).orderBy(
            "position", "ticket"
        )
    )


def _with_size_and_shuffle_key(
    docs: DataFrame, passthrough_cols: Sequence[str], seed: int
) -> DataFrame:
    """Nest ``passthrough_cols`` in ``row`` and add ``origin``, ``size``, ``ticket`` (shuffle key) and ``block``."""
    sized_docs = docs.select(
        F.struct(*passthrough_cols).alias("row"),
        # Wrap the source in a struct to make it a null-safe join and grouping key.
        F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("ticket"),
    )
    keyed_docs = (
        sized_docs if has_unique_ids(docs) else _salt_duplicate_shuffle_keys(sized_docs)
    )
    # Blocks are shuffle key ranges, so the block count does not affect the order.
    block_bits = (
        _BLOCKS_PER_PARTITION
        * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    return keyed_docs.withColumn("block", F.shiftright("ticket", 64 - block_bits))


def _salt_duplicate_shuffle_keys(docs: DataFrame) -> DataFrame:
    """Rehash duplicate shuffle keys with a row number as salt, so that duplicates do not skew a single block."""
    dup_keys = settled(
        docs.groupBy("ticket").count().filter("count > 1").select("ticket")
    )
    unique_rows, dup_rows = (
        join_dimension(docs, dup_keys, ["ticket"], how, spread_by=["ticket"])
        for how in ("anti", "semi")
    )
    with_partition_id = settled(dup_rows.withColumn("lane", F.spark_partition_id()))
    numbered = with_row_number(
        with_partition_id, "copy", ["origin", "ticket"], ["size"], "lane"
    )
    salted = numbered.withColumn("ticket", F.xxhash64("ticket", "copy"))
    return unique_rows.unionByName(settled(salted.select(docs.columns)))


def _assign_positions(
    docs: DataFrame, schedules: ScheduleSelector, budget: float, max_repeats: int
) -> DataFrame:
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "The budget must not be negative, and a document must be allowed once."
        )
    blocks = settled(
        docs.groupBy("origin", "block").agg(F.sum("size").alias("block_size"))
    )
    block_offsets = blocks.join(
        _compute_source_targets(blocks, schedules, budget, max_repeats), "origin"
    ).withColumn(
        "block_start", _exclusive_prefix_sum("block_size", ["origin"], "block")
    )
    midpoint = (
        F.col("block_start")
        + _exclusive_prefix_sum("size", ["origin", "block"], "ticket")
        + F.col("size") / 2
    )
    epoch_offsets = F.array(
        *(
            F.col("middle") + epoch * F.col("source_size")
            for epoch in range(max_repeats)
        )
    )
    sampled = F.filter(
        epoch_offsets, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    return (
        docs.join(block_offsets, ["origin", "block"])
        .withColumn("middle", midpoint)
        .withColumn(
            "positions",
            F.transform(
                sampled,
                lambda offset: _invert_cumulative_demand(offset / F.col("target")),
            ),
        )
    )


def _exclusive_prefix_sum(
    value_col: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    return F.coalesce(
        F.sum(value_col).over(preceding_rows_window(partition_cols, [order_col])),
        F.lit(0),
    )


def _build_schedule(weights: Sequence[float]) -> Column:
    """Build a schedule struct with its mean ``weight`` and its linear ``segments``, normalised to unit area."""
    if not weights or min(weights) < 0:
        raise ValueError("A schedule needs at least one weight, and none below zero.")
    knot_pairs = list(pairwise(weights)) or [(weights[0], weights[0])]
    *prefix_areas, total_area = accumulate(
        ((left + right) / 2 for left, right in knot_pairs), initial=0.0
    )
    scale = 1 / total_area if total_area else 0.0
    segments = (
        F.struct(
            F.lit(i / len(knot_pairs)).alias("time"),
            F.lit(prefix_area * scale).alias("due"),
            F.lit(left * scale * len(knot_pairs)).alias("rate"),
            F.lit((right - left) * scale * len(knot_pairs) ** 2).alias("slope"),
        )
        for i, (prefix_area, (left, right)) in enumerate(
            zip(prefix_areas, knot_pairs, strict=True)
        )
    )
    return F.struct(
        F.lit(total_area / len(knot_pairs)).alias("weight"),
        F.array(*segments).alias("segments"),
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Invert the schedule's CDF: solve ``due + rate * t + slope * t**2 / 2 = fraction`` in the matching segment."""
    segment = F.element_at(
        F.filter("schedule.segments", lambda candidate: candidate["due"] < fraction), -1
    )
    remainder = fraction - segment["due"]
    rate = segment["rate"]
    sqrt_discriminant = F.sqrt(
        F.greatest(rate * rate + 2 * segment["slope"] * remainder, F.lit(0.0))
    )
    return segment["time"] + F.coalesce(
        F.try_divide(2 * remainder, rate + sqrt_discriminant), F.lit(0.0)
    )


def _compute_source_targets(
    blocks: DataFrame, schedules: ScheduleSelector, budget: float, max_repeats: int
) -> DataFrame:
    """Compute each source's size, schedule and target word count. Scales to any number of sources."""
    source = F.col("origin.source")
    order = [source.asc_nulls_last()]
    source_sizes = blocks.groupBy("origin").agg(
        F.sum("block_size").alias("source_size")
    )
    ranked = with_row_number(
        with_range_blocks(source_sizes, "range", [], order), "rank", [], order, "range"
    )
    sources = settled(
        ranked.select(
            "origin",
            "source_size",
            schedules(source, F.col("rank") - 1).alias("schedule"),
        )
    )

    weight = F.col("schedule.weight")
    max_words = max_repeats * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(max_words, words_per_weight * weight)
            )
        words_per_weight = next_estimate
