"""Bin packing of document pieces into as few training sequences as possible, without splitting them further."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.llm.packing_plan import PackingPattern, count_sequences, plan_sequences
from hearthwatt.llm.rows import folded, unnest_rows
from hearthwatt.llm.workspace import settled
from hearthwatt.operators.ordered import with_row_number

# Number of quantile ranges (phases) of the sort key. Within a phase, equal-length pieces are interchangeable.
ORDER_PHASES = 64

_SLOT_SCHEMA = (
    "places long, unplaced long, times long, first_sequence long, first_offset long"
)


def pack_pieces(
    pieces: DataFrame, capacity: int, order: str | None = None
) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and ``offset``. Each sequence is filled contiguously from 0.

    The plan is global, so it does not depend on how lengths are distributed across files. Only a histogram
    of at most ``capacity`` rows is collected, and only the plan (one row per length) is broadcast. Pieces of
    each length are then distributed evenly across their planned slots. Pieces that fill a whole sequence
    skip the shuffle. Sequence ids are not consecutive.

    If ``order`` names a numeric column, each sequence gets pieces at similar percentiles of that column
    within their respective lengths, without using extra sequences. This groups pieces from the same stage of
    a curriculum, provided each length is frequent and occurs throughout. Nulls in ``order`` sort first.

    Duplicate rows are packed separately, and ties are broken arbitrarily. Rows whose length is null, below 1
    or above ``capacity`` cannot be packed and get nulls.
    """
    length = F.col("length")
    sort_key = (F.col(order) if order else F.lit(None)).cast("double")
    nested = settled(
        folded(
            pieces,
            length=length.cast("long"),
            due=sort_key,
            serial=F.monotonically_increasing_id(),
        )
    )
    is_short = F.coalesce(length.between(1, capacity - 1), F.lit(False))
    short_pieces = nested.filter(is_short)
    histogram = dict(short_pieces.groupBy("length").count().collect())
    patterns = plan_sequences(histogram, capacity)
    slots = nested.sparkSession.createDataFrame(
        _build_slots(patterns, histogram),
        f"length long, slots array<struct<{_SLOT_SCHEMA}>>",
    )

    bucket = _lane(
        histogram, capacity, _compute_phase_boundaries(short_pieces) if order else []
    )
    ranked = with_row_number(
        short_pieces, "rank", ["length"], ["due", "serial"], bucket
    )
    assigned = ranked.join(F.broadcast(slots), "length").withColumn(
        "place", _assign_slot(F.col("rank") - 1, F.col("slots"))
    )
    index_in_slot = F.col("place.turn")
    slot = F.col("place.slot")
    packed = assigned.select(
        "row",
        (
            slot["first_sequence"]
            + F.call_function("div", index_in_slot, slot["times"])
        ).alias("sequence_id"),
        (slot["first_offset"] + index_in_slot % slot["times"] * length).alias("offset"),
    )
    n_planned = count_sequences(patterns)
    full_or_invalid = nested.filter(~is_short).select(
        "row",
        F.when(length == capacity, n_planned + F.col("serial")),
        F.when(length == capacity, 0),
    )
    return unnest_rows(packed.union(full_or_invalid), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, order: str | None = None) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``token_ids``, ``doc_ids`` and ``lengths``.

    If ``order`` is given, sequences are globally sorted by that column's value for their longest piece.
    """
    piece = F.struct("offset", "doc_id", "length", "token_ids")
    sort_key = F.col(order) if order else F.lit(0)
    assigned = packed.filter(F.col("sequence_id").isNotNull())
    sequences = assigned.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(piece)).alias("pieces"),
        F.max_by(sort_key, F.struct("length", "offset")).alias("due"),
    )
    return (sequences.orderBy("due", "sequence_id") if order else sequences).select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
    )


def _build_slots(
    patterns: Sequence[PackingPattern], histogram: Mapping[int, int]
) -> list[tuple[int, list[tuple[int, ...]]]]:
    """Return each length with one ``_SLOT_SCHEMA`` tuple per pattern that contains it.

    ``unplaced`` is the number of pieces of that length not assigned to earlier slots.
    """
    slots = defaultdict(list)
    remaining = Counter(histogram)
    first_sequence = 0
    for contents, n_sequences in patterns:
        offset = 0
        for length, count in contents:
            slots[length].append(
                (count * n_sequences, remaining[length], count, first_sequence, offset)
            )
            remaining[length] -= count * n_sequences
            offset += count * length
        first_sequence += n_sequences
    return list(slots.items())


def _compute_phase_boundaries(df: DataFrame) -> list[float]:
    probabilities = [phase / ORDER_PHASES for phase in range(1, ORDER_PHASES)]
    return sorted(set(df.approxQuantile("due", probabilities, 0.1 / ORDER_PHASES)))


def _lane(
    histogram: Mapping[int, int], capacity: int, boundaries: Sequence[float]
) -> Column:
    """Return a salted bucket id for row numbering.

    The n pieces of a length use about sqrt(n) buckets per phase, which avoids skew even if all sort keys tie.
    """
    buckets_by_length = F.lit(
        np.array(
            [math.isqrt(histogram.get(length, 0)) + 1 for length in range(capacity)]
        )
    )
    n_buckets = F.get(buckets_by_length, F.col("length").cast("int"))
    phase = (
        F.size(F.filter(F.lit(list(boundaries)), lambda bound: bound < F.col("due")))
        if boundaries
        else F.lit(0)
    )
    return phase * n_buckets + F.pmod(F.xxhash64("serial"), n_buckets)


def _assign_slot(piece_index: Column, slots: Column) -> Column:
    """Map a piece's index within its length to a struct of its ``slot`` and its index in that slot (``turn``).

    Each slot takes evenly spaced pieces from those not assigned to earlier slots, so every slot spans the
    full range of the sort key and preserves its order.
    """

    def try_assign(acc: Column, slot: Column) -> Column:
        def count_assigned_before(index: Column) -> Column:
            # Use decimal because the product of two piece counts can overflow 64 bits.
            numerator = index.cast("decimal(19)") * slot["places"] + F.shiftright(
                slot["unplaced"], 1
            )
            return F.call_function("div", numerator, slot["unplaced"])

        n_assigned = count_assigned_before(acc["turn"])
        return (
            F.when(acc["slot"].isNotNull(), acc)
            .when(
                count_assigned_before(acc["turn"] + 1) > n_assigned,
                F.struct(n_assigned.alias("turn"), slot.alias("slot")),
            )
            .otherwise(acc.withField("turn", acc["turn"] - n_assigned))
        )

    return F.aggregate(
        slots,
        F.struct(
            piece_index.alias("turn"),
            F.lit(None).cast(f"struct<{_SLOT_SCHEMA}>").alias("slot"),
        ),
        try_assign,
    )
