"""Throttle events so that those retained are at least a given gap apart.

The first event of a key is retained, then the first one at least a full gap after it, and so on. Each
choice depends on the previous one, so most keys are scanned sequentially. A hot key with too many
events for one task is processed by pointer jumping instead, which gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.functions.clock import floor_div
from hearthwatt.operators.keys import union_all
from hearthwatt.operators.ordered import with_preceding_max
from hearthwatt.operators.skew import join_dimension
from hearthwatt.sources.scratch import materialize_table

MAX_SEQUENTIAL_EVENTS = 50_000
_BLOCKS_PER_GAP = 64


def throttle_events(
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap: int,
    max_sequential_events: int = MAX_SEQUENTIAL_EVENTS,
) -> DataFrame:
    """Return the retained events. ``events`` must be unique by ``key`` and ``time_col``, and is scanned repeatedly."""
    hot_keys = (
        events.groupBy(*key)
        .agg(
            F.count("*").alias("_events"),
            F.min(time_col).alias("_first"),
            F.max(time_col).alias("_last"),
        )
        .filter(F.col("_events") > max_sequential_events)
    )
    (longest_span,) = hot_keys.agg(F.max(F.col("_last") - F.col("_first"))).first()
    if longest_span is None:
        return _throttle_sequentially(events, key, time_col, gap)

    start_times = materialize_table(
        hot_keys.select(*key, F.col("_first").alias(time_col))
    )
    regular_events, hot_events = (
        join_dimension(events, start_times.select(*key), key, how, spread_by=[time_col])
        for how in ("anti", "semi")
    )
    retained_times = _throttle_by_pointer_jumping(
        hot_events.select(*key, time_col),
        start_times,
        key,
        time_col,
        gap,
        most_steps=longest_span // gap,
    )
    return union_all(
        [
            _throttle_sequentially(regular_events, key, time_col, gap),
            hot_events.join(retained_times, [*key, time_col], "left_semi"),
        ]
    )


def _throttle_sequentially(
    events: DataFrame, key: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    def append_if_gap_elapsed(acc: Column, event: Column) -> Column:
        gap_elapsed = event[time_col] - F.element_at(acc, -1)[time_col] >= gap
        return F.when(gap_elapsed, F.array_append(acc, event)).otherwise(acc)

    payload_cols = [name for name in events.columns if name not in (*key, time_col)]
    sorted_events = events.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct(time_col, *payload_cols))).alias("_queue")
    )
    return sorted_events.select(
        *key,
        F.inline(F.aggregate("_queue", F.slice("_queue", 1, 1), append_if_gap_elapsed)),
    )


def _throttle_by_pointer_jumping(
    times: DataFrame,
    start_times: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap: int,
    most_steps: int,
) -> DataFrame:
    """Return the times reachable from ``start_times``. Each iteration doubles the path length and jump distance."""
    reached, pointers = start_times, None
    for _ in range(most_steps.bit_length()):
        if pointers is None:
            pointers = materialize_table(_find_successors(times, key, time_col, gap))
        else:
            first_hops = pointers.withColumnsRenamed(
                {time_col: "_from", "_to": time_col}
            )
            two_hops = join_dimension(
                first_hops, pointers, [*key, time_col], "inner", spread_by=["_from"]
            )
            pointers = materialize_table(
                two_hops.select(*key, F.col("_from").alias(time_col), "_to")
            )
        newly_reached = reached.join(pointers, [*key, time_col]).select(
            *key, F.col("_to").alias(time_col)
        )
        reached = materialize_table(reached.unionByName(newly_reached))
    return reached


def _find_successors(
    times: DataFrame, key: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Find each time's successor ``_to``: the earliest time of the same key that is at least ``gap`` later."""
    candidates = times.select(
        *key, (-F.col(time_col)).alias("_position"), (-F.col(time_col)).alias("_offer")
    )
    probes = times.select(*key, (-F.col(time_col) - gap).alias("_position"), time_col)
    is_probe = F.col("_offer").isNull()
    block = floor_div("_position", max(1, gap // _BLOCKS_PER_GAP))
    with_successor = with_preceding_max(
        union_all([candidates, probes]),
        "_best",
        "_offer",
        key,
        ["_position", is_probe],
        block,
    )
    return with_successor.filter(is_probe & F.col("_best").isNotNull()).select(
        *key, time_col, (-F.col("_best")).alias("_to")
    )
