"""As-of joins and interval counts that avoid pairwise range joins, plus span merging.

Probe rows and events are sorted together within time buckets, and a running aggregate resolves each
probe. Events are pre-aggregated to one row per key and time, and probes are deduplicated. The work is
therefore linear, and the bucket's time range bounds each sort regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.clock import floor_div
from hearthwatt.operators.keys import union_all
from hearthwatt.operators.ordered import preceding_rows_window
from hearthwatt.operators.skew import join_dimension


def merge_spans(
    spans: DataFrame, key: Sequence[str], gap: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's consecutive spans (``start_tm`` to ``end_tm``) that are less than ``gap`` apart.

    A key's spans are sorted in one task, so pre-aggregate them by time to bound their number.
    """
    window = Window.partitionBy(*key).orderBy("start_tm")
    return (
        spans.withColumn(
            "_starts_anew", F.col("start_tm") - F.lag("end_tm").over(window) >= gap
        )
        .withColumn("_span_no", F.count_if("_starts_anew").over(window))
        .groupBy(*key, "_span_no")
        .agg(
            F.min("start_tm").alias("start_tm"),
            F.max("end_tm").alias("end_tm"),
            *aggregates,
        )
        .drop("_span_no")
    )


def join_events_as_of(
    lookups: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    as_of_col: str,
    order: Sequence[str],
    max_age: int,
) -> DataFrame:
    """For each distinct ``key`` and ``as_of_col``, return the latest event as of that time, at most ``max_age`` old.

    ``order`` names the event time column, then any tie-breakers. The result has ``key``, ``as_of_col``
    and the event's other columns. Lookups without a matching event are dropped.
    """
    time_col = order[0]
    event_cols = [
        name for name in dict.fromkeys([*order, *events.columns]) if name not in key
    ]
    bucket_key = [*key, "_bucket"]
    lookup_bucket = floor_div(as_of_col, max_age)
    probes = (
        lookups.select(*key, as_of_col)
        .distinct()
        .select(
            *key,
            F.col(as_of_col).alias("_time"),
            F.explode(F.array(lookup_bucket - 1, lookup_bucket)).alias("_bucket"),
        )
    )
    bucketed_events = events.withColumn("_bucket", floor_div(time_col, max_age))
    deduplicated_events = (
        join_dimension(
            bucketed_events,
            probes.select(*bucket_key).distinct(),
            bucket_key,
            "left_semi",
            spread_by=order,
        )
        .groupBy(*key, F.col(time_col).alias("_time"))
        .agg(
            F.max("_bucket").alias("_bucket"),
            F.max(F.struct(*event_cols)).alias("_event"),
        )
    )
    is_probe = F.col("_event").isNull()
    return (
        union_all([deduplicated_events, probes])
        .withColumn(
            "_latest",
            F.last("_event", ignorenulls=True).over(
                preceding_rows_window(bucket_key, ["_time", is_probe])
            ),
        )
        .filter(is_probe & (F.col(f"_latest.{time_col}") >= F.col("_time") - max_age))
        .groupBy(*key, F.col("_time").alias(as_of_col))
        .agg(F.max("_latest").alias("_latest"))
        .select(*key, as_of_col, "_latest.*")
    )


def count_events_in_intervals(
    intervals: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    bounds: tuple[str, str],
    time_col: str,
    bucket_width: int,
) -> DataFrame:
    """For each distinct ``key`` and closed interval, return the event count and the first event time.

    The result has ``key``, the two ``bounds``, ``events`` and ``first_time``. Each bucket that an
    interval overlaps contributes the events at or after the interval's start, minus those after its end.
    """
    start_col, end_col = bounds
    last_bucket = floor_div(end_col, bucket_width)
    buckets = F.sequence(floor_div(start_col, bucket_width), last_bucket)
    start_probes = F.transform(
        buckets,
        lambda bucket: F.struct(
            bucket.alias("_bucket"),
            F.col(start_col).alias("_time"),
            F.lit(1).alias("_sign"),
        ),
    )
    end_probe = F.struct(
        last_bucket.alias("_bucket"),
        (F.col(end_col) + 1).alias("_time"),
        F.lit(-1).alias("_sign"),
    )
    probes = (
        intervals.select(*key, *bounds)
        .distinct()
        .select("*", F.inline(F.array_append(start_probes, end_probe)))
    )
    event_counts = (
        events.groupBy(*key, F.col(time_col).alias("_time"))
        .agg(F.count("*").alias("_events"))
        .withColumn("_bucket", floor_div("_time", bucket_width))
    )
    is_probe = F.col("_events").isNull()
    lookahead_window = preceding_rows_window(
        [*key, "_bucket"], [F.desc("_time"), is_probe]
    )
    return (
        union_all([event_counts, probes])
        .withColumns(
            {
                "_ahead": F.coalesce(F.sum("_events").over(lookahead_window), F.lit(0)),
                "_next": F.min(F.when(~is_probe, F.col("_time"))).over(
                    lookahead_window
                ),
            }
        )
        .filter(is_probe)
        .groupBy(*key, *bounds)
        .agg(
            F.sum(F.col("_sign") * F.col("_ahead")).alias("events"),
            F.min(F.when(F.col("_next") <= F.col(end_col), F.col("_next"))).alias(
                "first_time"
            ),
        )
    )
