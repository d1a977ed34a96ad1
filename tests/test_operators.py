"""Tests for generic operators against brute-force results, on skewed random data (a third or more on one key)."""

import statistics
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from hearthwatt.functions.clock import floor_div
from hearthwatt.operators import components, overlap
from hearthwatt.operators.clamped_sum import with_clamped_sum
from hearthwatt.operators.keys import with_surrogate_ids, anti_join_null_safe
from hearthwatt.operators.ordered import (
    compute_medians,
    with_range_blocks,
    with_preceding_max,
    with_row_number,
)
from hearthwatt.operators.skew import join_dimension, with_group_aggregates
from hearthwatt.operators.spacing import throttle_events
from hearthwatt.operators.temporal import count_events_in_intervals, join_events_as_of
from tests.support.compare import (
    assert_rows_equal,
    assert_results_equal,
    to_sorted_rows,
)
from tests.support.tables import create_df_from_tuples

KEYS = "aaaaabcdefgh"


@pytest.fixture
def random():
    return Random(11)


def generate_key_time_pairs(random, count, span):
    """Return sorted, distinct random (key, time) pairs."""
    return sorted(
        {(random.choice(KEYS), random.randint(-span, span)) for _ in range(count)}
    )


def brute_force_components(edges):
    groups = {}
    for node, peer in edges:
        merged = groups.get(node, {node}) | groups.get(peer, {peer})
        groups |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(group), len(group))
        for node, group in groups.items()
        if len(group) > 1
    )


def test_floor_div_rounds_down_across_bigint_range(spark):
    values = [-(2**63), -11, -10, -1, 0, 9, 10, 2**63 - 1]
    result_df = create_df_from_tuples(spark, "n bigint", zip(values)).select(
        "n", floor_div("n", 10)
    )
    assert to_sorted_rows(result_df) == [(value, value // 10) for value in values]


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    first_df, second_df = (
        with_surrogate_ids(
            spark.range(40_000).repartition(n), "serial", ["id"], above=50
        )
        for n in (1, 5)
    )
    assert to_sorted_rows(
        first_df.agg(F.count_distinct("serial"), F.min("serial") > 50)
    ) == [(40_000, True)]
    assert first_df.exceptAll(second_df).isEmpty()


def test_null_safe_anti_join_matches_null_keys(spark):
    df = create_df_from_tuples(spark, "a int, b int", [(1, None), (2, None), (1, 1)])
    assert to_sorted_rows(
        anti_join_null_safe(df, df.filter("a = 1 AND b IS NULL"), ["a", "b"])
    ) == [(1, 1), (2, None)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, random, how):
    fact_df = create_df_from_tuples(
        spark,
        "key string, n int",
        ((random.choice([*KEYS, None]), n) for n in range(600)),
    )
    dim_df = create_df_from_tuples(
        spark,
        "key string, value int",
        [("a", 1), ("a", 2), ("b", 3), ("z", 4), (None, 5)],
    )
    assert_results_equal(
        join_dimension(fact_df, dim_df, ["key"], how, spread_by=["n"]),
        fact_df.join(dim_df, "key", how),
    )


@pytest.mark.usefixtures("as_if_large", "many_partitions")
def test_hot_key_is_distributed_across_partitions(spark):
    fact_df = spark.range(4_000).withColumn(
        "key", F.substring(F.concat(F.lit("a"), "id"), 1, 1)
    )
    joined_df = join_dimension(
        fact_df,
        create_df_from_tuples(spark, "key string, total bigint", [("a", 4_000)]),
        ["key"],
        spread_by=["id"],
    )
    totals_df = with_group_aggregates(
        fact_df, ["key"], F.count("*").alias("total"), spread_by=["id"]
    )
    for df in (joined_df, totals_df):
        partition_sizes = Counter(
            to_sorted_rows(df.select(F.spark_partition_id(), "total"))
        )
        assert {total for _, total in partition_sizes} == {4_000}
        assert partition_sizes.total() == 4_000 and max(partition_sizes.values()) < 800


@pytest.mark.usefixtures("as_if_large", "many_partitions")
def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(4_000, numPartitions=80).select(
        F.substring(F.concat(F.lit("a"), "id"), 1, 1).alias("key")
    )
    joined_df = join_dimension(
        duplicates_df,
        create_df_from_tuples(spark, "key string, value int", [("a", 1)]),
        ["key"],
        spread_by=["key"],
    )
    partition_sizes = Counter(to_sorted_rows(joined_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 4_000 and max(
        partition_sizes.values()
    ) < 2 * 4_000 / len(partition_sizes)
    assert len(partition_sizes) >= min(8, spark.sparkContext.defaultParallelism)


@pytest.mark.usefixtures("many_partitions")
def test_range_blocks_split_single_key_with_clustered_values(spark):
    values = [-(2**63), *range(4_000), 2**63 - 1]
    df = create_df_from_tuples(
        spark, "key string, n bigint", (("a", value) for value in values)
    )
    blocks_df = with_range_blocks(df, "block", ["key"], [F.desc("n")])
    assert max(Counter(to_sorted_rows(blocks_df.select("block"))).values()) < 1_000
    ranked_df = with_row_number(blocks_df, "rank", ["key"], [F.desc("n")], "block")
    assert to_sorted_rows(ranked_df.select("rank", "n")) == list(
        enumerate(reversed(values), start=1)
    )


def test_preceding_max_and_row_number_continue_across_blocks(spark, random):
    rows = [
        (key, time, random.choice([None, *range(50)]))
        for key, time in generate_key_time_pairs(random, 300, 200)
    ]
    block = floor_div("time", 16)
    df = create_df_from_tuples(spark, "key string, time bigint, n int", rows)
    result_df = with_preceding_max(df, "top", "n", ["key"], ["time"], block)
    expected = []
    for key, time, value in rows:
        preceding = [
            n
            for other_key, other_time, n in rows
            if other_key == key and other_time < time
        ]
        expected.append(
            (
                key,
                time,
                value,
                max((n for n in preceding if n is not None), default=None),
                len(preceding) + 1,
            )
        )
    assert (
        to_sorted_rows(with_row_number(result_df, "rank", ["key"], ["time"], block))
        == expected
    )


def test_medians_are_exact(spark, random):
    candidates = [
        None,
        0.0,
        -1e-9,
        -5.0,
        1e300,
        *(230 + n / 1000 for n in range(20)),
        *range(-3, 8),
    ]
    rows = [
        (random.randint(0, 60) if n % 3 else 0, random.choice(candidates))
        for n in range(500)
    ] + [(99, None)]
    values_by_key = defaultdict(list)
    for key, value in rows:
        if value is not None:
            values_by_key[key].append(float(value))
    histogram_df = (
        create_df_from_tuples(spark, "key int, value double", rows)
        .groupBy("key", "value")
        .count()
    )
    expected = [
        (key, len(group), statistics.median(group))
        for key, group in sorted(values_by_key.items())
    ]
    assert_rows_equal(
        to_sorted_rows(compute_medians(histogram_df, ["key"], "value", "median")),
        expected,
    )


def test_as_of_join_returns_latest_event_within_max_age(spark, random):
    events = [(random.choice(KEYS), random.randint(-99, 99), n) for n in range(200)]
    lookups = generate_key_time_pairs(random, 300, 110)
    expected = []
    for key, as_of in lookups:
        if matches := [
            (time, n)
            for event_key, time, n in events
            if event_key == key and as_of - 10 <= time <= as_of
        ]:
            expected.append((key, as_of, *max(matches)))
    lookups_df = create_df_from_tuples(spark, "key string, at bigint", lookups * 2)
    events_df = create_df_from_tuples(spark, "key string, t bigint, n int", events)
    assert (
        to_sorted_rows(
            join_events_as_of(
                lookups_df, events_df, ["key"], "at", ["t", "n"], max_age=10
            )
        )
        == expected
    )


def test_count_events_in_intervals(spark, random):
    events = [(random.choice(KEYS), random.randint(-99, 99)) for _ in range(300)]
    intervals = [
        (key, start, start + random.randint(0, 25))
        for key, start in generate_key_time_pairs(random, 300, 110)
    ]
    expected = []
    for key, start, end in intervals:
        matches = [
            time
            for event_key, time in events
            if event_key == key and start <= time <= end
        ]
        expected.append((key, start, end, len(matches), min(matches, default=None)))
    intervals_df = create_df_from_tuples(
        spark, "key string, lo bigint, hi bigint", intervals * 2
    )
    result_df = count_events_in_intervals(
        intervals_df,
        create_df_from_tuples(spark, "key string, t bigint", events),
        ["key"],
        ("lo", "hi"),
        "t",
        10,
    )
    assert to_sorted_rows(result_df) == expected


@pytest.mark.usefixtures("as_if_large", "many_partitions")
def test_clamped_sum_matches_sequential_computation(spark, random):
    rows = [
        (key, time, random.choice([1e300, -1e300, *range(-40, 41)]))
        for key, time in generate_key_time_pairs(random, 900, 400)
    ]
    running_sums = defaultdict(lambda: 50.0)
    expected = []
    for key, time, change in rows:
        running_sums[key] = min(max(running_sums[key] + change, 0.0), 100.0)
        expected.append((key, time, running_sums[key]))
    result_df = with_clamped_sum(
        create_df_from_tuples(
            spark,
            "key string, time bigint, change double",
            random.sample(rows, len(rows)),
        ),
        "level",
        ["key"],
        ["time"],
        change=F.col("change"),
        start=F.lit(50.0),
        ceiling=F.lit(100.0),
    )
    assert to_sorted_rows(result_df.drop("change")) == expected


@pytest.mark.parametrize("max_walked", [1_000, 40])
def test_throttle_events_with_sequential_scan_and_pointer_jumping(
    spark, random, max_walked
):
    events = generate_key_time_pairs(random, 300, 150)
    expected = []
    for key, time in events:
        if not expected or expected[-1][0] != key or time - expected[-1][1] >= 20:
            expected.append((key, time, -time))
    events_df = create_df_from_tuples(
        spark, "key string, time bigint", events
    ).withColumn("detail", -F.col("time"))
    assert (
        to_sorted_rows(throttle_events(events_df, ["key"], "time", 20, max_walked))
        == expected
    )


@pytest.mark.usefixtures("as_if_large", "many_partitions")
def test_connected_components_of_chains_and_hubs_across_partitions(
    spark, random, monkeypatch
):
    monkeypatch.setattr(components, "_BATCHES_PER_COLLAPSE", 1)
    chain = random.sample([f"c{n}" for n in range(150)] + ["", "￮", "\U0001f3e0"], 153)
    edges = [
        *zip(chain, chain[1:]),
        *((f"leaf{n}", "zhub") for n in range(100)),
        ("loop", "loop"),
        ("\U0001f3e1", "￭"),
    ]
    edges += [
        (f"r{random.randint(0, 80)}", f"r{random.randint(0, 80)}") for _ in range(50)
    ]
    components_df = components.connected_components(
        create_df_from_tuples(spark, "node string, peer string", edges * 2)
    )
    assert to_sorted_rows(components_df) == brute_force_components(edges)


@pytest.mark.parametrize("dense_from", [1_000, 0])
def test_shared_token_edges_with_hot_token_and_hot_node(
    spark, random, monkeypatch, dense_from
):
    monkeypatch.setattr(overlap, "DENSE_PATHS_PER_INCIDENCE", dense_from)
    monkeypatch.setattr(overlap, "NEIGHBOURS_PER_LANE", 3)
    tokens = {
        f"n{n}": {f"t{random.randint(0, 250)}" for _ in range(random.randint(1, 4))}
        for n in range(150)
    }
    for node in random.sample(sorted(tokens), 60):
        tokens[node].add("common")
    tokens["busy"] = {f"t{n}" for n in range(70)}
    node_tokens_df = create_df_from_tuples(
        spark,
        "node string, token string",
        ((n, t) for n, node_tokens in tokens.items() for t in node_tokens),
    )
    all_edges = [
        (a, b) for a, b in combinations(tokens, 2) if len(tokens[a] & tokens[b]) >= 2
    ]
    expected = brute_force_components(all_edges)
    assert len({component_id for _, component_id, _ in expected}) > 3
    assert (
        brute_force_components(
            to_sorted_rows(overlap.build_shared_token_edges(node_tokens_df))
        )
        == expected
    )


def test_dense_groups_use_one_edge_per_node_and_preserve_non_hub_connections(spark):
    tokens = {
        f"{prefix}{n}": {f"{prefix}-t{t}" for t in range(40)}
        for prefix in "abc"
        for n in range(50)
    }
    for node_tokens in tokens.values():
        node_tokens.add("common")
    tokens |= {
        "a-small": {"a-t0", "a-t1", "x", "y"},
        "b-small": {"b-t0", "b-t1", "x", "y"},
    }
    tokens["c0"].add("x")
    tokens["c1"].add("y")
    node_tokens_df = create_df_from_tuples(
        spark,
        "node string, token string",
        ((n, t) for n, node_tokens in tokens.items() for t in node_tokens),
    )
    expected = brute_force_components(
        (a, b) for a, b in combinations(tokens, 2) if len(tokens[a] & tokens[b]) >= 2
    )
    edges = to_sorted_rows(overlap.build_shared_token_edges(node_tokens_df))
    assert {size for _, _, size in expected} == {50, 102}
    assert brute_force_components(edges) == expected and len(edges) <= len(tokens)
