import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthwatt.llm import jaccard_join
from hearthwatt.llm.divide_skip import SetIndex, merge_skip
from hearthwatt.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, to_sorted_rows


def build_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def links_among(sets, threshold):
    pairs = combinations(sorted(sets), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


@pytest.fixture(scope="module")
def rows():
    """Return partially connected near duplicates, a chain, exact duplicates, a threshold tie and edge cases."""
    base_text = generate_text("crowd", 120)
    chain = [generate_text("chain", 100)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 1))
    tie_words = generate_text("tie", 22).split()
    texts = (
        [replace_random_words(base_text, i, 1 + i % 4) for i in range(70)]
        + [base_text] * 30
        + chain
    )
    texts += [" ".join(tie_words), " ".join(tie_words[:20]), " ".join(tie_words[3:])]
    texts += ["ONE", "two WORDS", "äö 日本語 😀", "la " * 50, "la " * 9]
    texts += [generate_text(i, i) for i in range(1, 25)] + EDGE_CASE_TEXTS + [None, ""]
    return list(zip(random.Random(2).sample(range(-20, 900), len(texts)), texts))


def expected_clusters(rows, width, threshold):
    sets = {doc_id: build_shingles(text, width) for doc_id, text in rows}
    component_ids = find_connected_components(
        sets, links_among(sets, Fraction(threshold))
    )
    return sorted((doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets)


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 15)), max_size=8), st.integers(1, 5))
def test_merge_skip_finds_values_meeting_min_count(posting_lists, min_count):
    entries = [value for members in posting_lists for value in sorted(members)]
    actual = merge_skip(
        entries, list(accumulate(map(len, posting_lists), initial=0)), min_count
    )
    assert list(actual) == sorted(
        (value, count)
        for value, count in Counter(entries).items()
        if count >= min_count
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=12),
    st.sampled_from(["0.3", "0.8", "1"]),
)
def test_index_finds_all_edges_and_spanning_forest(sets, threshold):
    members = np.array([512 * value for values in sets for value in values])
    index = SetIndex(
        members, np.array([len(values) for values in sets]), Fraction(threshold)
    )
    expected = links_among(dict(enumerate(sets)), Fraction(threshold))
    ids = range(len(sets))
    assert sorted(index.all_links()) == sorted(
        (b, a, len(sets[a] & sets[b])) for a, b in expected
    )
    spanning_edges = [edge[:2] for edge in index.spanning_links(np.arange(len(sets)))]
    assert find_connected_components(ids, spanning_edges) == find_connected_components(
        ids, expected
    )
    assert len(spanning_edges) < len(sets)


def test_clusters_match_brute_force(spark, rows):
    clusters_df = cluster_near_duplicates(documents(spark, rows))
    assert to_sorted_rows(clusters_df.drop("text")) == expected_clusters(rows, 5, "0.8")


@pytest.mark.usefixtures("as_if_large", "without_parcels")
def test_clusters_match_brute_force_with_tiled_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MAX_BROADCAST_KEYS", 0)
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), 3, 0.9, tile_shingles=600
    )
    assert to_sorted_rows(clusters_df.drop("text")) == expected_clusters(rows, 3, "0.9")


def test_similar_pairs_include_all_matches_between_distinct_sets(spark, rows):
    sets = {
        doc_id: frozenset(build_shingles(text, 3))
        for doc_id, text in sorted(rows, reverse=True)
    }
    min_ids = {shingles: doc_id for doc_id, shingles in sets.items() if shingles}
    edges = links_among(
        {doc_id: shingles for shingles, doc_id in min_ids.items()}, Fraction("0.9")
    )
    edges += [
        (min_ids[shingles], doc_id)
        for doc_id, shingles in sets.items()
        if shingles and min_ids[shingles] != doc_id
    ]
    expected = sorted(
        (b, a, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in edges
    )
    assert_rows_equal(
        to_sorted_rows(
            find_similar_pairs(documents(spark, rows), 3, 0.9, tile_shingles=4_000)
        ),
        expected,
    )


def test_keeps_one_row_per_cluster_with_edge_case_ids_and_very_long_texts(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c d"),
        (None, "A b"),
        (None, "e"),
        (2, None),
        (3, None),
    ]
    rows += [
        (4, long_text),
        (5, replace_random_words(long_text, 0, 500)),
        (6, long_text[: len(long_text) // 2] + generate_text("other end", 50_000)),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert [
        doc_id for doc_id, _ in to_sorted_rows(deduped_df.select("doc_id", "text"))
    ] == [None, 1, 1, 2, 3, 4, 6]
    assert_conflicting_columns_preserved(deduped_df)
