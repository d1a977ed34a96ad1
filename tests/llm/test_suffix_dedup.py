import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthwatt.llm import parcels
from hearthwatt.llm.suffix_dedup import remove_repeated_bytes
from hearthwatt.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, sorted_suffix_blocks
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    generate_texts_with_duplicates,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_rows


def brute_force_dedup(rows, width):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed.update(range(start, start + width))
            seen.add(data[start : start + width])
        kept_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )
        results.append(
            (
                doc_id,
                len(data),
                len(removed),
                sum(offset - 1 not in removed for offset in removed),
                kept_bytes,
            )
        )
    return results


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 97, 255]), max_size=70), st.integers(1, 9)
        ),
        max_size=5,
    ),
    st.integers(1, 300),
)
def test_concatenated_blocks_equal_suffix_array(segments, suffixes_per_block):
    text = b"".join(bytes(pattern) * repeat_count for pattern, repeat_count in segments)
    blocks = sorted_suffix_blocks(
        np.frombuffer(text, np.uint8), np.ones(len(text), bool), suffixes_per_block
    )
    assert [start for block in blocks for start in block] == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@pytest.mark.parametrize("width", [9, 100])
def test_matches_brute_force(spark, width):
    rows = generate_texts_with_duplicates()
    assert to_sorted_rows(
        remove_repeated_bytes(documents(spark, rows), width).drop("text")
    ) == brute_force_dedup(rows, width)


@pytest.mark.parametrize("most_parcelled", [0, 1_024])
@pytest.mark.usefixtures("as_if_large", "many_partitions")
def test_matches_brute_force_with_many_small_buckets(
    spark, monkeypatch, most_parcelled
):
    monkeypatch.setattr(parcels, "MAX_PARCELLED_BUCKETS", most_parcelled)
    rows = generate_texts_with_duplicates()
    deduped_df = remove_repeated_bytes(documents(spark, rows), 100, bucket_bytes=1_000)
    assert to_sorted_rows(deduped_df.drop("text")) == brute_force_dedup(rows, 100)


def test_very_long_text_is_not_truncated(spark):
    long_text = generate_text("long", 700_000) + "x" * 60 + "y" * 60
    deduped_df = remove_repeated_bytes(
        documents(spark, [(1, long_text[-100:]), (2, long_text), (3, long_text[-99:])])
    )
    assert to_sorted_rows(deduped_df.select("doc_id", "n_removed", "n_spans")) == [
        (1, 0, 0),
        (2, 100, 1),
        (3, 0, 0),
    ]


def test_handles_duplicate_and_null_ids_split_characters_and_conflicting_columns(spark):
    rows = [
        (1, "abcdefghé"),
        (1, "abcdefghé"),
        (2, "-abcdefghè-"),
        (None, "abcdefgh!"),
        (3, None),
    ]
    deduped_df = remove_repeated_bytes(
        with_conflicting_columns(documents(spark, rows)), 8
    )
    assert to_sorted_rows(deduped_df.select("doc_id", "text", "kept_bytes")) == [
        (None, "!", b"!"),
        *[(1, "abcdefghé", "abcdefghé".encode())] * 2,
        (2, "--", b"-\xa8-"),
        (3, None, b""),
    ]
    assert_conflicting_columns_preserved(deduped_df)
