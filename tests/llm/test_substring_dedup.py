import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from hearthwatt.llm import super_kmers, words
from hearthwatt.llm.arrays import BATCH_BYTES
from hearthwatt.llm.rows import select_document_texts, with_document_key
from hearthwatt.llm.substring_dedup import (
    _WordWindows,
    remove_repeated_passages,
    strip_repeated_passages,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    generate_texts_with_duplicates,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import to_sorted_rows
from tests.support.tables import create_df_from_tuples


def brute_force_dedup(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        all_words, removed = split_words(text), set()
        for start in range(len(all_words) - width + 1):
            window = tuple(all_words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        kept_words = [
            word for index, word in enumerate(all_words) if index not in removed
        ]
        results[doc_id] = (len(all_words), len(removed), kept_words)
    return results


def collect_by_doc_id(deduped_df):
    return {
        row.doc_id: (row.n_words, row.n_removed, split_words(row.text))
        for row in deduped_df.collect()
    }


@pytest.mark.parametrize("width", [2, 20])
def test_matches_brute_force(spark, width):
    rows = generate_texts_with_duplicates()
    assert collect_by_doc_id(
        remove_repeated_passages(documents(spark, rows), width)
    ) == brute_force_dedup(rows, width)


@pytest.mark.usefixtures("as_if_large", "many_partitions", "without_parcels")
def test_matches_brute_force_with_hot_minimisers(spark):
    rows = generate_texts_with_duplicates()
    docs_df = documents(spark, rows)
    _, hot_minimisers = super_kmers._estimate_minimiser_load(
        select_document_texts(with_document_key(docs_df)), _WordWindows(20, 3), 1_000
    )
    assert len(hot_minimisers)
    assert collect_by_doc_id(
        remove_repeated_passages(docs_df, 20, bucket_bytes=1_000)
    ) == brute_force_dedup(rows, 20)


def test_very_long_text_is_not_truncated(spark):
    long_text = generate_text("long", 700_000)
    deduped_df = remove_repeated_passages(
        documents(
            spark,
            [(1, " ".join(long_text.split()[-25:])), (2, long_text), (3, long_text)],
        ),
        20,
    )
    assert to_sorted_rows(deduped_df.select("doc_id", "n_removed")) == [
        (1, 0),
        (2, 25),
        (3, 700_000),
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, "a b c x"),
        (5, "a b c"),
        (5, "a b c"),
        (7, "p q r"),
        (7, "p q r s"),
        (8, None),
    ]
    deduped_rows = to_sorted_rows(remove_repeated_passages(documents(spark, rows), 3))
    assert deduped_rows[:3] == [
        (None, "x", 4, 3),
        (5, "a b c", 3, 0),
        (5, "a b c", 3, 0),
    ]
    assert sorted(
        n_removed for doc_id, _, _, n_removed in deduped_rows if doc_id == 7
    ) == [0, 3]
    assert deduped_rows[-1] == (8, None, 0, 0)


def test_preserves_whitespace_and_other_columns_and_updates_n_chars(spark):
    docs_df = create_df_from_tuples(
        spark,
        "doc_id long, text string, n_chars long",
        [(1, " a b\nc ", 7), (2, "x\n\na  b c\ty z\n", 14)],
    )
    deduped_df = strip_repeated_passages(with_conflicting_columns(docs_df), 3)
    assert to_sorted_rows(deduped_df.select(docs_df.columns)) == [
        (1, " a b\nc ", 7),
        (2, "x\n\ny z\n", 7),
    ]
    assert_conflicting_columns_preserved(deduped_df)


def test_hash_collisions_are_not_treated_as_duplicates(monkeypatch):
    monkeypatch.setattr(
        words, "window_hashes", lambda ids, width: np.zeros(len(ids), np.uint64)
    )
    repeats, originals = words.find_repeated_windows(
        np.array([1, 2, 3, 2, 3, 1, 2]), np.arange(6), 2
    )
    assert (repeats.tolist(), originals.tolist()) == ([3, 5], [1, 0])


def test_every_text_pass_limits_arrow_batch_size(spark):
    max_batch_bytes = 2 * BATCH_BYTES

    class SizeCheckedWordWindows(_WordWindows):
        def units(self, texts):
            if texts.get_total_buffer_size() > max_batch_bytes:
                raise MemoryError(f"A batch has {texts.get_total_buffer_size()} bytes.")
            return _WordWindows.units(self, texts)

    docs_df = spark.range(2_000, numPartitions=1).selectExpr(
        "id doc_id", "repeat(repeat('x', 199) || ' ', 50) text"
    )
    spans_df = super_kmers.with_repeated_spans(
        with_document_key(docs_df),
        SizeCheckedWordWindows(20, 3),
        super_kmers.BUCKET_BYTES,
    )
    assert spans_df.filter("spans IS NOT NULL").count() == 2_000


def test_full_bucket_search_has_bounded_peak_memory():
    numbers = np.random.default_rng(0).integers(
        10_000, 100_000, (super_kmers.BUCKET_BYTES // 132, 22)
    )
    numbers[-1] = numbers[0]
    strings = pa.array(
        [" ".join(map(str, row)) for row in numbers.tolist()], pa.binary()
    )
    tracemalloc.start()
    try:
        repeats, originals = _WordWindows(20, 3).repeats(strings)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        originals.tolist() == (repeats - 3 * (len(strings) - 1)).tolist() == [0, 1, 2]
    )
    assert peak_bytes < 4 * super_kmers.BUCKET_BYTES
