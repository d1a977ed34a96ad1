import base64
import random
import textwrap
from collections import Counter

import pytest
import zstandard

from hearthwatt.llm.quality_rules import (
    CompressionBand,
    QualityThresholds,
    drop_low_quality,
    evaluate_quality,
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


def brute_force_quality_metrics(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def generate_random_base64(num_bytes):
    """Generate Base64-encoded random bytes that resemble an encoded attachment."""
    return "\n".join(
        textwrap.wrap(
            base64.b64encode(random.Random(num_bytes).randbytes(num_bytes)).decode(), 76
        )
    )


@pytest.mark.usefixtures("as_if_large")
def test_metrics_match_brute_force(spark):
    passage = generate_text("twice", 9)
    texts = [text for _, text in generate_texts_with_duplicates()]
    texts += [
        "a\n \na\n \na \r\na\n\n#*$%&|<>!",
        f"{passage} {generate_text(1, 42)} {passage}",
        f"{passage} {generate_text(1, 41)} {passage}",
    ]
    texts += [f"{passage} {generate_text('long', 700_000)} {passage}"]
    evaluated_df = evaluate_quality(documents(spark, enumerate(texts)))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert to_sorted_rows(evaluated_df.select("doc_id", *metric_columns)) == expected


def test_compression_bands_reject_low_quality_texts_that_pass_base_rules(spark):
    listing = "\n".join(
        f"item {number} is currently unavailable in this warehouse"
        for number in range(150)
    )
    expected_reasons = {
        None: "too_short",
        "buy now " * 40: "repeated_passages",
        listing: "repetitive",
        generate_random_base64(6_000): "incompressible",
        f"{generate_text(0, 1_500)}\n{listing}": "bad_chunks",
        **{
            generate_text(num_words, num_words): None
            for num_words in (20, 60, 300, 3_000, 50_000)
        },
    }
    rows = evaluate_quality(documents(spark, enumerate(expected_reasons))).collect()
    assert {row.text: row.reason for row in rows} == expected_reasons
    assert all(row.kept == (row.reason is None) for row in rows)
    for row in (row for row in rows if row.text):
        data = row.text.encode()
        assert row.compression_ratio == len(zstandard.compress(data, 3)) / len(data)
        assert row.n_chunks == (-(-len(data) // 1_024) if len(data) > 1_024 else 0)


def test_thresholds_are_interpolated_by_length(spark):
    thresholds = QualityThresholds(
        min_words=0,
        bands=[CompressionBand(1_000, 0, 1), CompressionBand(100_000, 0, 0.5)],
        max_bad_chunk_percent=100,
    )
    docs_df = documents(
        spark,
        [
            (size, generate_random_base64(size))
            for size in (300, 3_000, 15_000, 150_000)
        ],
    )
    assert to_sorted_rows(drop_low_quality(docs_df, thresholds).select("doc_id")) == [
        (300,),
        (3_000,),
    ]


def test_passing_rows_are_unchanged_including_duplicates_and_null_ids(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, generate_text(0, 50))] * 2 + [(1, "")])
    )
    filtered_df = drop_low_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and to_sorted_rows(filtered_df.select("doc_id", "text"))
        == [(None, generate_text(0, 50))] * 2
    )
    assert_conflicting_columns_preserved(filtered_df)
