"""Exact word-level deduplication of passages across a corpus, using super-k-mer partitioning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.llm.arrays import (
    to_binary_array,
    count_per_segment,
    coverage_mask,
    flatten_texts,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    chunk_texts,
)
from hearthwatt.llm.rows import with_document_key, unnest_rows
from hearthwatt.llm.super_kmers import (
    BUCKET_BYTES,
    TextUnits,
    WindowStrategy,
    flatten_spans,
    with_repeated_spans,
)
from hearthwatt.llm.words import (
    is_space,
    find_repeated_windows,
    split_words,
    window_counts,
    word_count,
    word_ids,
)

# Shorter minimisers give longer super-k-mers and less shuffle data, but common words would skew the buckets.
_MINIMISER_WORDS = 3


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove from ``text`` every word covered by a window of ``window_words`` words that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start position. Windows are matched exactly against the
    original input, ignoring the whitespace between words. Removing a word also removes its trailing
    whitespace; everything else is preserved. Adds ``n_words`` (before removal) and ``n_removed``.

    Each task holds about ``bucket_bytes`` of text at a time, or one full text if that is larger.

    Null, empty and short texts are returned unchanged. Rows with the same id and text count as one document
    and get the same result. Null ids sort last, and texts that share an id are ordered deterministically.
    """
    deduped_df = _with_deduplicated_text(docs, window_words, bucket_bytes)
    return unnest_rows(
        deduped_df,
        "text",
        n_words=word_count(F.col("row.text")),
        n_removed=F.col("cut.n_removed"),
    )


def strip_repeated_passages(
    docs: DataFrame, window_words: int = 50, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Deduplicate like :func:`remove_repeated_passages`, but return only the input columns.

    If an ``n_chars`` column exists, it is recomputed for modified texts. A text may end up empty.
    """
    deduped_df = _with_deduplicated_text(docs, window_words, bucket_bytes)
    if "n_chars" not in docs.columns:
        return unnest_rows(deduped_df, "text")
    n_chars = F.when(F.col("cut.n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unnest_rows(deduped_df, "text", n_chars=n_chars)


def _with_deduplicated_text(
    docs: DataFrame, window_words: int, bucket_bytes: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    strategy = _WordWindows(window_words, min(_MINIMISER_WORDS, window_words))
    spans_df = with_repeated_spans(with_document_key(docs), strategy, bucket_bytes)
    original_text = F.col("row.text").cast("string")
    # Only texts with duplicate spans are serialised to the Python worker and back.
    has_duplicates = F.col("spans").isNotNull()
    removal_result = F.arrow_udf(
        _remove_words_in_chunks, "text binary, n_removed long"
    )(F.when(has_duplicates, original_text), "spans")
    deduped_text = F.when(has_duplicates, F.col("cut.text").cast("string")).otherwise(
        original_text
    )
    return spans_df.withColumn("cut", removal_result).withColumn("text", deduped_text)


class _WordWindows(WindowStrategy):
    def units(self, texts: pa.Array) -> TextUnits:
        words = split_words(texts)
        return TextUnits(words.data, words.offsets, words.rows, words.hashes())

    def repeats(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, row_offsets = word_ids(strings)
        return find_repeated_windows(
            ids,
            concat_ranges(row_offsets[:-1], window_counts(row_offsets, self.width)),
            self.width,
        )


def _remove_words_in_chunks(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_remove_words(texts[chunk], spans[chunk]) for chunk in chunk_texts(texts)]
    )


def _remove_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_texts(texts)
    space_mask = is_space(data)
    follows_boundary = np.concatenate([[True], space_mask])
    follows_boundary[offsets] = True
    word_starts = np.flatnonzero(~space_mask & follows_boundary[:-1])
    row_offsets = np.searchsorted(word_starts, offsets)
    word_ends = np.minimum(
        np.append(word_starts, len(data))[1:],
        offsets[1:][parent_indices(np.diff(row_offsets))],
    )
    is_removed_word = coverage_mask(
        *flatten_spans(spans, row_offsets), len(word_starts)
    )
    is_kept_byte = ~coverage_mask(
        word_starts[is_removed_word], word_ends[is_removed_word], len(data)
    )
    kept_bytes = to_binary_array(
        data[is_kept_byte], sizes_to_offsets(count_per_segment(is_kept_byte, offsets))
    ).cast(pa.binary())
    return pa.StructArray.from_arrays(
        [kept_bytes, count_per_segment(is_removed_word, row_offsets)],
        ["text", "n_removed"],
    )
