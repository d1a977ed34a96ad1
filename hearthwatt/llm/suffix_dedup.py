"""Exact byte-level substring deduplication across a corpus, using suffix arrays.

A suffix array over the whole corpus would not fit in one task. However, only suffixes with the same first
``min_bytes`` bytes matter, and those share a minimiser. The text is therefore partitioned by minimiser,
and each task builds a blockwise suffix array of its distinct strings, in which such suffixes are adjacent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.llm.arrays import (
    to_binary_array,
    sliding_byte_windows,
    count_per_segment,
    coverage_mask,
    differs_from_previous,
    sliding_uint64,
    flatten_texts,
    sizes_to_offsets,
    chunk_texts,
    window_hashes,
)
from hearthwatt.llm.rows import with_document_key, unnest_rows
from hearthwatt.llm.suffix_sort import sorted_suffix_blocks
from hearthwatt.llm.super_kmers import (
    BUCKET_BYTES,
    TextUnits,
    WindowStrategy,
    flatten_spans,
    with_repeated_spans,
)

# Long enough that unrelated texts rarely share a minimiser, short enough to keep super-k-mers long.
_MINIMISER_BYTES = 20
# Hashing is fastest on chunks that fit in the CPU cache.
_BYTES_PER_STEP = 2**15


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove from ``text`` every UTF-8 byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start position. Substrings may overlap, never cross
    documents, and are matched exactly against the original input. Adds ``n_bytes`` (before removal),
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept_bytes``. Removal can split a multi-byte
    character, so the new ``text`` is ``kept_bytes`` without invalid sequences or replacement characters.

    Each task holds about ``bucket_bytes`` of text at a time, or one full text if that is larger.

    Null, empty and short texts are returned unchanged. Rows with the same id and text count as one document
    and get the same result. Null ids sort last, and texts that share an id are ordered deterministically.
    """
    if min_bytes < 8:
        raise ValueError("Strings need at least 8 bytes.")
    strategy = _ByteWindows(
        min_bytes, min(_MINIMISER_BYTES, min_bytes // 2), merges_copies=True
    )
    spans_df = with_repeated_spans(with_document_key(docs), strategy, bucket_bytes)
    original_text = F.col("row.text").cast("string")
    remove_bytes_udf = F.arrow_udf(
        _remove_bytes_in_chunks,
        "kept_bytes binary, n_bytes long, n_removed long, n_spans long",
    )
    valid_text = F.replace(
        F.make_valid_utf8(F.col("cut.kept_bytes").cast("string")), F.lit("\ufffd")
    )
    return unnest_rows(
        spans_df.withColumn("cut", remove_bytes_udf(original_text, "spans")),
        text=F.when(F.col("cut.n_removed") > 0, valid_text).otherwise(original_text),
        **{
            name: F.col("cut")[name]
            for name in ("n_bytes", "n_removed", "n_spans", "kept_bytes")
        },
    )


class _ByteWindows(WindowStrategy):
    def units(self, texts: pa.Array) -> TextUnits:
        data, offsets = flatten_texts(texts)
        return TextUnits(data, None, offsets, data)

    def repeats(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        window_offsets = sizes_to_offsets(
            np.diff(flatten_texts(strings)[1]) - (self.width - 1)
        )
        candidates = self._with_recurring_minimiser(strings)
        text, offsets = flatten_texts(strings.take(candidates))
        heads = sliding_byte_windows(text, self.width // 8 * 8)
        tails = sliding_uint64(text)[self.width - 8 :]
        first_occurrence = np.full(len(text), -1, np.int32)
        for suffixes in sorted_suffix_blocks(
            text, coverage_mask(offsets[:-1], offsets[1:] - (self.width - 1), len(text))
        ):
            is_run_start = differs_from_previous(
                heads[suffixes]
            ) | differs_from_previous(tails[suffixes])
            run_bounds = np.flatnonzero(np.append(is_run_start, True))
            min_positions = np.repeat(
                np.minimum.reduceat(suffixes, run_bounds[:-1]), np.diff(run_bounds)
            )
            first_occurrence[suffixes] = np.where(
                suffixes == min_positions, -1, min_positions
            )
        window_shifts = np.repeat(
            (window_offsets[candidates] - offsets[:-1]).astype(np.int32),
            np.diff(offsets),
        )
        duplicates = np.flatnonzero(first_occurrence >= 0)
        originals = first_occurrence[duplicates]
        return (
            duplicates + window_shifts[duplicates],
            originals + window_shifts[originals],
        )

    def _with_recurring_minimiser(self, strings: pa.Array) -> np.ndarray:
        """Return the indices of strings whose minimiser occurs more than once.

        A window containing a unique minimiser cannot be a duplicate, so the other strings need no sorting.
        """
        string_indices = [np.empty(0, np.int64)]
        minimisers = [np.empty(0, np.uint64)]
        for chunk in chunk_texts(strings, _BYTES_PER_STEP):
            data, offsets = flatten_texts(strings[chunk])
            hashes = np.pad(
                window_hashes(data, self.minimiser_width), (0, self.minimiser_width - 1)
            )
            valid_bounds = np.column_stack(
                [offsets[:-1], offsets[1:] - (self.minimiser_width - 1)]
            ).ravel()
            min_hashes = np.minimum.reduceat(hashes, valid_bounds)[::2]
            positions = np.flatnonzero(
                hashes == np.repeat(min_hashes, np.diff(offsets))
            )
            string_indices.append(
                chunk.start + np.searchsorted(offsets, positions, "right") - 1
            )
            minimisers.append(hashes[positions])
        _, inverse, counts = np.unique(
            np.concatenate(minimisers), return_inverse=True, return_counts=True
        )
        return np.unique(np.concatenate(string_indices)[counts[inverse] > 1])


def _remove_bytes_in_chunks(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_remove_bytes(texts[chunk], spans[chunk]) for chunk in chunk_texts(texts)]
    )


def _remove_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_texts(texts)
    is_removed = coverage_mask(*flatten_spans(spans, offsets), len(data))
    can_start_span = np.concatenate([[True], ~is_removed])
    can_start_span[offsets] = True
    n_bytes = np.diff(offsets)
    n_removed = count_per_segment(is_removed, offsets)
    kept_bytes = to_binary_array(
        data[~is_removed], sizes_to_offsets(n_bytes - n_removed)
    ).cast(pa.binary())
    return pa.StructArray.from_arrays(
        [
            kept_bytes,
            n_bytes,
            n_removed,
            count_per_segment(is_removed & can_start_span[:-1], offsets),
        ],
        ["kept_bytes", "n_bytes", "n_removed", "n_spans"],
    )
