"""Word utilities. Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthwatt.llm.arrays import (
    to_binary_array,
    sliding_uint64,
    flatten_texts,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    sort_with_indices,
    chunk_texts,
    window_hashes,
)

_WORDS_PER_STEP = 2**17
_SPACE = np.uint8(0x20)
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(
            F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == _SPACE) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class Words(NamedTuple):
    """The words of a batch of texts."""

    data: np.ndarray  # Concatenated words, each followed by one space.
    offsets: np.ndarray  # Word offsets into ``data``.
    rows: (
        np.ndarray
    )  # Index of each text's first word, followed by the total word count.

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words. The ids are collision-free but only valid within this batch."""
        return (
            to_binary_array(self.data, self.offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word that is stable across tasks."""
        limbs = sliding_uint64(self.data)
        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets)
        hashes = limbs[starts] & _LOW_BYTES[np.minimum(sizes, 8)]
        long_words = np.flatnonzero(sizes > 8)
        if len(long_words):
            counts = (sizes[long_words] - 1) // 8
            word_idx = np.repeat(long_words, counts)
            byte_offset = 8 * concat_ranges(np.ones_like(counts), counts)
            tail_limbs = (
                limbs[starts[word_idx] + byte_offset]
                & _LOW_BYTES[np.minimum(sizes[word_idx] - byte_offset, 8)]
            )
            hashes[long_words] += np.add.reduceat(
                mix64(tail_limbs ^ mix64(byte_offset)), sizes_to_offsets(counts)[:-1]
            )
        return mix64(hashes)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words. A null text yields no words."""
    data, offsets = flatten_texts(texts)
    data = np.insert(data, offsets[1:], _SPACE)
    space_mask = is_space(data)
    is_word_end = space_mask.copy()
    is_word_end[:1] = False
    is_word_end[1:] &= ~space_mask[:-1]
    row_offsets = np.searchsorted(
        np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
    )
    data[space_mask & (data != _SPACE)] = _SPACE
    data = data[~space_mask | is_word_end]
    return Words(
        data, np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1]), row_offsets
    )


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``ids`` and ``rows`` of :class:`Words` for a large input, splitting one chunk at a time."""
    encoded = []
    counts = np.zeros(len(texts), np.int64)
    for chunk in chunk_texts(texts):
        words = split_words(texts[chunk])
        encoded.append(to_binary_array(words.data, words.offsets).dictionary_encode())
        counts[chunk] = np.diff(words.rows)
    unified = pa.chunked_array(
        encoded, pa.dictionary(pa.int32(), pa.large_binary())
    ).unify_dictionaries()
    return np.concatenate(
        [np.empty(0, np.int32), *(arr.indices for arr in unified.chunks)]
    ), sizes_to_offsets(counts)


def window_counts(rows: np.ndarray, width: int) -> np.ndarray:
    """Count the windows of ``width`` units in each text, given the texts' unit offsets."""
    return np.maximum(np.diff(rows) - (width - 1), 0)


def find_repeated_windows(
    ids: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the duplicate windows of ``ids`` and each one's first occurrence, as indices into ``starts``.

    Windows are sorted by hash, then compared in full with the first window that has the same hash.
    Hash collisions are rechecked against each other, so the result is exact.
    """
    keys, pending = sort_with_indices(_hash_windows(ids, starts, width))
    first_occurrence = np.full(len(starts), -1)
    while len(pending):
        runs = run_offsets(keys)
        run_heads = np.repeat(pending[runs[:-1]], np.diff(runs))
        is_candidate = run_heads != pending
        keys = keys[is_candidate]
        pending = pending[is_candidate]
        run_heads = run_heads[is_candidate]
        candidate_starts = starts[pending]
        head_starts = starts[run_heads]
        is_match = np.ones(len(pending), bool)
        for offset in range(width):
            is_match &= ids[offset:][candidate_starts] == ids[offset:][head_starts]
        first_occurrence[pending[is_match]] = run_heads[is_match]
        keys = keys[~is_match]
        pending = pending[~is_match]
    repeats = np.flatnonzero(first_occurrence >= 0)
    return repeats, first_occurrence[repeats]


def _hash_windows(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit hash of the window at each of the ascending ``starts``, one chunk of words at a time."""
    keys = np.empty(len(starts), np.uint32)
    for chunk_start in range(0, len(ids), _WORDS_PER_STEP):
        chunk = slice(
            *starts.searchsorted([chunk_start, chunk_start + _WORDS_PER_STEP])
        )
        hashes = window_hashes(
            ids[chunk_start : chunk_start + _WORDS_PER_STEP + width - 1], width
        )
        keys[chunk] = hashes[starts[chunk] - chunk_start] >> np.uint64(32)
    return keys
