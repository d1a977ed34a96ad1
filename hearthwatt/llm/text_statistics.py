"""Column expressions for per-text counts and compression ratios."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthwatt.llm.arrays import (
    count_per_segment,
    coverage_mask,
    flatten_texts,
    parent_indices,
    concat_ranges,
    run_offsets,
    chunk_texts,
)
from hearthwatt.llm.words import find_repeated_windows, split_words, window_counts

REPEAT_WINDOW_WORDS = 8
COMPRESSION_LEVEL = 3

# The byte values included in each count. A UTF-8 character is counted by its leading byte.
_BYTE_CLASSES = {
    "word_chars": bytes(
        set(range(256)) - set(range(0x80, 0xC0)) - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_full_stops": b".",
}
_IN_CLASS = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    np.int64,
)
_COUNTS = [
    "n_bytes",
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTE_CLASSES,
]


def text_counts(text: Column) -> Column:
    """Return a struct of counts, all 0 for a null text.

    - ``n_bytes``, ``n_words``, ``n_distinct_words``, and ``word_chars`` (code points in words).
    - ``n_repeat_words``: words covered by a word 8-gram repeated in the text, including its first occurrence.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_symbols`` (``#*$%&|<>``), and ASCII ``n_capitals``, ``n_digits``, ``n_punctuation``, ``n_full_stops``.
    """
    return F.arrow_udf(_count_in_chunks, ", ".join(f"{name} long" for name in _COUNTS))(
        text.cast("string")
    )


def compression_ratios(text: Column, chunk_bytes: int | None = None) -> Column:
    """Return a struct of Zstandard ratios (compressed / original size) for the ``whole`` text and its ``chunks``.

    Every chunk is exactly ``chunk_bytes`` long, so the last may overlap the previous one. ``chunks`` is empty
    if the text fits in one chunk or ``chunk_bytes`` is not set. The ratio of a null or empty text is 1.
    """

    def compute_ratios(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL).compress
        data, offsets = flatten_texts(texts)
        view = memoryview(data)
        text_ratios = []
        chunk_ratios = []
        for start, stop in pairwise(offsets.tolist()):
            text_ratios.append(
                len(compress(view[start:stop])) / (stop - start)
                if stop > start
                else 1.0
            )
            has_chunks = chunk_bytes and stop - start > chunk_bytes
            chunk_starts = (
                [*range(start, stop - chunk_bytes, chunk_bytes), stop - chunk_bytes]
                if has_chunks
                else []
            )
            chunk_ratios.append(
                [
                    len(compress(view[pos : pos + chunk_bytes])) / chunk_bytes
                    for pos in chunk_starts
                ]
            )
        columns = [
            pa.array(text_ratios, pa.float64()),
            pa.array(chunk_ratios, pa.list_(pa.float64())),
        ]
        return pa.StructArray.from_arrays(columns, ["whole", "chunks"])

    return F.arrow_udf(compute_ratios, "whole double, chunks array<double>")(
        text.cast("string")
    )


def _count_in_chunks(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([_count(texts[chunk]) for chunk in chunk_texts(texts)])


def _count(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_texts(texts)
    row_counts = []
    for start, stop in pairwise(offsets.tolist()):
        lines = [
            line for line in data[start:stop].tobytes().split(b"\n") if line.strip()
        ]
        class_counts = np.bincount(data[start:stop], minlength=256) @ _IN_CLASS
        row_counts.append(
            [len(lines), len(lines) - len(set(lines)), *class_counts.tolist()]
        )

    words = split_words(texts)
    # Put the row index in the upper 32 bits so that words only match within the same text.
    ids = parent_indices(np.diff(words.rows)) << 32 | words.ids()
    sorted_ids = np.sort(ids)
    n_distinct = np.bincount(
        sorted_ids[run_offsets(sorted_ids)[:-1]] >> 32, minlength=len(texts)
    )
    starts = concat_ranges(
        words.rows[:-1], window_counts(words.rows, REPEAT_WINDOW_WORDS)
    )
    dup_starts = starts[
        np.concatenate(find_repeated_windows(ids, starts, REPEAT_WINDOW_WORDS))
    ]
    n_repeat = count_per_segment(
        coverage_mask(dup_starts, dup_starts + REPEAT_WINDOW_WORDS, len(ids)),
        words.rows,
    )
    columns = [
        np.diff(offsets),
        np.diff(words.rows),
        n_distinct,
        n_repeat,
        *np.array(row_counts, np.int64).T.copy(),
    ]
    return pa.StructArray.from_arrays(columns, _COUNTS)
