"""Shuffle identical text windows into the same size-bounded bucket to find duplicates.

A window's minimiser is the smallest hash among its sub-windows, so identical windows always share a
minimiser and adjacent windows usually do. Consecutive windows with the same minimiser are shuffled as one
string, a super-k-mer. Each unit of text is then shuffled about three times, rather than once per window.

Two skew mitigations keep buckets small even when a third of the corpus is the same text:

- Super-k-mers are deduplicated per batch. Only the first keeps its text; the rest are known duplicates.
- A first pass detects hot minimisers, whose distinct super-k-mers would overflow a bucket. Their windows
  are shuffled individually, bucketed by the window's own hash.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.llm.arrays import (
    chunk_by_size,
    copy_byte_slices,
    merge_spans,
    mix64,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
    rebatch_by_text_size,
    window_hashes,
    sliding_min,
)
from hearthwatt.llm.parcels import Batches, BucketShuffle
from hearthwatt.llm.rows import DOCUMENT_KEY, select_document_texts
from hearthwatt.llm.workspace import collect_rows, settled
from hearthwatt.operators.keys import union_all

BUCKET_BYTES = 16 * 2**20

# Only the N largest minimisers are split. Each of the others accounts for less than 1/N of the text.
_MAX_HOT_MINIMISERS = 200_000
# Minimisers are computed for this many windows at a time, which also bounds the length of a super-k-mer.
_WINDOWS_PER_STEP = 32_000
# A task copies out this many bytes of super-k-mers at a time.
_STRING_BYTES_PER_STEP = 24 * 2**20
_SUPER_KMER_SCHEMA = "doc long, variant long, start int, windows short, text binary"
_CORPUS_SORT_KEYS = [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]


class TextUnits(NamedTuple):
    """A batch of texts as a sequence of units (words or bytes)."""

    data: np.ndarray  # Concatenated bytes of all units.
    offsets: (
        np.ndarray | None
    )  # Unit offsets into ``data``; None if each unit is one byte.
    rows: (
        np.ndarray
    )  # Index of each text's first unit, followed by the total unit count.
    values: (
        np.ndarray
    )  # One integer per unit; identical units get the same value in every task.


@dataclass(frozen=True)
class WindowStrategy(ABC):
    """Defines the units of a window and how duplicate windows are found within a bucket."""

    width: int
    minimiser_width: int
    # Whether a bucket first deduplicates super-k-mers across tasks. Worthwhile when the search is expensive.
    merges_copies: bool = False

    @abstractmethod
    def units(self, texts: pa.Array) -> TextUnits:
        """Split whole texts into units."""

    @abstractmethod
    def repeats(self, super_kmers: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending indices of duplicate windows, and the index of each one's first occurrence.

        Windows are indexed across all super-k-mers and never cross the boundary between two of them.
        """


def with_repeated_spans(
    keyed_df: DataFrame, windowing: WindowStrategy, bucket_bytes: int
) -> DataFrame:
    """Add ``spans`` to keyed documents: the unit ranges covered by windows that occur earlier in the corpus.

    Spans are half-open ``(start, stop)`` structs. They are unordered and may overlap. The column is null
    if there are none.
    """
    texts_df = select_document_texts(keyed_df)
    total_bytes, hot = _estimate_minimiser_load(texts_df, windowing, bucket_bytes)
    shuffle = BucketShuffle(
        keyed_df.sparkSession, _SUPER_KMER_SCHEMA, math.ceil(total_bytes / bucket_bytes)
    )
    # Unpacked rows need more disk than packed ones, so shuffle them in two passes and clean up in between.
    num_passes = 1 if shuffle.is_parcelled else 2

    def find_spans(pass_index: int) -> DataFrame:
        def assign_buckets(batches: Batches) -> Batches:
            for batch in _split_into_super_kmers(batches, windowing, hot):
                unique, dups = _split_duplicates(
                    batch.filter(
                        batch["minimiser"].to_numpy() % num_passes == pass_index
                    )
                )
                bucket_hashes = mix64(
                    np.concatenate([unique["minimiser"], dups["doc"]])
                )
                records = pa.concat_batches([unique, dups]).drop_columns("minimiser")
                yield shuffle.rows(records, bucket_hashes % np.uint64(shuffle.buckets))

        # A retried task must see the same batches, or it would mark different super-k-mers as duplicates.
        bucketed_df = texts_df.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
            assign_buckets, shuffle.row_columns
        )
        find_repeats = partial(
            _find_repeats_in_bucket, windowing=windowing, room=bucket_bytes
        )
        return settled(
            shuffle.deliver(
                bucketed_df,
                find_repeats,
                "doc long, variant long, start long, stop long",
            )
        )

    repeats_df = union_all(map(find_spans, range(num_passes)))
    spans_df = repeats_df.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    return keyed_df.join(spans_df, DOCUMENT_KEY, "left")


def flatten_spans(
    spans: pa.Array, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text ``spans`` to batch-level start and stop indices, given each text's unit offset."""
    base_offsets = np.repeat(
        row_offsets[:-1], pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
    )
    starts, stops = spans.flatten().flatten()
    return starts.to_numpy() + base_offsets, stops.to_numpy() + base_offsets


def _estimate_minimiser_load(
    df: DataFrame, windowing: WindowStrategy, bucket_bytes: int
) -> tuple[int, np.ndarray]:
    """Return the estimated shuffle bytes and the sorted hot minimisers, each of which would overflow a bucket."""

    def sum_bytes_by_minimiser(batches: Batches) -> Batches:
        for super_kmers in _split_into_super_kmers(
            batches, windowing, hot=np.empty(0, np.int64)
        ):
            unique, _ = _split_duplicates(super_kmers)
            sizes = pc.binary_length(unique["text"]).to_numpy()
            minimisers, inverse, counts = np.unique(
                unique["minimiser"], return_inverse=True, return_counts=True
            )
            is_shared = counts > 1
            yield pa.record_batch(
                {
                    "minimiser": pa.array(
                        [None, *minimisers[is_shared].tolist()], pa.int64()
                    ),
                    "bytes": np.concatenate(
                        [[sizes.sum()], np.bincount(inverse, sizes)[is_shared]]
                    ).astype(np.int64),
                }
            )

    largest_df = (
        df.mapInArrow(sum_bytes_by_minimiser, "minimiser long, bytes long")
        .groupBy("minimiser")
        .agg(F.sum("bytes").alias("bytes"))
        .filter(F.col("bytes") > bucket_bytes)
        .orderBy(F.desc("bytes"), "minimiser")
        .limit(_MAX_HOT_MINIMISERS + 1)
    )
    bytes_by_minimiser = dict(collect_rows(largest_df))
    return bytes_by_minimiser.pop(None, bucket_bytes), np.array(
        sorted(bytes_by_minimiser), np.int64
    )


def _split_into_super_kmers(
    batches: Batches, windowing: WindowStrategy, hot: np.ndarray
) -> Batches:
    """Split texts into super-k-mers that cover every window once. Each has ``windows`` windows from ``start``."""
    for batch in rebatch_by_text_size(batches):
        units = windowing.units(batch["text"])
        if len(units.values) < windowing.width:
            continue
        run_starts, minimisers = _minimiser_runs(units.values, windowing, hot)
        past_last_window = np.maximum(
            units.rows[1:] - (windowing.width - 1), units.rows[:-1]
        )
        boundaries = np.sort(np.concatenate([run_starts, units.rows, past_last_window]))
        starts = boundaries[:-1]
        num_windows = np.diff(boundaries)
        starts = starts[num_windows > 0]
        num_windows = num_windows[num_windows > 0]
        row_idx = np.searchsorted(units.rows, starts, "right") - 1
        in_bounds = starts < past_last_window[row_idx]
        row_idx, starts, num_windows = (
            row_idx[in_bounds],
            starts[in_bounds],
            num_windows[in_bounds],
        )
        byte_starts = starts
        byte_stops = starts + num_windows + (windowing.width - 1)
        if units.offsets is not None:
            byte_starts = units.offsets[byte_starts]
            byte_stops = units.offsets[byte_stops]
        for chunk in chunk_by_size(byte_stops - byte_starts, _STRING_BYTES_PER_STEP):
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_idx[chunk]) for name in DOCUMENT_KEY},
                    "start": (starts[chunk] - units.rows[row_idx[chunk]]).astype(
                        np.int32
                    ),
                    "windows": num_windows[chunk].astype(np.int16),
                    "text": copy_byte_slices(
                        units.data,
                        byte_starts[chunk],
                        byte_stops[chunk] - byte_starts[chunk],
                    ).cast(pa.binary()),
                    "minimiser": minimisers[
                        np.searchsorted(run_starts, starts[chunk], "right") - 1
                    ],
                }
            )


def _minimiser_runs(
    values: np.ndarray, windowing: WindowStrategy, hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's first window index and minimiser. Hot minimisers are replaced by the window's own hash."""
    width = windowing.width
    minimiser_width = windowing.minimiser_width
    starts, minimisers = [], []
    for chunk_start in range(0, len(values) - width + 1, _WINDOWS_PER_STEP):
        chunk = values[chunk_start : chunk_start + _WINDOWS_PER_STEP + width - 1]
        hashes = sliding_min(
            window_hashes(chunk, minimiser_width), width - minimiser_width + 1
        ).view(np.int64)
        runs = run_offsets(hashes)
        if len(hot):
            is_hot = (
                hot.take(np.searchsorted(hot, hashes[runs[:-1]]), mode="clip")
                == hashes[runs[:-1]]
            )
            if is_hot.any():
                hashes = np.where(
                    np.repeat(is_hot, np.diff(runs)),
                    window_hashes(chunk, width).view(np.int64),
                    hashes,
                )
                runs = run_offsets(hashes)
        starts.append(chunk_start + runs[:-1])
        minimisers.append(hashes[runs[:-1]])
    return np.concatenate(starts), np.concatenate(minimisers)


def _split_duplicates(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split super-k-mers into first occurrences and duplicates (with null text), both in corpus order."""
    batch = batch.sort_by(_CORPUS_SORT_KEYS)
    text_ids = batch["text"].dictionary_encode().indices.to_numpy()
    first_idx = np.unique(text_ids, return_index=True)[1]
    positions = _encode_positions(batch)
    dups = batch.filter(positions != positions[first_idx[text_ids]])
    null_text = pa.nulls(len(dups), pa.binary())
    return batch.take(np.sort(first_idx)), dups.set_column(
        dups.schema.get_field_index("text"), "text", null_text
    )


def _encode_positions(super_kmers: pa.RecordBatch) -> np.ndarray:
    """Encode the position of each super-k-mer's first window as an integer; add an offset for later windows.

    The upper 32 bits hold the row index where the document's run of super-k-mers begins. In a sorted batch,
    duplicate rows of a document therefore get the same positions.
    """
    doc, variant = (super_kmers[name].to_numpy() for name in DOCUMENT_KEY)
    boundaries = np.union1d(run_offsets(doc), run_offsets(variant))
    return (
        np.repeat(boundaries[:-1], np.diff(boundaries)) << 32
        | super_kmers["start"].to_numpy()
    )


def _find_repeats_in_bucket(
    parcels: Batches, windowing: WindowStrategy, room: int
) -> Batches:
    """Yield the repeated spans in one bucket, deduplicating across tasks whenever the buffer grows too large."""
    buffer, buffer_bytes = [], 0
    for batch in parcels:
        if batch["text"].null_count:
            yield _build_full_spans(
                batch.filter(batch["text"].is_null()), windowing.width
            )
            batch = batch.filter(batch["text"].is_valid())
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes > 2 * room:
            unique, dups = _split_duplicates(pa.concat_batches(buffer))
            yield _build_full_spans(dups, windowing.width)
            buffer = [unique]
            buffer_bytes = unique.nbytes
            room = max(room, unique.nbytes)

    super_kmers = pa.concat_batches(buffer).sort_by(_CORPUS_SORT_KEYS)
    buffer.clear()
    if windowing.merges_copies:
        super_kmers, dups = _split_duplicates(super_kmers)
        yield _build_full_spans(dups, windowing.width)
    repeats, originals = windowing.repeats(super_kmers["text"])
    counts = super_kmers["windows"].to_numpy()
    base_offsets = _encode_positions(super_kmers) - sizes_to_offsets(counts)[:-1]
    row_idx = parent_indices(counts)
    positions = repeats + base_offsets[row_idx[repeats]]
    positions = positions[positions != originals + base_offsets[row_idx[originals]]]
    yield _build_span_records(super_kmers, positions, positions + windowing.width)


def _build_full_spans(super_kmers: pa.RecordBatch, width: int) -> pa.RecordBatch:
    positions = _encode_positions(super_kmers)
    return _build_span_records(
        super_kmers,
        positions,
        positions + super_kmers["windows"].to_numpy() + (width - 1),
    )


def _build_span_records(
    super_kmers: pa.RecordBatch, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    """Merge spans given as :func:`_encode_positions` values and return them as rows with their document key."""
    starts, stops = merge_spans(starts, stops)
    keys = {name: super_kmers[name].take(starts >> 32) for name in DOCUMENT_KEY}
    return pa.record_batch({**keys, "start": starts % 2**32, "stop": stops % 2**32})
