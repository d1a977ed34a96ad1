"""Array steps that the operators share within their tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks work on this much text at a time, or on one text if that is longer.
BATCH_BYTES = 4 * 2**20

# The golden-ratio and SplitMix64 multipliers, which spread bits well.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each item begins if all lie end to end, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For every element of items that lie end to end, the index of its item."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``start .. start + size - 1``, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last one ends."""
    border = np.ones(len(values) + 1, bool)
    border[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(border)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as spans in order that neither overlap nor touch."""
    starts, stops = np.sort(starts), np.sort(stops)
    gap = np.ones(len(starts) + 1, bool)
    gap[1:-1] = starts[1:] > stops[:-1]
    return starts[gap[:-1]], stops[gap[1:]]


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open spans."""
    borders = np.concatenate(
        [[0], np.column_stack(merge_spans(starts, stops)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(borders) - 1) % 2 == 1, np.diff(borders))


def count_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set from each offset to the next."""
    return np.array(
        [
            np.count_nonzero(flags[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ],
        np.int64,
    )


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys below 2**32 in stable order, and where each came from. Much faster than a stable ``argsort``."""
    packed = keys.astype(np.uint64) << np.uint64(32) | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return (packed >> np.uint64(32)).view(np.int64), (
        packed & np.uint64(2**32 - 1)
    ).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one."""
    hashes = (
        values.astype(np.uint64, copy=False) + np.uint64(_GOLDEN_RATIO_64)
    ) * _MIX_MULTIPLIER
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(_GOLDEN_RATIO_64)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every ``width`` consecutive integers, built by doubling the width."""
    hashes = values.astype(np.uint64, copy=False)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        hashes = (
            hashes[:-step] * np.uint64(pow(_GOLDEN_RATIO_64, reach, 2**64))
            + hashes[step:]
        )
        reach += step
    return mix64(hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts in them. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`, without copying."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def copy_byte_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Copies of stretches of ``data``, which may overlap."""
    copied = pa.LargeListViewArray.from_arrays(starts, sizes, data).flatten()
    return to_binary_array(copied.to_numpy(), sizes_to_offsets(sizes))


def sliding_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """At each position the next ``width`` bytes as one element, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data) + 1, f"V{width}", padded, strides=(1,))


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """At each position the next eight bytes as a little-endian number, for ``padding`` zeros past the end."""
    return sliding_byte_windows(np.pad(data, (0, padding)), 8).view("<u8")


def differs_from_previous(stretches: np.ndarray) -> np.ndarray:
    """Which of some elements of :func:`bytes_from`, a multiple of 8 wide, differ from the one before."""
    limbs = stretches.view(np.uint64).reshape(len(stretches), stretches.itemsize // 8)
    unequal = np.zeros((len(limbs), -(-limbs.shape[1] // 8) * 8), bool)
    np.not_equal(limbs[1:], limbs[:-1], out=unequal[1:, : limbs.shape[1]])
    unequal[:1] = True
    return reduce(np.bitwise_or, unequal.view(np.uint64).T) != 0


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence of items into runs whose sizes, all but the last, add up to less than ``limit``."""
    borders = run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return (slice(start, stop) for start, stop in pairwise(borders))


def chunk_texts(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Runs of texts of about ``limit`` bytes each."""
    return chunk_by_size(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), limit)


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose column ``text`` has about ``BATCH_BYTES`` at most."""
    yield from (batch[run] for batch in batches for run in chunk_texts(batch["text"]))
    release_memory()


def release_memory() -> None:
    """Give freed Arrow and numpy buffers back to the system. A worker would carry them into all later steps."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)
