"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007. Only a sample of the
suffixes, about one in seven, is ranked up front. For any two positions there is a shift below ``PERIOD``
that moves both into the sample. Comparing two suffixes therefore takes at most ``PERIOD`` bytes and one
pair of ranks, regardless of their common prefix length, and each bucket can be sorted independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np

from hearthwatt.llm.arrays import (
    sliding_byte_windows,
    differs_from_previous,
    sliding_uint64,
    sizes_to_offsets,
    sort_with_indices,
)

PERIOD = 64
# Every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])
BLOCK_SUFFIXES = 2**16

_IN_COVER_AFTER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFT_INTO_COVER = (_IN_COVER_AFTER[:, None] & _IN_COVER_AFTER).argmax(axis=2)
# Number of sampled positions before each offset in two consecutive periods.
_SAMPLED_BEFORE = np.searchsorted(
    np.append(DIFFERENCE_COVER, DIFFERENCE_COVER + PERIOD), np.arange(2 * PERIOD)
)
# The same count for residue ``i`` after shifting both ``i`` and ``j`` into the cover, indexed by ``i * PERIOD + j``.
_SAMPLED_BEFORE_SHIFTED = _SAMPLED_BEFORE[
    np.arange(PERIOD)[:, None] + _SHIFT_INTO_COVER
].ravel()


def sorted_suffix_blocks(
    text: np.ndarray, suffix_mask: np.ndarray, block_size: int = BLOCK_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield the suffix array of the positions selected by ``suffix_mask``, in consecutive blocks.

    Suffixes with the same first two bytes always share a block. Subject to that, each block has about
    ``block_size`` entries. Only one block is materialised at a time.
    """
    uint64_windows = sliding_uint64(text, PERIOD)
    period_windows = sliding_byte_windows(text, PERIOD)
    ranks = _rank_sample(uint64_windows, period_windows, len(text))
    prefixes = text.astype(np.uint16) << 8
    prefixes[:-1] |= text[1:]
    prefix_offsets = sizes_to_offsets(
        np.bincount(prefixes[suffix_mask], minlength=2**16)
    )[:-1]
    block_by_prefix = np.unique(prefix_offsets // block_size, return_inverse=True)[1]
    block_ids = (block_by_prefix + 1).astype(
        np.min_scalar_type(block_by_prefix[-1] + 1)
    )[prefixes] * suffix_mask
    for block_id in range(1, block_by_prefix[-1] + 2):
        order = _sort_by_period_prefix(
            uint64_windows, period_windows, np.flatnonzero(block_ids == block_id)
        )
        order.finish(
            lambda left, right: _rank_after_shift(ranks, left, right)
            - _rank_after_shift(ranks, right, left)
        )
        if len(order.items):
            yield order.items


class _PartialOrder:
    """Incremental sort state: items ordered by the keys applied so far, and the runs that are still tied."""

    def __init__(self, items: np.ndarray) -> None:
        self.items = items
        self.opens_run = np.arange(len(items)) == 0
        self.tied = np.arange(len(items) if len(items) > 1 else 0)

    def split(self, keys: np.ndarray) -> None:
        """Sort each tied run by an additional key. ``keys`` has one entry per position in ``tied``."""
        is_run_start = self.opens_run[self.tied]
        run_ids, mixed_indices = self._mixed_runs(is_run_start, keys[1:] != keys[:-1])
        if not len(mixed_indices):
            return
        sort_indices = mixed_indices[np.argsort(keys[mixed_indices])]
        sort_indices = sort_indices[sort_with_indices(run_ids[sort_indices])[1]]
        positions = self.tied[mixed_indices]
        keys = keys[sort_indices]
        self.items[positions] = self.items[self.tied[sort_indices]]
        is_run_start[mixed_indices[1:]] |= keys[1:] != keys[:-1]
        self.opens_run[positions] = is_run_start[mixed_indices]
        self.tied = self.tied[_is_tied(is_run_start)]

    @contextmanager
    def only_runs_with(self, differs_from_next: np.ndarray) -> Iterator[None]:
        """Temporarily restrict ``tied`` to runs in which at least one pair of adjacent items differs."""
        self.tied = self.tied[
            self._mixed_runs(self.opens_run[self.tied], differs_from_next)[1]
        ]
        yield
        self.tied = np.flatnonzero(_is_tied(self.opens_run))

    def finish(self, compare: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
        """Quicksort all tied runs at once. ``compare`` returns negative values where its first argument sorts first."""
        positions = self.tied
        items = self.items[self.tied]
        is_run_start = self.opens_run[self.tied]
        while len(positions):
            run_bounds = np.flatnonzero(np.append(is_run_start, True))
            pivots = np.repeat(
                (run_bounds[:-1] + run_bounds[1:]) // 2, np.diff(run_bounds)
            )
            partition_keys, sort_indices = sort_with_indices(
                3 * pivots + np.sign(compare(items, items[pivots]))
            )
            self.items[positions] = items = items[sort_indices]
            is_run_start[1:] = partition_keys[1:] != partition_keys[:-1]
            unsorted = np.flatnonzero(_is_tied(is_run_start))
            positions = positions[unsorted]
            items = items[unsorted]
            is_run_start = is_run_start[unsorted]

    @staticmethod
    def _mixed_runs(
        is_run_start: np.ndarray, differs_from_next: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each tied item's run id, and the indices of items in runs whose values are not all equal."""
        run_ids = np.cumsum(is_run_start)
        is_mixed = np.zeros(len(is_run_start) + 1, bool)
        is_mixed[run_ids[1:][differs_from_next & ~is_run_start[1:]]] = True
        return run_ids, np.flatnonzero(is_mixed[run_ids])


def _is_tied(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.append(is_run_start[1:], True))


def _sort_by_period_prefix(
    uint64_windows: np.ndarray, period_windows: np.ndarray, positions: np.ndarray
) -> _PartialOrder:
    """Sort suffixes by their first ``PERIOD`` bytes, eight bytes at a time.

    Most suffixes that tie on 16 bytes also tie on the full prefix, so runs of equal prefixes skip later passes.
    """
    order = _PartialOrder(positions)

    def sort_at_depths(depths: range) -> None:
        for depth in depths:
            order.split(uint64_windows[depth:][order.items[order.tied]].byteswap())

    sort_at_depths(range(0, 16, 8))
    with order.only_runs_with(
        differs_from_previous(period_windows[order.items[order.tied]])[1:]
    ):
        sort_at_depths(range(16, PERIOD, 8))
    return order


def _rank_sample(
    uint64_windows: np.ndarray, period_windows: np.ndarray, text_length: int
) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling. Steps are whole periods, so lookups stay within the sample.

    Ranks are padded with negative values for one period past the end, so a shorter suffix sorts first.
    """
    sample = np.add.outer(
        np.arange(0, text_length + PERIOD, PERIOD), DIFFERENCE_COVER
    ).ravel()
    order = _sort_by_period_prefix(
        uint64_windows, period_windows, sample[sample < text_length]
    )
    ranks = -np.arange(1, len(sample) + 1, dtype=np.int32)
    pending = np.arange(len(order.items))
    step = len(DIFFERENCE_COVER)
    while len(pending):
        ranks[_sample_index(order.items[pending])] = np.maximum.accumulate(
            pending * order.opens_run[pending]
        )
        pending = order.tied
        order.split(ranks[_sample_index(order.items[pending]) + step])
        step *= 2
    return ranks


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _SAMPLED_BEFORE[positions & (PERIOD - 1)]
    )


def _rank_after_shift(
    ranks: np.ndarray, positions: np.ndarray, other_positions: np.ndarray
) -> np.ndarray:
    """Return each suffix's rank after shifting it and its counterpart in ``other_positions`` into the sample."""
    lookup_indices = (positions & (PERIOD - 1)) * PERIOD + (
        other_positions & (PERIOD - 1)
    )
    return ranks[
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _SAMPLED_BEFORE_SHIFTED[lookup_indices]
    ]
