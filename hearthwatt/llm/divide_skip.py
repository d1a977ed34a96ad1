"""T-occurrence set similarity search within a single task.

Based on Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008.
A set that is similar to the query must appear in at least T of the query's inverted lists. DivideSkip excludes
the L longest lists, heap-merges the rest to find candidates that appear in at least T - L of them, and probes
the long lists for those candidates only.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from hearthwatt.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sort_with_indices,
)

# The paper's coefficient for the cost of probing relative to merging, used to derive L.
_PROBE_COST = 0.0085
_SIGNATURE_BITS = 1_024


class SetIndex:
    """An inverted index over sets of 64-bit hashes, stored contiguously in ``members``."""

    def __init__(
        self, members: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> None:
        self._sizes = sizes
        self._offsets = sizes_to_offsets(sizes)
        self._threshold = threshold
        set_ids = parent_indices(sizes)
        self._list_of = np.unique(members, return_inverse=True)[1]
        list_ids, order = sort_with_indices(self._list_of)
        self._entries = set_ids[order]
        self._keys = list_ids * len(sizes) + self._entries
        self._list_starts = run_offsets(list_ids)
        self._place_of = np.empty_like(order)
        self._place_of[order] = np.arange(len(order))
        # Each member flips one bit, so signature Hamming distance is a lower bound on symmetric difference size.
        self._signatures = np.zeros((len(sizes), _SIGNATURE_BITS // 64), np.uint64)
        bits = members % _SIGNATURE_BITS
        np.bitwise_xor.at(
            self._signatures,
            (set_ids, bits // 64),
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )

    def all_links(self) -> Iterator[tuple[int, int, int]]:
        """Yield each pair of sets that meets the Jaccard threshold once, with its intersection size."""
        for query in range(1, len(self._sizes)):
            for match, overlap in self._matches(query, np.ones(query, bool)):
                yield query, match, overlap

    def spanning_links(self, components: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield enough edges to match the connectivity of :meth:`all_links`, given the known ``components``.

        Sets already in the query's connected component are pruned from its lists, so a cluster of
        near-duplicates needs only one comparison per member.
        """
        components = components.copy()
        for query in range(1, len(self._sizes)):
            eligible = components[:query] != components[query]
            while eligible.any() and (
                match := next(self._matches(query, eligible), None)
            ):
                yield query, *match
                merged = components == components[match[0]]
                components[merged] = components[query]
                eligible &= ~merged[:query]
                eligible[: match[0]] = False

    def _matches(self, query: int, eligible: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for each similar ``eligible`` set before ``query``, in ascending order."""
        query_slice = slice(*self._offsets[query : query + 2])
        list_ids = self._list_of[query_slice]
        lengths = self._place_of[query_slice] - self._list_starts[list_ids]
        length_order = np.argsort(lengths)
        min_overlap = math.ceil(self._threshold * len(list_ids))
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max() + 1) + 1)),
        )
        short_indices, long_indices = np.split(length_order, [len(list_ids) - n_long])

        entries = self._entries[
            concat_ranges(
                self._list_starts[list_ids[short_indices]], lengths[short_indices]
            )
        ]
        is_candidate = self._may_match(query, entries, eligible)[entries]
        offsets = sizes_to_offsets(is_candidate)[
            sizes_to_offsets(lengths[short_indices])
        ]
        long_keys = np.sort(list_ids[long_indices]) * len(self._sizes)
        for candidate, overlap in merge_skip(
            memoryview(entries[is_candidate]), offsets.tolist(), min_overlap - n_long
        ):
            probe_keys = long_keys + candidate
            overlap += np.count_nonzero(
                self._keys[self._keys.searchsorted(probe_keys)] == probe_keys
            )
            if overlap >= self._threshold * int(
                len(list_ids) + self._sizes[candidate] - overlap
            ):
                yield candidate, overlap

    def _may_match(
        self, query: int, entries: np.ndarray, eligible: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the eligible sets in ``entries`` that pass the size and signature filters."""
        is_candidate = np.zeros(query, bool)
        is_candidate[entries] = True
        is_candidate &= eligible
        sizes = self._sizes[:query][is_candidate]
        query_size = self._sizes[query]
        popcounts = np.bitwise_count(
            self._signatures[:query][is_candidate] ^ self._signatures[query]
        )
        min_difference = np.maximum(
            popcounts.sum(axis=1, dtype=np.int64), np.abs(sizes - query_size)
        )
        numer, denom = self._threshold.as_integer_ratio()
        is_candidate[is_candidate] = min_difference * (denom + numer) <= (
            denom - numer
        ) * (sizes + query_size)
        return is_candidate


def merge_skip(
    entries: Sequence[int], offsets: Sequence[int], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for values in at least ``min_count`` of the sorted lists delimited by ``offsets``."""
    heap = [
        (entries[start], start, stop)
        for start, stop in pairwise(offsets)
        if start < stop
    ]
    heapify(heap)
    while len(heap) >= min_count:
        popped = [heappop(heap)]
        value = popped[0][0]
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield value, len(popped)
            skip_to = value + 1
        else:
            # No value below the head of the next list can appear in enough lists.
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            skip_to = heap[0][0]
        for _, cursor, stop in popped:
            cursor = bisect_left(entries, skip_to, cursor, stop)
            if cursor < stop:
                heappush(heap, (entries[cursor], cursor, stop))
