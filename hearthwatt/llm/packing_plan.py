"""Bin-packing planner that uses exact-complement hashing to choose which piece lengths share a sequence.

Pieces of equal length are interchangeable, so the plan needs only a histogram of lengths. Its size and
cost depend on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import NamedTuple

_SLACK_FRACTIONS = (0, 0.001, 0.002, 0.004, 0.008, 0.016, 0.032, 0.064)


class PackingPattern(NamedTuple):
    """A sequence layout: its ``contents`` as (length, count) pairs, and the number of ``sequences`` that use it."""

    contents: tuple[tuple[int, int], ...]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack every piece in ``histogram`` exactly once. Lengths must be below ``capacity``.

    In descending order of length, the space left by each piece is filled exactly with one other piece, or
    failing that with two or three. The remaining pieces are packed with best-fit decreasing.

    When there are few pieces, filling the gaps of long ones with pairs and triples exhausts the short pieces
    that medium ones need. The best-fitting single piece is therefore preferred if the unused space is within
    a small slack. Several slack values are tried, and the plan with the fewest sequences is returned.
    """
    slacks = sorted({int(fraction * capacity) for fraction in _SLACK_FRACTIONS})
    return min(
        (_plan_with_slack(histogram, capacity, slack) for slack in slacks),
        key=count_sequences,
    )


def count_sequences(patterns: Iterable[PackingPattern]) -> int:
    """Return the total number of sequences in a plan."""
    return sum(pattern.sequences for pattern in patterns)


def _plan_with_slack(
    histogram: Mapping[int, int], capacity: int, slack: int
) -> list[PackingPattern]:
    inventory = _PieceInventory(histogram)
    lengths_desc = sorted(histogram, reverse=True)
    # Pair exact complements for all lengths first, since this never increases the sequence count.
    patterns = [inventory.take((length, capacity - length)) for length in lengths_desc]
    for length in lengths_desc:
        gap = capacity - length
        targets = [
            *((gap - unused, 1) for unused in range(1, slack + 1)),
            (gap, 2),
            (gap, 3),
        ]
        combinations = chain.from_iterable(
            inventory.adding_up_to(total, n_pieces) for total, n_pieces in targets
        )
        while inventory.counts[length] and (combination := next(combinations, None)):
            patterns.append(inventory.take((length, *combination)))
    return [
        pattern for pattern in patterns if pattern.sequences
    ] + _best_fit_decreasing(inventory.counts, capacity)


class _PieceInventory:
    """Counts of unpacked pieces, with an index from a target sum to the lengths that can add up to it."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = Counter(histogram)
        self._lengths = sorted(histogram)
        # Maps (sum, piece count) to the longest member of each combination. The rest are looked up recursively.
        self._index: dict[tuple[int, int], list[int]] = {}

    def adding_up_to(self, total: int, n_pieces: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of ``n_pieces`` available lengths that sum to ``total``.

        The most balanced combinations come first, which saves short pieces for last.
        """
        for longest in self._longest_members(total, n_pieces):
            for rest in (
                self.adding_up_to(total - longest, n_pieces - 1)
                if n_pieces > 1
                else [()]
            ):
                if not self.counts[longest] or rest[:1] > (longest,):
                    break
                yield longest, *rest

    def take(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Consume a combination as many times as the inventory allows (possibly zero) and return its pattern."""
        required = Counter(lengths)
        n_sequences = min(
            self.counts[length] // count for length, count in required.items()
        )
        self.counts.subtract(
            {length: count * n_sequences for length, count in required.items()}
        )
        return PackingPattern(tuple(required.items()), n_sequences)

    def _longest_members(self, total: int, n_pieces: int) -> list[int]:
        """Return an index entry, building it lazily and pruning exhausted lengths."""
        members = self._index.get((total, n_pieces))
        if members is None:
            start = bisect_left(self._lengths, total / n_pieces)
            stop = bisect_right(self._lengths, total - n_pieces + 1)
            members = self._lengths[start:stop]
        members = [
            length
            for length in members
            if self.counts[length] and (n_pieces != 2 or self.counts[total - length])
        ]
        self._index[total, n_pieces] = members
        return members


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, processing whole groups of identical sequences at a time."""
    groups = [(capacity, PackingPattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, pattern = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_filled = min(pattern.sequences, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    PackingPattern(
                        (*pattern.contents, (length, per_sequence)), n_filled
                    ),
                ),
            )
            if n_filled < pattern.sequences:
                insort(
                    groups,
                    (
                        free_space,
                        PackingPattern(pattern.contents, pattern.sequences - n_filled),
                    ),
                )
            remaining -= n_filled * per_sequence
    return [pattern for _, pattern in groups if pattern.contents]
