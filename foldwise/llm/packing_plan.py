"""Plan the bin packing of pieces into sequences, using exact-complement hashing on a histogram of lengths.

The planner uses only the number of pieces of each length, so plan size and planning cost depend on the sequence length
alone, not on the size of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths``, in descending order, that is used for ``copies`` sequences."""

    lengths: tuple[int, ...]
    copies: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use every piece exactly once and hold at most ``capacity`` tokens each.

    Pieces longer than half the capacity each need their own sequence, so they are matched with exact complements first.
    After that, each new sequence starts with the longest remaining piece and is filled by best fit until its remaining
    space has an exact complement or no piece fits.
    """
    inventory = _PieceInventory(histogram, capacity)
    patterns = []
    for length in range(capacity, capacity // 2, -1):
        while (
            inventory.counts[length]
            and (
                complement := inventory.complement(capacity - length, Counter([length]))
            )
            is not None
        ):
            patterns.append(inventory.consume(Counter([length]) + complement))
    while inventory.counts.any():
        selected, gap = Counter(), capacity
        while best_length := inventory.best_fit(gap, selected):
            selected[best_length] += 1
            gap -= best_length
            if (complement := inventory.complement(gap, selected)) is not None:
                selected += complement
                break
        patterns.append(inventory.consume(selected))
    return patterns


class _PieceInventory:
    """Counts of unassigned pieces, indexed by the sums of one, two and three piece lengths.

    ``ways[n][total]`` is the number of ordered n-tuples of available lengths that sum to ``total``. The tables are
    updated when a length is exhausted, so detecting that a gap has no complement takes three lookups.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        if not all(1 <= length <= capacity for length in histogram):
            raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
        self.counts = np.array(
            [histogram.get(length, 0) for length in range(capacity + 1)], np.int64
        )
        self.ways = {1: (self.counts > 0).astype(np.int64)}
        for n in (2, 3):
            self.ways[n] = np.convolve(self.ways[n - 1], self.ways[1])[: capacity + 1]

    def complement(self, gap: int, selected: Counter) -> Counter | None:
        """Return the fewest available lengths, up to three, that sum to ``gap``, or None if there are none.

        Pieces already in ``selected`` do not count as available.
        """
        if not gap:
            return Counter()
        candidates = (
            Counter(lengths)
            for n in self.ways
            for lengths in self._sums(gap, n, at_least=1)
        )
        return next(
            (
                c
                for c in candidates
                if all(
                    self.counts[length] >= selected[length] + c[length] for length in c
                )
            ),
            None,
        )

    def best_fit(self, gap: int, selected: Counter) -> int:
        """Return the largest available length that fits in ``gap``, or 0 if none does."""
        candidates = np.flatnonzero(self.counts[: gap + 1])[::-1]
        return next(
            (
                int(length)
                for length in candidates
                if self.counts[length] > selected[length]
            ),
            0,
        )

    def consume(self, lengths: Counter) -> PackingPattern:
        """Remove a combination of lengths as many times as the counts allow, and return the resulting pattern."""
        copies = min(int(self.counts[length]) // n for length, n in lengths.items())
        for length, n in lengths.items():
            self.counts[length] -= n * copies
            if not self.counts[length]:
                self._retire(length)
        return PackingPattern(tuple(sorted(lengths.elements(), reverse=True)), copies)

    def _sums(self, total: int, n: int, at_least: int) -> Iterator[tuple[int, ...]]:
        """Yield ascending n-tuples of lengths that sum to ``total``.

        The most balanced tuples come first, which saves short pieces for small gaps.
        """
        if not self.ways[n][total]:
            return
        if n == 1:
            yield (total,)
            return
        first_lengths = np.arange(total // n, at_least - 1, -1)
        for length in first_lengths[
            (self.ways[1][first_lengths] > 0)
            & (self.ways[n - 1][total - first_lengths] > 0)
        ].tolist():
            yield from (
                (length, *rest) for rest in self._sums(total - length, n - 1, length)
            )

    def _retire(self, length: int) -> None:
        """Subtract from ``ways`` the tuples that use ``length`` once, twice or three times."""

        def shift_right(ways: np.ndarray, multiple: int) -> np.ndarray:
            return np.concatenate([np.zeros(multiple * length, np.int64), ways])[
                : len(ways)
            ]

        empty_sum_ways = np.arange(len(self.counts)) == 0
        self.ways[1][length] = 0
        self.ways[2] -= 2 * shift_right(self.ways[1], 1) + shift_right(
            empty_sum_ways, 2
        )
        self.ways[3] -= (
            3 * shift_right(self.ways[2], 1)
            + 3 * shift_right(self.ways[1], 2)
            + shift_right(empty_sum_ways, 3)
        )
