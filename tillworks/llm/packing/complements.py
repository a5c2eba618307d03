"""Bin packing of piece lengths: exact fits first, then best-fit decreasing for the remainder.

The plan is built from a length histogram and repeats each pattern as often as the counts allow.
Its cost therefore depends on the sequence length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]


class LengthInventory:
    """Counts of unassigned pieces by length, with a subset-sum index for up to three pieces.

    `_ways[k][s]` counts the ordered tuples of k + 1 available lengths that sum to s. It checks in
    constant time whether a gap can be filled; `counts` then determines if enough pieces remain.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        singles = (self.counts > 0).astype(np.int64)
        pairs = np.convolve(singles, singles)[: capacity + 1]
        self._ways = [singles, pairs, np.convolve(pairs, singles)[: capacity + 1]]

    def longest(self, gap: int) -> int:
        """Return the largest available length that fits in `gap`, or 0 if none does."""
        return int(np.flatnonzero(self.counts[: gap + 1]).max(initial=0))

    def complement(self, gap: int) -> Pattern:
        """Return the fewest lengths (at most three) that sum to `gap`, or an empty tuple."""
        return next(
            filter(None, (self._parts(gap, num_pieces) for num_pieces in (1, 2, 3))), ()
        )

    def consume(self, pattern: Pattern) -> int:
        """Remove the pattern's pieces as many times as possible and return the repeat count."""
        required_counts = Counter(pattern)
        repeats = int(
            min(
                self.counts[length] // required
                for length, required in required_counts.items()
            )
        )
        for length, required in required_counts.items():
            self.counts[length] -= repeats * required
            if not self.counts[length]:
                self._unlist(length)
        return repeats

    def _parts(self, target: int, num_pieces: int) -> Pattern:
        if not self._ways[num_pieces - 1][target]:
            return ()
        if num_pieces == 1:
            return (target,) if self.counts[target] else ()
        has_complement = self._ways[num_pieces - 2][target::-1] > 0
        for first in np.flatnonzero(has_complement & (self.counts[: target + 1] > 0))[
            ::-1
        ].tolist():
            self.counts[first] -= 1
            rest = self._parts(target - first, num_pieces - 1)
            self.counts[first] += 1
            if rest:
                return (first, *rest)
        return ()

    def _unlist(self, length: int) -> None:
        """Remove the tuples that contain `length` one, two or three times from the index."""
        singles, pairs, triples = self._ways
        unit_impulse = np.zeros_like(singles)
        unit_impulse[0] = 1

        def shift(ways: np.ndarray, multiplicity: int) -> np.ndarray:
            return np.concatenate([np.zeros(multiplicity * length, np.int64), ways])[
                : len(ways)
            ]

        singles[length] = 0
        pairs -= 2 * shift(singles, 1) + shift(unit_impulse, 2)
        triples -= 3 * shift(pairs, 1) + 3 * shift(singles, 2) + shift(unit_impulse, 3)


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return (length pattern, sequence count) pairs that use every piece exactly once."""
    inventory = LengthInventory(counts, capacity)
    exact_fits = []
    remainder = Counter()
    while pattern := _next_pattern(inventory, capacity):
        repeats = inventory.consume(pattern)
        if sum(pattern) == capacity:
            exact_fits.append((pattern, repeats))
        else:
            remainder.update(
                {
                    length: repeats * required
                    for length, required in Counter(pattern).items()
                }
            )
    return exact_fits + best_fit(remainder, capacity)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Pack pieces using best-fit decreasing, updating identical sequences as a group."""
    # Each entry is (free space, pattern, sequence count).
    groups = [(capacity, (), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, pattern, available = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    used,
                ),
            )
            if used < available:
                insort(groups, (free_space, pattern, available - used))
            remaining -= used * per_sequence
    return [(pattern, repeats) for _, pattern, repeats in groups if pattern]


def _next_pattern(inventory: LengthInventory, capacity: int) -> Pattern:
    """Add the longest piece that fits until the gap has an exact complement or nothing fits."""
    selected, complement, gap = [], (), capacity
    while not complement and (length := inventory.longest(gap)):
        selected.append(length)
        inventory.counts[length] -= 1
        gap -= length
        complement = inventory.complement(gap)
    for length in selected:
        inventory.counts[length] += 1
    return (*selected, *complement)
