"""Plan the bin packing of chunks into sequences from a histogram of chunk lengths.

Each step repeats its pattern as many times as the counts allow, so the running time and plan size
scale with the capacity rather than the number of chunks.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of chunks combined to fill a gap exactly.
MAX_COMPLEMENTS = 3

_HANDOVERS = 33


class PackingPattern(NamedTuple):
    """An ordered tuple of chunk ``lengths`` and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


class SumIndex:
    """A subset-sum index over the available chunk lengths, for subsets of up to three chunks."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        # _ways[k, s] counts the k-chunk subsets that sum to s, from at most three chunks per length.
        self._ways = np.zeros((MAX_COMPLEMENTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add ``count`` chunks of the given length, or remove chunks if ``count`` is negative."""
        old_count = min(self.available[length], MAX_COMPLEMENTS)
        self.available[length] += count
        new_count = min(self.available[length], MAX_COMPLEMENTS)
        for _ in range(old_count, new_count):
            for size in range(MAX_COMPLEMENTS, 0, -1):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(new_count, old_count):
            for size in range(1, MAX_COMPLEMENTS + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def complete(self, first: int, total: int, size: int) -> tuple[int, ...] | None:
        """Return ``first`` and ``size`` more lengths that together sum to ``total``, or ``None``.

        Lengths that account for the most tokens are preferred. This reserves rare and short chunks,
        leaving more options for filling later gaps.
        """
        gap, combination = total - first, None
        self.add(first, -1)
        if self._ways[size, gap] and not size:
            combination = (first,)
        elif self._ways[size, gap]:
            token_counts = self.available[: gap + 1] * np.arange(gap + 1)
            token_counts[self._ways[size - 1, gap::-1] == 0] = 0
            if size == 2:
                token_counts = np.minimum(token_counts, token_counts[::-1])
            candidates = np.argsort(-token_counts, kind="stable")[
                : np.count_nonzero(token_counts)
            ]
            completions = (
                self.complete(int(candidate), gap, size - 1) for candidate in candidates
            )
            combination = (first, *next(filter(None, completions)))
        self.add(first, 1)
        return combination

    def consume(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Remove as many copies of a combination as are available and return them as a pattern."""
        required = Counter(lengths)
        n_sequences = int(
            min(self.available[length] // count for length, count in required.items())
        )
        for length, count in required.items():
            self.add(length, -count * n_sequences)
        return PackingPattern(lengths, n_sequences)


def pack_exact_complements(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Find exact-fit patterns, longest first, using single complements before pairs or triples."""
    index = SumIndex(histogram, capacity)
    patterns = []
    for sizes in ((0, 1), (2, 3)):
        for length in sorted(histogram, reverse=True):
            for size in sizes:
                while index.available[length] and (
                    combination := index.complete(length, capacity, size)
                ):
                    patterns.append(index.consume(combination))
    return patterns


def pack_best_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack by best-fit decreasing: put each chunk, longest first, in the fullest bin it fits."""
    bins: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            bin_idx = bisect.bisect_left(bins, (length,))
            fits = bin_idx < len(bins)
            gap, current = (
                bins.pop(bin_idx) if fits else (capacity, PackingPattern((), remaining))
            )
            per_sequence = min(gap // length, remaining)
            extended = PackingPattern(
                current.lengths + (length,) * per_sequence,
                min(current.sequences, remaining // per_sequence),
            )
            remaining -= per_sequence * extended.sequences
            bisect.insort(bins, (gap - per_sequence * length, extended))
            if current.lengths and current.sequences > extended.sequences:
                unchanged = PackingPattern(
                    current.lengths, current.sequences - extended.sequences
                )
                bisect.insort(bins, (gap, unchanged))
    return [pattern for _, pattern in bins]


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Fill sequences exactly where possible, then pack the remaining chunks with best-fit.

    The last exact-fit patterns can exhaust the short chunks and leave medium ones that pack poorly,
    so this tries several cutoffs for switching to best-fit and keeps the one with fewest sequences.
    """
    exact_patterns = pack_exact_complements(histogram, capacity)

    def build_plan(cutoff: int) -> list[PackingPattern]:
        remaining = Counter(histogram)
        for lengths, n_sequences in exact_patterns[:cutoff]:
            for length in lengths:
                remaining[length] -= n_sequences
        return exact_patterns[:cutoff] + pack_best_fit(remaining, capacity)

    cutoffs = np.unique(np.linspace(0, len(exact_patterns), _HANDOVERS).astype(int))[
        ::-1
    ]
    return min(
        map(build_plan, cutoffs), key=lambda plan: sum(p.sequences for p in plan)
    )
