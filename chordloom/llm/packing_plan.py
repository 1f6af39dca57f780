"""Bin packing of pieces into sequences, using only the histogram of piece lengths.

Each step exhausts a piece length or a gap size, so running time and plan size depend on the
sequence length rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A group of ``repeats`` sequences, each containing ``lengths[n]`` pieces of ``n`` tokens."""

    lengths: Counter
    repeats: int


def sequence_count(patterns: list[PackingPattern]) -> int:
    return sum(pattern.repeats for pattern in patterns)


class _PieceInventory:
    """Counts of unassigned pieces, with an index of the sums of one, two and three of their lengths.

    ``ways[k][total]`` is the number of ordered ``k``-tuples of available lengths that sum to ``total``.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self.ways = np.zeros((4, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length in np.flatnonzero(self.counts):
            self._index(length, 1)

    def _index(self, length: int, sign: int) -> None:
        """Add a length to the index (``sign=1``) or remove it (``sign=-1``), using the binomial theorem."""
        for n_pieces, coefficients in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
            for multiplicity, coefficient in enumerate(coefficients, start=1):
                shifted = self.ways[n_pieces, multiplicity * length :]
                shifted += (
                    sign**multiplicity
                    * coefficient
                    * self.ways[n_pieces - multiplicity, : len(shifted)]
                )

    def repeats(self, lengths: Counter) -> int:
        """Return how many sequences with these lengths can be built from the remaining pieces."""
        return min(
            int(self.counts[length]) // per_sequence
            for length, per_sequence in lengths.items()
        )

    def take(self, lengths: Counter) -> PackingPattern:
        pattern = PackingPattern(lengths, self.repeats(lengths))
        for length, per_sequence in lengths.items():
            self.counts[length] -= per_sequence * pattern.repeats
            if not self.counts[length]:
                self._index(length, -1)
        return pattern

    def _sums(
        self, total: int, n_pieces: int, min_length: int = 1
    ) -> Iterator[tuple[int, ...]]:
        """Yield sorted length tuples summing to ``total``, balanced ones first to save short pieces for small gaps."""
        if n_pieces == 0:
            yield ()
        elif self.ways[n_pieces, total]:
            candidates = np.arange(total // n_pieces, min_length - 1, -1)
            for first in candidates[
                (self.counts[candidates] > 0)
                & (self.ways[n_pieces - 1, total - candidates] > 0)
            ].tolist():
                yield from (
                    (first, *rest)
                    for rest in self._sums(total - first, n_pieces - 1, first)
                )

    def exact_fill(self, first_length: int, capacity: int) -> Counter | None:
        """Return available lengths, including ``first_length``, that fill a sequence exactly, or None if not found.

        Greedily adds the longest piece that fits until one, two or three pieces can fill the remaining gap.
        """
        selected = Counter([first_length])
        gap = capacity - first_length
        while gap:
            for n_pieces in (1, 2, 3):
                for complement in self._sums(gap, n_pieces):
                    if self.repeats(filled := selected + Counter(complement)):
                        return filled
            candidates = map(int, np.flatnonzero(self.counts[:gap])[::-1])
            if (
                length := next(
                    (n for n in candidates if self.counts[n] > selected[n]), None
                )
            ) is None:
                return None
            selected[length] += 1
            gap -= length
        return selected


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing, processing equal-length pieces and identical sequences in bulk."""
    patterns_by_gap: list[tuple[int, PackingPattern]] = [
        (capacity, PackingPattern(Counter(), sum(histogram.values())))
    ]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            gap, (lengths, repeats) = patterns_by_gap.pop(
                bisect_left(patterns_by_gap, length, key=lambda entry: entry[0])
            )
            per_sequence = min(gap // length, remaining)
            n_sequences = min(repeats, remaining // per_sequence)
            remaining -= n_sequences * per_sequence
            extended = PackingPattern(
                lengths + Counter({length: per_sequence}), n_sequences
            )
            insort(
                patterns_by_gap,
                (gap - per_sequence * length, extended),
                key=lambda entry: entry[0],
            )
            if n_sequences < repeats:
                insort(
                    patterns_by_gap,
                    (gap, PackingPattern(lengths, repeats - n_sequences)),
                    key=lambda entry: entry[0],
                )
    return [pattern for _, pattern in patterns_by_gap if pattern.lengths]


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces, longest first, into exactly full sequences, then pack the residual pieces by best fit.

    The last exact fills can consume short pieces that would have fitted alongside long residual ones.
    While the plan exceeds the lower bound, growing suffixes of those fills are repacked with the residuals.
    """
    inventory = _PieceInventory(histogram, capacity)
    exact_patterns = []
    residual = Counter()
    for length in sorted(histogram, reverse=True):
        while inventory.counts[length]:
            if filled := inventory.exact_fill(length, capacity):
                exact_patterns.append(inventory.take(filled))
            else:
                residual[length] = inventory.take(Counter([length])).repeats

    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    best_plan = exact_patterns + best_fit_decreasing(residual, capacity)
    tail_size = 1
    while sequence_count(best_plan) > lower_bound and tail_size < len(exact_patterns):
        for lengths, repeats in exact_patterns[-tail_size:]:
            residual.update(
                {
                    length: per_sequence * repeats
                    for length, per_sequence in lengths.items()
                }
            )
        exact_patterns = exact_patterns[:-tail_size]
        tail_size = 2 * tail_size
        best_plan = min(
            best_plan,
            exact_patterns + best_fit_decreasing(residual, capacity),
            key=sequence_count,
        )
    return best_plan
