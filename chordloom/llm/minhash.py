"""Shingle sets and MinHash LSH band keys, using one-permutation hashing with optimal densification.

Each shingle is hashed once. The top bits select a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe sequence, which
is the same for all documents (Shrivastava, 2017).
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from chordloom.llm.arrays import (
    lists_from_counts,
    counts_to_group_ids,
    run_starts,
    sorted_unique,
    find_word_spans,
)
from chordloom.llm.hashing import hash_spans, mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values along the last axis."""
    num_windows = max(hashes.shape[-1] - window_size + 1, 0)
    combined = hashes[..., :num_windows] + np.uint64(window_size)
    for offset in range(1, window_size):
        combined = (
            combined * _HASH_MULTIPLIER + hashes[..., offset : offset + num_windows]
        )
    return mix64(combined)


def shingle_sets(texts: pa.LargeStringArray, shingle_size: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles.

    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    words = find_word_spans(pc.ascii_lower(texts))
    hashes = hash_spans(words)
    shingles = _rolling_hashes(hashes, shingle_size).view(np.int64)
    sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= shingle_size:
            sets.append(sorted_unique(shingles[start : stop - shingle_size + 1]))
        else:
            sets.append(
                _rolling_hashes(hashes[start:stop], max(stop - start, 1)).view(np.int64)
            )
    return lists_from_counts(np.concatenate(sets), list(map(len, sets)))


def sets_to_numpy(sets: pa.ListArray) -> list[np.ndarray]:
    values = sets.values.to_numpy()
    return [
        values[start:stop] for start, stop in pairwise(sets.offsets.to_numpy().tolist())
    ]


def set_digests(sets: pa.ListArray) -> list[bytes]:
    """Return a 128-bit digest of each set."""
    return [xxhash.xxh3_128_digest(members) for members in sets_to_numpy(sets)]


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


class MinHashLSH:
    """MinHash LSH with signatures of ``bands * rows`` bins.

    Sets with Jaccard similarity s collide in a given band with probability s ** rows.
    """

    def __init__(self, bands: int, rows: int):
        self._bands = bands
        self._rows = rows
        self._bins = bands * rows
        sort_keys = mix64(
            np.arange(1, self._bins**2 + 1, dtype=np.uint64) * _HASH_MULTIPLIER
        ).reshape(self._bins, self._bins)
        np.fill_diagonal(sort_keys, 0)
        # _probes[i, n] is the n-th bin that bin i probes, starting with itself.
        # _attempts[j, i] is the position of bin j in bin i's probe sequence.
        self._probes = np.argsort(sort_keys, axis=1).astype(np.uint16)
        self._attempts = np.argsort(self._probes, axis=1).T.astype(np.uint16, order="C")

    def signatures(self, sets: pa.ListArray) -> np.ndarray:
        """Return one MinHash signature row per set. An empty set has an all-zero signature."""
        hashes = sets.flatten().to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
        bins = ((hashes >> 32) * np.uint64(self._bins) >> 32).view(np.int64)
        flat_indices = (
            counts_to_group_ids(sets.value_lengths().to_numpy()) * self._bins + bins
        )
        min_positions = run_starts(flat_indices)
        sparse = np.zeros((len(sets), self._bins), np.uint64)
        sparse.ravel()[flat_indices[min_positions]] = hashes[min_positions]

        filled_bins = bins[min_positions]
        first_hit = np.zeros(sparse.shape, np.uint16)
        bounds = np.searchsorted(
            flat_indices[min_positions], np.arange(len(sets) + 1) * self._bins
        ).tolist()
        for row, (start, stop) in enumerate(pairwise(bounds)):
            if 0 < stop - start < self._bins:
                first_hit[row] = self._attempts[filled_bins[start:stop]].min(axis=0)
        return np.take_along_axis(
            sparse, self._probes[np.arange(self._bins), first_hit], axis=1
        )

    def keys(self, sets: pa.ListArray) -> pa.ListArray:
        """Return each set's LSH bucket key for every band."""
        bands = self.signatures(sets).reshape(len(sets), self._bands, self._rows)
        keys = _rolling_hashes(bands, self._rows)[..., 0] + np.arange(
            self._bands, dtype=np.uint64
        )
        return lists_from_counts(
            keys.ravel().view(np.int64), np.full(len(sets), self._bands)
        )
