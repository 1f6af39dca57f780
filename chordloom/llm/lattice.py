"""Segmentation lattices, built by composing batches of words with a byte-to-piece vocabulary transducer."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chordloom.llm.arrays import (
    Spans,
    counts_to_offsets,
    split_at_positions,
    chunk_by_size,
    strings_to_padded_buffers,
)

LATTICE_BYTES = 1 << 17
WINDOW_BYTES = 1 << 13
# This byte never occurs in valid UTF-8, so no piece can match across a word boundary.
_WORD_END = 0xFF


class Lattice(NamedTuple):
    """All segmentations of a batch of words, with one node per byte position and one arc per matching piece.

    Word ``i`` spans nodes ``first[i]`` to ``last[i]``. Arcs are sorted by depth, the source node's offset in its word.
    """

    first: np.ndarray
    last: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    layer_bounds: list[int]

    @property
    def node_count(self) -> int:
        return int(self.last[-1]) + 1

    def layers(
        self, backwards: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the arcs at each depth as (source, target, piece) arrays. Targets are unique within a layer."""
        ranges = list(pairwise(self.layer_bounds))
        for start, stop in reversed(ranges) if backwards else ranges:
            yield self.source[start:stop], self.target[start:stop], self.piece[
                start:stop
            ]


class PieceTrie:
    """Byte-level trie of vocabulary pieces, with byte fallback for out-of-vocabulary characters.

    Stored as a double-array trie: on ``byte``, a state transitions to ``base[state] + byte``,
    provided that entry's parent is ``state``.
    """

    def __init__(self, pieces: Mapping[str, int], byte_ids: Sequence[int]):
        encoded_pieces = {token.encode(): piece for token, piece in pieces.items()}
        children = defaultdict(set)
        for token in encoded_pieces:
            for size, byte in enumerate(token):
                children[token[:size]].add(byte)
        size = 512 + sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in children.values()
        )
        self._base, self._parent, self._piece = np.zeros(size, np.int32), *np.full(
            (2, size), -1, np.int32
        )
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        states, next_free = {b"": 0}, 256
        for prefix, next_bytes in children.items():
            base = self._base[states[prefix]] = next_free - min(next_bytes)
            next_free = base + max(next_bytes) + 1
            for byte in next_bytes:
                child_prefix = prefix + bytes([byte])
                states[child_prefix] = state = base + byte
                self._parent[state], self._piece[state] = states[
                    prefix
                ], encoded_pieces.get(child_prefix, -1)
                if prefix:
                    self._separable[prefix[-1], byte] = False
        self._is_character = np.zeros(size, bool)
        self._is_character[
            [states[token.encode()] for token in pieces if len(token) == 1]
        ] = True
        self._byte_ids = np.array(byte_ids, np.int32)
        self._overlap = max(4, *map(len, encoded_pieces))

    def words(self, data: np.ndarray, bounds: np.ndarray) -> Spans:
        """Split texts between characters that are never adjacent in a piece. All segmentations share these splits."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return split_at_positions(
            data, bounds, np.flatnonzero(self._separable.ravel()[byte_pairs]) + 1
        )

    def lattices(
        self, words: pa.Array, limit: int = LATTICE_BYTES
    ) -> Iterator[tuple[slice, Lattice]]:
        """Yield the row slice and lattice for each consecutive chunk of words, about ``limit`` bytes at a time."""
        for rows in chunk_by_size(pc.binary_length(words).to_numpy() + 1, limit):
            yield rows, self._compose(words[rows])

    def arcs(self, word: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield one word's (source, target, piece) arcs in order, building its lattice in windows to bound memory."""
        for start in range(0, len(word), WINDOW_BYTES):
            padded_start = max(start - self._overlap, 0)
            stop = start + WINDOW_BYTES
            lattice = self._compose(
                pa.array([word[padded_start : stop + self._overlap]])
            )
            source = lattice.source + padded_start
            target = lattice.target + padded_start
            in_window = (source >= start) & (source < stop)
            yield from zip(
                source[in_window].tolist(),
                target[in_window].tolist(),
                lattice.piece[in_window].tolist(),
            )

    def _compose(self, words: pa.Array) -> Lattice:
        data, bounds = strings_to_padded_buffers(words, after=bytes([_WORD_END]))
        needs_fallback = data != _WORD_END
        source = np.flatnonzero(needs_fallback & (data & 0xC0 != 0x80))
        state = np.zeros(len(source), np.int32)
        length = 0
        arcs = []
        while len(source):
            next_state = self._base.take(state) + data.take(source + length)
            active = np.flatnonzero(self._parent.take(next_state) == state)
            source = source.take(active)
            state = next_state.take(active)
            length = length + 1
            piece = self._piece.take(state)
            matched = np.flatnonzero(piece >= 0)
            arcs.append(
                (
                    source.take(matched),
                    np.full(len(matched), length, np.int16),
                    piece.take(matched),
                )
            )
            char_starts = source[self._is_character.take(state)]
            for offset in range(min(length, 4)):
                needs_fallback[char_starts + offset] = False
        fallback = np.flatnonzero(needs_fallback)
        arcs.append(
            (fallback, np.ones(len(fallback), np.int16), self._byte_ids[data[fallback]])
        )

        source, lengths, piece = map(np.concatenate, zip(*arcs))
        depth = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
        depth = depth.astype(np.min_scalar_type(depth.max())).take(source)
        order = np.argsort(depth, kind="stable")
        layer_sizes = np.bincount(depth)
        source = source.take(order)
        layer_bounds = counts_to_offsets(layer_sizes[layer_sizes > 0]).tolist()
        target = source + lengths.take(order)
        piece = piece.take(order).astype(np.intp)
        return Lattice(bounds[:-1], bounds[1:] - 1, source, target, piece, layer_bounds)
