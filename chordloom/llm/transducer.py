"""A SentencePiece model compiled into a weighted finite-state transducer.

Input passes through the normaliser and then the lexicon of pieces and fallback bytes. The encoding
is the shortest path in the tropical semiring. In a unigram model, an arc's weight is its piece's
negated score. BPE scores are merge ranks, which are not additive along a path, so every arc has weight
one and composition with ``MergeFilter`` gives infinite weight to all paths except the BPE segmentation.
"""

import math
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chordloom.llm.arrays import (
    Spans,
    counts_to_offsets,
    lists_from_counts,
    map_conditionally,
    strings_to_buffers,
    buffers_to_strings,
)
from chordloom.llm.lattice import Lattice, PieceTrie
from chordloom.llm.merge_filter import MergeFilter
from chordloom.llm.normalizer import UNKNOWN_MARK, Normalizer
from chordloom.llm.piece_model import PieceModel, read_piece_model

# Unigram penalty for an unknown character, added to the cost of the rarest piece.
_UNKNOWN_PENALTY = 10.0
# Deeper layers have too few arcs to benefit from vectorisation, so longer pre-tokens are searched arc by arc.
_MAX_LAYER_DEPTH = 2048


class PieceDecoder:
    """The inverse transducer, which decodes each list of ids to bytes."""

    def __init__(self, model: PieceModel):
        self._unknown_id = model.unknown_id
        self._size = len(model.surfaces)
        # The second half of the table holds each piece's text-initial form, without the prefix space.
        initial_surfaces = list(model.surfaces)
        if model.adds_prefix or model.collapses_spaces:
            for piece in model.pieces.values():
                initial_surfaces[piece] = initial_surfaces[piece].removeprefix(b" ")
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.large_binary())
        self._begins_text = np.array(
            list(
                map(
                    bool, initial_surfaces if model.collapses_spaces else model.surfaces
                )
            )
        )

    def __call__(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        pieces = ids.flatten().fill_null(-1).to_numpy()
        pieces = np.where(
            (pieces < 0) | (pieces >= self._size), self._unknown_id, pieces
        )
        row_offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        nonempty_before = counts_to_offsets(self._begins_text[pieces])
        pieces[
            nonempty_before[:-1]
            == np.repeat(nonempty_before[row_offsets[:-1]], np.diff(row_offsets))
        ] += self._size
        data, piece_offsets = strings_to_buffers(self._surfaces.take(pieces))
        return buffers_to_strings(data, piece_offsets[row_offsets]).cast(
            pa.large_binary()
        )


def _ensure_fallback(model: PieceModel) -> PieceModel:
    """Add a fallback piece for the normaliser's unknown marker if the model has no byte fallback."""
    if model.byte_ids:
        return model
    surfaces = [*model.surfaces, UNKNOWN_MARK.encode()]
    scores = [*model.scores, 0.0]
    return model._replace(
        surfaces=surfaces, scores=scores, byte_ids=[len(model.scores)] * 256
    )


class PieceTransducer:
    """Encodes pre-tokens and decodes ids. Its size depends only on the model."""

    def __init__(self, model: PieceModel):
        self._normalize = Normalizer(model)
        self.decode = PieceDecoder(model)
        self._unknown_id = model.unknown_id
        self._output_ids = np.array(
            [*range(len(model.scores)), model.unknown_id], np.int32
        )
        model = _ensure_fallback(model)
        self._filter = MergeFilter(model) if model.is_bpe else None
        self._lexicon = PieceTrie(
            self._filter.pieces if self._filter else model.pieces, model.byte_ids
        )
        self._sizes = np.array([len(surface) for surface in model.surfaces])
        self._weights = (
            np.ones(len(model.scores)) if model.is_bpe else -np.array(model.scores)
        )
        if not model.is_bpe:
            is_lead_byte = np.arange(256) & 0xC0 != 0x80
            self._weights[model.byte_ids] = is_lead_byte * (
                self._weights.max() + _UNKNOWN_PENALTY
            )

    def pre_tokens(self, texts: pa.LargeStringArray) -> Spans:
        """Normalise texts and split them at states that every path passes through."""
        return self._lexicon.words(*strings_to_buffers(self._normalize(texts)))

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        is_long = pc.greater(pc.binary_length(pre_tokens), _MAX_LAYER_DEPTH)
        return map_conditionally(
            pre_tokens, is_long, self._encode_together, self._encode_singly
        )

    def _encode_singly(self, pre_tokens: pa.Array) -> pa.ListArray:
        @lru_cache(maxsize=1 << 16)
        def is_allowed(prev_piece: int, next_piece: int) -> bool:
            return not self._filter or bool(
                self._filter.allows(np.array([prev_piece]), np.array([next_piece]))[0]
            )

        weights = self._weights.tolist()
        sizes = self._sizes.tolist()
        paths = []
        for word in pre_tokens.cast(pa.large_binary()).to_pylist():
            distance = array("d", [0]) + array("d", [math.inf]) * len(word)
            last_piece = array("i", [self._unknown_id]) * len(distance)
            for source, target, piece in self._lexicon.arcs(word):
                new_distance = distance[source] + weights[piece]
                if new_distance < distance[target] and is_allowed(
                    last_piece[source], piece
                ):
                    distance[target], last_piece[target] = new_distance, piece
            path, node = [], len(word)
            while node:
                path.append(last_piece[node])
                node -= sizes[path[-1]]
            paths.append(self._output_ids[path[::-1]])
        return pa.array(paths, pa.list_(pa.int32()))

    def _encode_together(self, pre_tokens: pa.Array) -> pa.ListArray:
        paths = [
            self._shortest_paths(lattice)
            for _, lattice in self._lexicon.lattices(pre_tokens)
        ]
        return pa.concat_arrays(paths) if paths else pa.array([], pa.list_(pa.int32()))

    def _shortest_paths(self, lattice: Lattice) -> pa.ListArray:
        # The filter allows only one path to each node, so a node's best last piece is also the filter state.
        distance = np.full(lattice.node_count, np.inf)
        last_piece = np.full(lattice.node_count, self._unknown_id)
        distance[lattice.first] = 0
        for source, target, piece in lattice.layers():
            new_distance = distance.take(source) + self._weights.take(piece)
            is_shorter = new_distance < distance.take(target)
            if self._filter:
                is_shorter &= self._filter.allows(last_piece.take(source), piece)
            arcs = is_shorter.nonzero()[0]
            improved_nodes = target.take(arcs)
            distance[improved_nodes], last_piece[improved_nodes] = new_distance.take(
                arcs
            ), piece.take(arcs)

        on_path = np.zeros(lattice.node_count, bool)
        nodes = lattice.last
        while len(nodes := nodes[last_piece[nodes] != self._unknown_id]):
            on_path[nodes] = True
            nodes = nodes - self._sizes[last_piece[nodes]]
        nodes = np.flatnonzero(on_path)
        counts = np.diff(np.searchsorted(nodes, lattice.last, side="right"), prepend=0)
        return lists_from_counts(self._output_ids[last_piece[nodes]], counts)


@lru_cache(maxsize=4)
def compile_model(path: str) -> PieceTransducer:
    return PieceTransducer(read_piece_model(path))
