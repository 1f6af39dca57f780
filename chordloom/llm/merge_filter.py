"""Byte-pair encoding (BPE) as a finite-state acceptor over pieces.

Greedy merging produces a sequence of pieces if and only if it reproduces every adjacent pair in that
sequence from the pair's own text. The acceptor's state is therefore just the previous piece, and of
all the segmentations of a text it accepts only the canonical BPE one.
"""

from itertools import pairwise

import numpy as np

from chordloom.llm.arrays import counts_to_offsets, sorted_unique
from chordloom.llm.piece_model import PieceModel

_NO_MERGE_RANK = np.iinfo(np.int32).max
_CACHE_BITS = 19
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class MergeFilter:
    """Checks whether one piece can follow another in BPE output. Transitions are computed lazily and cached.

    ``pieces`` contains only the pieces that are reachable by merging.
    """

    def __init__(self, model: PieceModel):
        piece_ids = model.pieces
        self._width = len(model.scores)
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(model.scores), reverse=True))
        }
        ranks = {
            token: rank_by_score[model.scores[piece]]
            for token, piece in piece_ids.items()
        }

        # Record each piece's merge history. A step holds the merge rank and the leftmost and rightmost
        # symbols before that merge.
        histories = [[(_NO_MERGE_RANK, piece, piece)] for piece in range(self._width)]
        self.pieces = {}
        for token, piece in piece_ids.items():
            symbols, steps = list(token), []
            while len(symbols) > 1:
                rank, pos = min(
                    (ranks.get(a + b, _NO_MERGE_RANK), pos)
                    for pos, (a, b) in enumerate(pairwise(symbols))
                )
                if rank == _NO_MERGE_RANK:
                    break
                steps.append((rank, piece_ids[symbols[0]], piece_ids[symbols[-1]]))
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            else:
                histories[piece][:0], self.pieces[token] = steps, piece
        self._first_step = counts_to_offsets([len(history) for history in histories])
        self._rank, self._leftmost, self._rightmost = np.array(
            [s for h in histories for s in h], np.int32
        ).T.copy()

        merges = sorted(
            (piece_ids[token[:pos]] * self._width + piece_ids[token[pos:]], rank)
            for token, rank in ranks.items()
            for pos in range(1, len(token))
            if token[:pos] in piece_ids and token[pos:] in piece_ids
        )
        self._merge_pairs, self._merge_ranks = np.array(
            [*merges, (self._width**2, _NO_MERGE_RANK)]
        ).T.copy()
        self._cache = None

    def allows(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        if self._cache is None:
            self._cache = np.full(1 << _CACHE_BITS, -1)
        pairs = left_ids * self._width + right_ids
        entries = self._cache.take(self._slots(pairs))
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            new_pairs = sorted_unique(pairs[misses])
            self._cache[self._slots(new_pairs)] = new_entries = (
                new_pairs << 1 | self._stay_apart(*np.divmod(new_pairs, self._width))
            )
            entries[misses] = new_entries[np.searchsorted(new_pairs, pairs[misses])]
        return (entries & 1).astype(bool)

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * _GOLDEN_RATIO >> 64 - _CACHE_BITS).view(
            np.int64
        )

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs for which no merge crosses the boundary between the two pieces.

        Replays both merge histories, lowest rank first and leftmost on ties, checking at each step
        whether a cross-boundary merge takes priority.
        """
        is_valid = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        left_step = self._first_step[left_ids]
        right_step = self._first_step[right_ids]
        while len(pending):
            boundary_pairs = (
                self._rightmost[left_step].astype(np.int64) * self._width
                + self._leftmost[right_step]
            )
            pos = np.searchsorted(self._merge_pairs, boundary_pairs)
            boundary_rank = np.where(
                self._merge_pairs[pos] == boundary_pairs,
                self._merge_ranks[pos],
                _NO_MERGE_RANK,
            )
            left_rank = self._rank[left_step]
            right_rank = self._rank[right_step]
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[pending[merged]] = False
            active = ~merged & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            left_first = left_rank <= right_rank
            pending = pending[active]
            left_step = (left_step + left_first)[active]
            right_step = (right_step + ~left_first)[active]
        return is_valid
