"""SentencePiece text normalisation: apply the character map, then handle whitespace and unknown characters."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chordloom.llm.arrays import (
    counts_to_offsets,
    strings_to_buffers,
    buffers_to_strings,
    strings_to_padded_buffers,
)
from chordloom.llm.piece_model import SPACE_MARK, PieceModel

# Placeholder for a run of out-of-vocabulary characters in models without byte fallback. Must not occur in any piece.
UNKNOWN_MARK = "\0"

# This byte never occurs in valid UTF-8, so no rule can match across a text boundary.
_TEXT_END = 0xFF
# Set on double-array trie units that store a rule's output rather than a transition.
_IS_OUTPUT = 1 << 31


def _leftmost(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask that selects non-overlapping ranges greedily from left to right. Ranges must be sorted."""
    selected, end = np.ones(len(starts), bool), 0
    for overlap_idx in (
        np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1
    ):
        if selected[overlap_idx - 1]:
            end = ends[overlap_idx - 1]
        selected[overlap_idx] = starts[overlap_idx] >= end
    return selected


class CharacterMap:
    """A transducer that applies rewrite rules such as NFKC using leftmost-longest matching.

    The serialised form is the size of a double-array trie, the trie itself, and the null-terminated outputs.
    """

    def __init__(self, serialized: bytes):
        trie_size = int.from_bytes(serialized[:4], "little")
        units = np.frombuffer(serialized, "<u4", trie_size // 4, 4)
        offsets = units >> 10 << ((units & 1 << 9) >> 6)
        self._label = units & (_IS_OUTPUT | 0xFF)
        self._is_final = units >> 8 & 1 == 1
        # A state transitions to ``base[state] ^ byte`` if that unit's label is ``byte``; its output is at ``base[state]``.
        self._base = np.arange(len(units), dtype=np.uint32) ^ offsets
        outputs = serialized[4 + trie_size :].split(b"\0")
        self._rule = np.searchsorted(
            counts_to_offsets([len(output) + 1 for output in outputs]),
            units & _IS_OUTPUT - 1,
        )
        self._outputs = pa.array(outputs, pa.large_string())

    def _matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and rule index of each match. Trie traversal is vectorised over all characters."""
        match_lengths, rule_ids = np.zeros((2, len(data)), np.int32)
        starts = np.flatnonzero((data != _TEXT_END) & (data & 0xC0 != 0x80))
        states = np.zeros(len(starts), np.uint32)
        depth = 0
        while len(starts):
            next_bytes = data.take(starts + depth)
            next_states = self._base.take(states) ^ next_bytes
            active = np.flatnonzero(self._label.take(next_states) == next_bytes)
            starts = starts.take(active)
            states = next_states.take(active)
            depth = depth + 1
            is_final = self._is_final.take(states)
            match_lengths[starts[is_final]], rule_ids[starts[is_final]] = (
                depth,
                self._rule[self._base[states[is_final]]],
            )
        starts = np.flatnonzero(match_lengths)
        starts = starts[_leftmost(starts, starts + match_lengths[starts])]
        return starts, starts + match_lengths[starts], rule_ids[starts]

    def __call__(self, texts: pa.LargeStringArray) -> pa.LargeStringArray:
        data, _ = strings_to_padded_buffers(texts, after=bytes([_TEXT_END]))
        starts, ends, rule_ids = self._matches(data)
        segments = buffers_to_strings(
            data,
            np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]]),
        )
        indices = np.arange(len(segments))
        indices[1::2] = len(segments) + rule_ids
        rewritten, _ = strings_to_buffers(
            pa.concat_arrays([segments, self._outputs]).take(indices)
        )
        is_end = rewritten == _TEXT_END
        return buffers_to_strings(
            rewritten[~is_end],
            counts_to_offsets(np.diff(np.flatnonzero(is_end), prepend=-1) - 1),
        )


class Normalizer:
    """Normalises texts for tokenisation, using a plain space in place of ``SPACE_MARK``."""

    def __init__(self, model: PieceModel):
        self._adds_prefix = model.adds_prefix
        self._collapses_spaces = model.collapses_spaces
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._unknown_runs = None
        if not model.byte_ids:
            alphabet = "".join(
                rf"\x{{{ord(piece):X}}}" for piece in model.pieces if len(piece) == 1
            )
            self._unknown_runs = f"[^{alphabet}]+"

    def __call__(self, texts: pa.LargeStringArray) -> pa.LargeStringArray:
        normalized = self._character_map(texts) if self._character_map else texts
        if self._collapses_spaces:
            # A literal SPACE_MARK in the input is stripped as whitespace only at the end of the text.
            normalized = pc.replace_substring_regex(
                pc.ascii_ltrim(normalized, " "), "  +", " "
            )
            normalized = pc.utf8_rtrim(normalized, f" {SPACE_MARK}")
        normalized = pc.replace_substring(normalized, SPACE_MARK, " ")
        if self._adds_prefix:
            is_empty = pc.equal(
                pc.binary_length(normalized if self._collapses_spaces else texts), 0
            )
            normalized = pc.if_else(
                is_empty,
                normalized,
                buffers_to_strings(*strings_to_padded_buffers(normalized, before=b" ")),
            )
        return (
            pc.replace_substring_regex(normalized, self._unknown_runs, UNKNOWN_MARK)
            if self._unknown_runs
            else normalized
        )
