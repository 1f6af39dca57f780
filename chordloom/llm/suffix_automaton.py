"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton over token sequences, built in linear time.

    Each state represents the substrings that share a set of end positions, and ``_length`` holds
    the length of the longest one.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._next]
        for sequence_index, sequence in enumerate(sequences):
            for position, (state, _) in enumerate(self.matching_statistics(sequence)):
                while state:
                    self._ends[state].append((sequence_index, position))
                    state = self._link[state]

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._length.append(length)
        return len(self._next) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self._next[state]:
            return self._solid_target(state, token)
        new_state = self._add_state(self._length[state] + 1, 0, {})
        while state >= 0 and token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, token)
        return new_state

    def _solid_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning if needed."""
        target = self._next[state][token]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            self._length[state] + 1, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match in any indexed sequence that ends at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            if token in self._next[state]:
                state = self._next[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, tokens: Iterable[int], min_length: int
    ) -> dict[tuple[int, int, int], int]:
        """Return maximal exact match lengths, keyed by (sequence index, start in ``tokens``, start in sequence)."""
        matches = {}
        for position, (state, length) in enumerate(self.matching_statistics(tokens)):
            longest_by_end = {}
            while length >= min_length:
                longest_by_end = (
                    dict.fromkeys(self._ends[state], length) | longest_by_end
                )
                state = self._link[state]
                length = self._length[state]
            for (sequence_index, end), match_length in longest_by_end.items():
                matches[
                    sequence_index, position + 1 - match_length, end + 1 - match_length
                ] = match_length
        return matches
