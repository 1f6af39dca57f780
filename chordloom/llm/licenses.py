"""Detection of license names and notices in text, in a single pass with no shuffle."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chordloom.llm.arrays import (
    ALPHANUMERIC,
    Spans,
    factorize,
    index_in,
    find_word_spans,
)
from chordloom.llm.blocks import Columns, map_texts
from chordloom.llm.license_templates import TEMPLATES, Template
from chordloom.llm.suffix_automaton import SuffixAutomaton

MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 20

_SPAN_SCHEMA = "struct<first_word: bigint, last_word: bigint, template: int, label: string, coverage: double>"


class _Match(NamedTuple):
    start: int
    template_start: int
    length: int


class _MatchChain(NamedTuple):
    covered: int
    start: int
    end: int
    template_end: int


def _words(texts: pa.Array) -> Spans:
    return find_word_spans(pc.ascii_lower(texts), ALPHANUMERIC)


def _chain_matches(matches: list[_Match], max_gap: int) -> list[_MatchChain]:
    """Chain matches that are in order in both text and template, returning the best chain per start position."""
    active_chains, best_by_start = [], {}
    for start, template_start, length in sorted(matches):
        end = start + length
        template_end = template_start + length
        active_chains = [
            chain for chain in active_chains if start - chain.end <= max_gap
        ]
        candidates = [_MatchChain(length, start, end, template_end)]
        for previous in active_chains:
            added_words = min(
                length, end - previous.end, template_end - previous.template_end
            )
            if added_words > 0 and template_start - previous.template_end <= max_gap:
                candidates.append(
                    _MatchChain(
                        previous.covered + added_words,
                        previous.start,
                        end,
                        template_end,
                    )
                )
        active_chains.append(chain := max(candidates))
        best_by_start[chain.start] = max(chain, best_by_start.get(chain.start, chain))
    return list(best_by_start.values())


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], min_match: int, max_gap: int):
        words = _words(
            pa.array([template.text for template in templates], pa.large_string())
        )
        if min_match < 2 or not templates or words.counts().min() < min_match:
            raise ValueError(
                "A match needs at least two words, and every template at least as many as a match."
            )
        self._templates = templates
        self._min_match = min_match
        self._max_gap = max_gap
        self._sizes = words.counts().tolist()
        tokens, self._vocabulary = factorize(words.strings())
        sequences = [
            tokens[start:stop].tolist() for start, stop in pairwise(words.bounds)
        ]
        self._automaton = SuffixAutomaton(sequences)
        self._bigrams = pa.array(
            {a << 32 | b for sequence in sequences for a, b in pairwise(sequence)},
            pa.int64(),
        )

    def _stretches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, end) for each candidate run of tokens.

        Every bigram in a candidate run occurs in some template. Matches can only occur within these runs.
        """
        continues_run = np.zeros(len(tokens) + 1, bool)
        bigram_ends = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0)) + 1
        continues_run[bigram_ends] = (
            index_in(
                tokens[bigram_ends - 1].astype(np.int64) << 32 | tokens[bigram_ends],
                self._bigrams,
            )
            >= 0
        )
        continues_run[bounds] = False
        run_bounds = np.flatnonzero(~continues_run)
        candidate_runs = np.flatnonzero(np.diff(run_bounds) >= self._min_match)
        starts = run_bounds[candidate_runs]
        ends = run_bounds[candidate_runs + 1]
        return zip(
            (np.searchsorted(bounds, starts, side="right") - 1).tolist(),
            starts.tolist(),
            ends.tolist(),
        )

    def _spans(self, template_idx: int, matches: list[_Match]) -> Iterator[tuple]:
        template = self._templates[template_idx]
        size = self._sizes[template_idx]
        if template.min_coverage < 1:
            chains = _chain_matches(matches, self._max_gap)
        else:
            chains = [
                _MatchChain(match.length, match.start, match.start + match.length, size)
                for match in matches
            ]
        for chain in chains:
            if chain.covered >= template.min_coverage * size:
                yield chain.start, chain.end - 1, template_idx, template.label, chain.covered / size

    def __call__(self, texts: pa.LargeStringArray) -> Columns:
        words = _words(texts)
        tokens = index_in(words.strings(), self._vocabulary)
        grouped_matches = defaultdict(list)
        for text_idx, start, end in self._stretches(tokens, words.bounds):
            matches = self._automaton.maximal_matches(
                tokens[start:end].tolist(), self._min_match
            )
            for (template_idx, offset, template_start), length in matches.items():
                grouped_matches[text_idx, template_idx].append(
                    _Match(
                        start + offset - int(words.bounds[text_idx]),
                        template_start,
                        length,
                    )
                )
        spans = [[] for _ in range(len(texts))]
        for (text_idx, template_idx), matches in grouped_matches.items():
            spans[text_idx] += self._spans(template_idx, matches)
        return words.counts(), list(map(sorted, spans))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = MIN_MATCH_WORDS,
    max_gap: int = MAX_GAP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the ``spans`` that match a template, in text order.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. They are matched
    against a suffix automaton built from the templates. Matches of at least ``min_match`` words are
    chained across gaps of up to ``max_gap`` words, but templates that require full coverage must
    match contiguously. Each span holds its zero-based ``first_word`` and ``last_word``, the
    ``template`` index and ``label``, and the fraction of template words matched (``coverage``).
    Spans may overlap.

    Null and empty texts have no words or spans. Long texts are not truncated. Duplicate rows and
    rows with a null ID each produce their own output row.
    """
    return map_texts(
        docs,
        _LicenseScanner(templates, min_match, max_gap),
        f"n_words bigint, spans array<{_SPAN_SCHEMA}>",
    )
