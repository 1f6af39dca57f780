"""Tests that license names and notices are detected at the correct positions, without false positives."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chordloom.llm.jobs import BASE_PHRASES, license_scan
from chordloom.llm.license_templates import TEMPLATES, Template
from chordloom.llm.licenses import scan_licenses
from chordloom.llm.suffix_automaton import SuffixAutomaton
from tests.compare import index_by_key
from tests.llm.brute_force import alphanumeric_words
from tests.llm.corpora import generate_edge_case_texts, create_corpus_df

TOKENS = st.lists(st.integers(0, 2), max_size=14)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(sequences=st.lists(TOKENS, max_size=4), tokens=TOKENS)
def test_suffix_automaton_finds_exactly_the_maximal_matches(sequences, tokens):
    expected = {}
    for sequence_id, sequence in enumerate(sequences):
        for pos in range(len(tokens)):
            for start in range(len(sequence)):
                length = [
                    *(a == b for a, b in zip(tokens[pos:], sequence[start:])),
                    False,
                ].index(False)
                if length >= 2 and not (
                    pos and start and tokens[pos - 1] == sequence[start - 1]
                ):
                    expected[sequence_id, pos, start] = length
    assert SuffixAutomaton(sequences).maximal_matches(tokens, 2) == expected


def test_counts_every_base_phrase_occurrence(spark, tmp_path):
    rng = Random(0)
    fragments = [
        "under the",
        "MIT",
        "License,",
        "apache license",
        "Version",
        "2.0",
        "20",
        "CC",
        "cc_by",
        "NC",
        "ncé",
    ]
    texts = [*generate_edge_case_texts(), "cc by", "nc", "cc by nc"] + [
        " ".join(rng.choices(fragments, k=120)) for _ in range(300)
    ]
    create_corpus_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = {}
    for doc_id, words in enumerate(map(alphanumeric_words, texts)):
        phrases = [(label, text.split()) for label, text, _ in BASE_PHRASES]
        matches = {
            pos: label
            for pos in range(len(words))
            for label, phrase in phrases
            if words[pos : pos + len(phrase)] == phrase
        }
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected[doc_id] = (
            len(words),
            len(matches),
            *position_bounds,
            ",".join(sorted(set(matches.values()))),
        )
    result = license_scan(spark, str(tmp_path)).toArrow()
    assert (
        index_by_key(
            result,
            "doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            "base_labels",
        )
        == expected
    )
    for base_labels, labels, score in index_by_key(
        result, "doc_id", "base_labels", "labels", "score"
    ).values():
        assert set(base_labels.split(",")) - {""} <= set(
            labels.split(",")
        ) and score == bool(labels)


def test_notices_match_fuzzily_and_names_require_full_match(spark):
    notice = alphanumeric_words(
        next(
            text
            for label, text, min_coverage in TEMPLATES
            if label == "mit" and min_coverage < 1
        )
    )
    edited = [*notice[:12], "(or", "robot)", *notice[12:30], *notice[35:]]
    texts = [
        "Two words " + " ".join(edited),
        " ".join(notice[:20]),
        " ".join([*notice[:36], *["filler"] * 30, *notice[36:]]),
        "This work is licensed under the GNU General Public License, version 3.",
        "The GNU General Public License, version 9, does not exist.",
    ]
    spans = index_by_key(
        scan_licenses(create_corpus_df(spark, texts)), "doc_id", "spans"
    )
    assert [[span["label"] for span in spans[doc_id]] for doc_id in range(5)] == [
        ["mit"],
        [],
        [],
        ["gpl-3"],
        [],
    ]
    assert (spans[0][0]["first_word"], spans[0][0]["last_word"]) == (2, len(edited) + 1)
    assert spans[0][0]["coverage"] == pytest.approx(1 - 5 / len(notice))


def test_rejects_template_too_short_to_match(spark):
    with pytest.raises(ValueError, match="template"):
        scan_licenses(
            create_corpus_df(spark, ["text"]), [Template("short", "two words")]
        )
