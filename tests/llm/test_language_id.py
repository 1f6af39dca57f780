"""Tests for the forward algorithm and for language identification on held-out texts."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chordloom.llm.jobs import PIECE_MODEL, languages
from chordloom.llm.language_id import (
    identify_languages,
    forward_log_probabilities,
    train_language_model,
)
from chordloom.llm.lattice import PieceTrie
from tests.compare import index_by_key, to_tuples
from tests.llm.corpora import create_corpus_df, read_sample_column

PIECES = {
    piece: 256 + i
    for i, piece in enumerate(["a", "b", "ab", "ba", "aa", "aba", "é", "aé"])
}


def word_likelihood(word: str, probabilities: np.ndarray) -> float:
    if not word:
        return 1.0
    if word[0] not in PIECES:
        return probabilities[list(word[0].encode())].prod() * word_likelihood(
            word[1:], probabilities
        )
    prefixes = [piece for piece in PIECES if word.startswith(piece)]
    return sum(
        probabilities[PIECES[piece]]
        * word_likelihood(word[len(piece) :], probabilities)
        for piece in prefixes
    )


def test_forward_algorithm_sums_over_all_segmentations():
    rng = Random(0)
    probabilities = np.random.default_rng(0).dirichlet(np.ones(256 + len(PIECES)))
    words = ["".join(rng.choices("aaabbé漢", k=rng.randrange(12))) for _ in range(200)]
    ((_, lattice),) = PieceTrie(PIECES, range(256)).lattices(pa.array(words))
    expected = pytest.approx(
        [np.log(word_likelihood(word, probabilities)) for word in words]
    )
    assert (
        forward_log_probabilities(lattice, np.log(probabilities))[lattice.last].tolist()
        == expected
    )
    assert (
        forward_log_probabilities(lattice, np.log(probabilities), backwards=True)[
            lattice.first
        ].tolist()
        == expected
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    english = "the weather is rather warm this evening "
    german = "das wetter ist heute abend ziemlich warm "
    train_df = create_corpus_df(
        spark,
        [english, german, german, None, "ignored"],
        lang=["en", "de", "zz", "xx", None],
    )
    model = train_language_model(train_df, PIECE_MODEL)
    assert model.languages == ["de", "en", "zz"]
    assert np.exp(model.log_probabilities.astype(float)).sum(axis=0) == pytest.approx(
        [1] * 3, abs=1e-4
    )
    texts = [
        "THE EVENING",
        german * 3000 + english * 9000,
        "heute abend",
        None,
        "",
        "12 + 3 \U0001f600",
    ]
    predictions = index_by_key(
        identify_languages(create_corpus_df(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [predictions[doc_id][0] for doc_id in range(6)] == [
        "en",
        "en",
        "de",
        "und",
        "und",
        "und",
    ]
    assert [predictions[doc_id][1] for doc_id in range(6)] == pytest.approx(
        [1, 1, 0.5, 0, 0, 0], abs=0.25
    )


def test_handles_long_text_without_word_boundaries(spark):
    model = train_language_model(
        create_corpus_df(spark, ["banana", "нана"], lang=["en", "ru"]), PIECE_MODEL
    )
    predictions_df = identify_languages(
        create_corpus_df(spark, ["na" * 500_000, "на" * 500_000]), model
    )
    assert index_by_key(predictions_df, "doc_id", "lang_pred") == {0: "en", 1: "ru"}


def test_predicts_undetermined_without_labelled_rows(spark):
    docs = create_corpus_df(spark, ["some words"], lang=[None])
    assert to_tuples(
        identify_languages(docs, train_language_model(docs, PIECE_MODEL))
    ) == [(0, "und", 0.0)]


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    langs = [
        "held" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else "seen"
        for doc_id in range(20)
    ]
    create_corpus_df(
        spark, [f"{lang} words" for lang in langs], lang=langs
    ).write.parquet(str(tmp_path / "documents.parquet"))
    predictions = index_by_key(
        languages(spark, str(tmp_path)), "doc_id", "held_out", "lang_pred"
    )
    assert predictions == {
        doc_id: (lang == "held", "seen") for doc_id, lang in enumerate(langs)
    }


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labels = read_sample_column(sample_dir, "lang")
    predictions = index_by_key(
        languages(spark, sample_dir).filter("held_out"), "doc_id", "lang_pred"
    )
    assert (
        np.mean([lang == labels[doc_id] for doc_id, lang in predictions.items()])
        >= 0.99
    )
