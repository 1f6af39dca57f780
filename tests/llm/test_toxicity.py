"""Tests that the model learns sentence-level toxicity from document-level labels. All insults are synthetic."""

import zlib
from random import Random

import numpy as np
import pytest

from chordloom.llm.jobs import toxicity_scores
from chordloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.compare import index_by_key, to_tuples
from tests.llm.corpora import (
    generate_edge_case_texts,
    create_corpus_df,
    generate_prose,
    read_sample_column,
)

INSULTS = ["Blorgface", "blorghead", "blorgish", "zuxx"]


def create_labels_df(spark, labels: list):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def examples() -> tuple[list[str], list[int]]:
    rng = Random(0)
    labels = [int(doc_id % 4 == 0) for doc_id in range(400)]
    sentences = [
        generate_prose(rng, 1).replace(" ", f" {rng.choice(INSULTS)} ", label)
        for label in labels
    ]
    return [
        f"{generate_prose(rng, rng.randrange(9))} {sentence} {generate_prose(rng, 3)}"
        for sentence in sentences
    ], labels


@pytest.fixture(scope="module")
def model(session, examples):
    texts, labels = examples
    return train_toxicity_model(
        create_corpus_df(session, [*texts, None, "", "x"]),
        create_labels_df(session, [*labels, 1, 0, None, 1]),
    )


def test_detects_and_locates_single_toxic_sentence_in_long_text(spark, model):
    clean_prefix = generate_prose(Random(1), 1500) + " Ça va.\n"
    insult = "Mi lo BLORGY ren ZUXX!"
    docs = create_corpus_df(
        spark, [f"{clean_prefix}{insult} Sa tu.", clean_prefix, None, ""]
    )
    scored = index_by_key(score_toxicity(docs, model), "doc_id", "score", "offending")
    assert (
        scored[0][0] > 0.9
        and scored[1][0] < 0.3
        and scored[1][1] == []
        and scored[2] == scored[3] == (0, [])
    )
    assert [(span["start"], span["sentence"]) for span in scored[0][1]] == [
        (len(clean_prefix.encode()), insult)
    ]
    assert sorted(to_tuples(drop_toxic(docs, model), "doc_id")) == [(1,), (2,), (3,)]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    texts = generate_edge_case_texts(100)
    for doc_id, score, spans in to_tuples(
        score_toxicity(create_corpus_df(spark, texts), model, sentence_threshold=0)
    ):
        assert "".join(span["sentence"] for span in spans) == (texts[doc_id] or "")
        assert score == pytest.approx(
            1 - np.prod([1 - span["score"] for span in spans]), abs=1e-9
        )


def test_small_training_sample_detects_clear_insults(spark, examples):
    texts, labels = examples
    docs = create_corpus_df(spark, texts)
    small_model = train_toxicity_model(
        docs,
        create_labels_df(spark, labels),
        max_examples=200,
        max_features=40,
        max_entries=400,
    )
    scores = index_by_key(score_toxicity(docs, small_model), "doc_id", "score")
    assert (
        np.mean(
            [(scores[doc_id] >= 0.7) == label for doc_id, label in enumerate(labels)]
        )
        >= 0.97
    )


@pytest.mark.parametrize(
    "copy_ids", [range(400, 9400), [0] * 9000], ids=["own ids", "one id"]
)
def test_duplicate_training_examples_do_not_affect_scores(spark, examples, copy_ids):
    texts, labels = examples
    docs = create_corpus_df(spark, texts)
    labels_df = create_labels_df(spark, labels + labels[:1] * 9000)
    docs_with_duplicates = create_corpus_df(
        spark, texts + texts[:1] * 9000, doc_id=[*range(400), *copy_ids]
    )
    baseline_scores, scores_with_duplicates = (
        index_by_key(
            score_toxicity(
                docs, train_toxicity_model(train_df, labels_df, max_examples=400)
            ),
            "doc_id",
            "score",
        )
        for train_df in (docs, docs_with_duplicates)
    )
    assert (
        np.mean(
            [
                (scores_with_duplicates[doc_id] >= 0.7) == label
                for doc_id, label in enumerate(labels)
            ]
        )
        >= 0.99
    )
    assert scores_with_duplicates == pytest.approx(baseline_scores)


@pytest.mark.parametrize("toxic", [[], [1, 1], [0, None]])
def test_scores_are_zero_when_training_labels_lack_a_class(spark, toxic):
    docs = create_corpus_df(spark, ["zuxx", "ka lo"])
    assert index_by_key(
        score_toxicity(
            docs, train_toxicity_model(docs, create_labels_df(spark, toxic))
        ),
        "doc_id",
        "score",
    ) == {0: 0, 1: 0}


def test_held_out_labels_do_not_affect_scores(spark, examples, tmp_path):
    (texts, original_labels), scores = examples, []
    flipped_labels = [
        label ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, label in enumerate(original_labels)
    ]
    for name, labels in (("given", original_labels), ("flipped", flipped_labels)):
        create_corpus_df(spark, texts).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        create_labels_df(spark, labels).write.parquet(
            str(tmp_path / name / "labels.parquet")
        )
        scores.append(
            index_by_key(
                toxicity_scores(spark, str(tmp_path / name)), "doc_id", "score"
            )
        )
    assert scores[0] == pytest.approx(scores[1])


def test_held_out_precision_and_recall_on_sample_documents(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    predictions = index_by_key(
        toxicity_scores(spark, sf_dir).filter("held_out"), "doc_id", "predicted"
    )
    labels = read_sample_column(sf_dir, "toxic", "labels")
    outcomes = [
        (label, predictions[doc_id])
        for doc_id, label in labels.items()
        if doc_id in predictions
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 0.9 * (
        true_positives + false_negatives
    ) and true_positives >= 0.95 * (true_positives + false_positives)
