"""Tests for exact quality counts, mergeable quantile sketches, and thresholds per language and source."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from chordloom.llm import quantile_sketch
from chordloom.llm.jobs import quality_rules
from chordloom.llm.quality import drop_low_quality, judge_quality
from tests.compare import index_by_key, to_tuples
from tests.llm.brute_force import quality_counts
from tests.llm.corpora import (
    generate_edge_case_texts,
    create_corpus_df,
    generate_prose,
    read_sample_column,
)


def assert_exact_counts(result, texts) -> None:
    for row in result.to_pylist():
        expected = quality_counts(texts[row["doc_id"]])
        assert {name: row[name] for name in expected} == expected
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    assert len(result) == len(texts)


def test_counts_are_exact_for_edge_case_and_repetitive_texts(spark):
    rng, ngram = Random(0), "a b c d e f g h"
    texts = generate_edge_case_texts() + [
        ngram,
        ngram,
        f"{ngram} {ngram}",
        f"{ngram} {ngram[:-1]}",
        "x " * 8,
        "x " * 9,
        "x\n \nx\n \nx ",
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(70)))
        for _ in range(300)
    ]
    assert_exact_counts(judge_quality(create_corpus_df(spark, texts)).toArrow(), texts)


def test_merged_sketches_estimate_global_quantiles(spark):
    values = np.random.default_rng(0).lognormal(size=4000) * (np.arange(4000) % 5 > 0)
    df = spark.createDataFrame(
        [(i % 7, x) for i, x in enumerate([None, *values.tolist()])],
        "part int, x double",
    )
    merged_df = quantile_sketch.merge(quantile_sketch.sketch(df, ["part"], "x"), [])
    assert sorted(to_tuples(merged_df)) == sorted(
        to_tuples(quantile_sketch.sketch(df, [], "x"))
    )
    count, *estimates = quantile_sketch.estimate_quantiles(
        merged_df, [], a=0.1, b=0.5, c=0.99
    ).first()
    assert count == 4000
    assert estimates == pytest.approx(
        np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf"), rel=0.0101
    )


def test_thresholds_are_per_language_and_source_with_language_fallback(spark):
    rng = Random(0)

    def generate_symbol_heavy_text() -> str:
        return generate_prose(rng, 9).replace(" ", " $", 60)

    rows = [
        (generate_prose(rng, 9), "en", source)
        for source in ["web", "web", "web", None] * 250
    ]
    rows += [
        (generate_symbol_heavy_text(), lang, "code") for lang in ["en", "xx"] * 110
    ]
    test_groups = [
        ("en", "code"),
        ("xx", "tiny"),
        ("en", "web"),
        ("en", None),
        ("en", "tiny"),
        (None, "code"),
    ]
    texts, langs, sources = zip(
        *[(generate_symbol_heavy_text(), *group_key) for group_key in test_groups],
        *rows,
    )
    docs = create_corpus_df(spark, list(texts), lang=langs, source=sources)
    rejected = index_by_key(
        judge_quality(docs).filter("NOT kept"), "doc_id", "failed_rules"
    )
    assert rejected == dict.fromkeys([2, 3, 4, 5], ["symbols"])
    assert drop_low_quality(docs).count() == len(texts) - 4


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    clean_text = generate_prose(Random(0), 9)
    docs = create_corpus_df(
        spark,
        [clean_text, "too short", clean_text, clean_text, None, "too short"],
        doc_id=[1, 1, 1, None, None, None],
    )
    assert Counter(to_tuples(drop_low_quality(docs), "doc_id", "text")) == {
        (1, clean_text): 2,
        (None, clean_text): 1,
    }


def test_sample_document_classification_matches_labels(spark, sample_dir):
    result = quality_rules(spark, sample_dir).toArrow()
    labels = read_sample_column(sample_dir, "quality", "labels")
    assert_exact_counts(result, read_sample_column(sample_dir, "text"))
    flags = index_by_key(result, "doc_id", "base_failed", "kept")
    assert (
        np.mean(
            [
                flags[doc_id][1] == label
                for doc_id, label in labels.items()
                if not flags[doc_id][0]
            ]
        )
        >= 0.99
    )
