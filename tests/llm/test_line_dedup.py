"""Tests that lines duplicated across documents are kept only in the first document containing them."""

import hashlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, xxhash64

from chordloom.llm.bloom import may_be_duplicate, build_duplicate_filter
from chordloom.llm.jobs import line_dedup
from chordloom.llm.line_dedup import MAX_FILTER_BYTES, dedup_lines, drop_duplicate_lines
from tests.compare import index_by_key, to_tuples
from tests.llm.brute_force import deduplicate_lines
from tests.llm.corpora import (
    generate_edge_case_texts,
    create_corpus_df,
    generate_prose,
    read_sample_column,
)


def test_dedup_keys_are_trimmed_ignore_ascii_case_and_require_ten_code_points(spark):
    first = "Shared footer\nnine ééé!\nten éééé!!\nÉlan is here\nShared footer"
    second = " \tSHARED FOOTER\r\nnine ééé!\nten éééé!!\nélan is here\n"
    second += "own, and twice\nown, and twice\nshared footer\n"
    second_deduped = "nine ééé!\nélan is here\nown, and twice\nown, and twice\n"
    result = drop_duplicate_lines(
        create_corpus_df(spark, [first, second, "shared footer", None, ""])
    )
    expected = [
        (first, len(first)),
        (second_deduped, len(second_deduped)),
        ("", 0),
        (None, 0),
        ("", 0),
    ]
    assert index_by_key(result, "doc_id", "text", "n_chars") == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize("filter_bytes", [8, MAX_FILTER_BYTES])
def test_results_are_independent_of_bloom_filter_size(spark, filter_bytes):
    rng = Random(1)
    lines = generate_prose(rng, 400, "\n").split("\n")
    texts = generate_edge_case_texts() + [
        "\n".join([lines[0], *rng.choices(lines, k=3)]) for _ in range(200)
    ]
    texts += [texts[6] + "\nonly this one stays"]
    result = dedup_lines(create_corpus_df(spark, texts), max_filter_bytes=filter_bytes)
    result = result.selectExpr(
        "document.doc_id",
        "coalesce(document.text, '') AS text",
        "n_lines - n_dropped AS left",
    )
    expected = {
        doc_id: ("\n".join(kept_lines), len(kept_lines))
        for doc_id, kept_lines in deduplicate_lines(dict(enumerate(texts))).items()
    }
    assert index_by_key(result, "doc_id", "text", "left") == expected


def test_duplicate_ids_count_as_one_document_and_null_ids_pass_through(spark):
    line = "a line that is long enough"
    docs = create_corpus_df(
        spark, [line, line, line, f"{line}\nx", f"y\n{line}"], doc_id=[None, 4, 4, 5, 5]
    )
    assert sorted(to_tuples(drop_duplicate_lines(docs), "text")) == [(line,)] * 3 + [
        ("x",),
        ("y",),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(0, 42_000, 1, 6).select(
        xxhash64(col("id") % 40_000).alias("hash")
    )
    bloom_filter = build_duplicate_filter(
        hashes_df.select(array("hash").alias("hashes")), 42_000
    )
    hashes, candidates = (
        np.array(to_tuples(df)).ravel()
        for df in (hashes_df, bloom_filter.suspects(hashes_df))
    )
    for is_candidate in (
        may_be_duplicate(bloom_filter.fold(1 << 20), hashes),
        np.isin(hashes, candidates),
    ):
        assert is_candidate[:2000].all() and is_candidate[2000:40_000].mean() < 0.02
    assert bloom_filter.fold(5000).nbytes <= 5000 and bloom_filter.fold(1000) is None


def test_sample_documents_match_reference(spark, sample_dir):
    texts = read_sample_column(sample_dir, "text")
    expected = {}
    for doc_id, kept_lines in deduplicate_lines(texts).items():
        num_lines = texts[doc_id].count("\n") + 1
        expected[doc_id] = (
            num_lines,
            num_lines - len(kept_lines),
            hashlib.sha256("\n".join(kept_lines).encode()).hexdigest(),
        )
    assert (
        index_by_key(
            line_dedup(spark, sample_dir),
            "doc_id",
            "n_lines",
            "n_dropped",
            "kept_sha256",
        )
        == expected
    )
