"""Tests that fingerprints depend only on the multiset of paragraphs."""

import re
from collections import Counter
from random import Random

import numpy as np
from pyspark.sql.functions import avg, col, lit

from chordloom.llm import jobs
from chordloom.llm.fingerprints import (
    LANES,
    delete_paragraphs,
    fingerprint_documents,
    fingerprint_groups,
    compute_fingerprint,
    insert_paragraphs,
    fingerprint_similarity,
    to_hex,
)
from tests.compare import get_final_plan, index_by_key
from tests.llm.corpora import generate_edge_case_texts, create_corpus_df, generate_prose


def test_fingerprints_are_equal_iff_paragraph_multisets_are_equal(spark):
    rng = Random(0)
    texts = generate_edge_case_texts() + [
        "\n".join(rng.choices(["a", "b", "A", "ab", ""], k=4)) for _ in range(300)
    ]
    fingerprints = index_by_key(
        fingerprint_documents(create_corpus_df(spark, texts)), "doc_id", "fingerprint"
    )
    multisets = [
        frozenset(Counter(filter(None, (text or "").split("\n"))).items())
        for text in texts
    ]
    distinct_pairs = {
        (multiset, tuple(fingerprints[doc_id]))
        for doc_id, multiset in enumerate(multisets)
    }
    assert (
        len(distinct_pairs)
        == len(set(multisets))
        == len({tuple(lanes) for lanes in fingerprints.values()})
    )
    assert fingerprints[0] == fingerprints[1] == [0] * LANES


def test_insert_and_delete_paragraphs_handle_overflow(spark):
    boundary_fingerprint = lit([2**31 - 1, -(2**31)] * (LANES // 2)).cast(
        "array<bigint>"
    )
    updated = insert_paragraphs(
        delete_paragraphs(compute_fingerprint(lit("a\nb\nb\nc")), lit("b\nc")), lit("d")
    )
    overflowed = insert_paragraphs(boundary_fingerprint, lit("a"))
    checks = [
        updated == compute_fingerprint(lit("d\nb\na")),
        delete_paragraphs(overflowed, lit("a")) == boundary_fingerprint,
    ]
    *check_results, lanes, hex_string = (
        spark.range(1).select(*checks, overflowed, to_hex(overflowed)).first()
    )
    assert all(check_results) and np.array(lanes, ">i4").tobytes().hex() == hex_string


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    rng, rows = Random(0), [(10, None, "")]
    for num_shared in [0, 5, 8, 10] * 30:
        paragraphs = generate_prose(rng, 20, "\n").split("\n")
        rows.append(
            (
                num_shared,
                "\n".join(paragraphs[:10]),
                "\n".join(paragraphs[10 - num_shared : 20 - num_shared]),
            )
        )
    pairs_df = spark.createDataFrame(rows, "common int, a string, b string")
    similarity = fingerprint_similarity(
        compute_fingerprint(col("a")), compute_fingerprint(col("b"))
    )
    means = index_by_key(
        pairs_df.groupBy("common").agg(avg(similarity).alias("mean")), "common", "mean"
    )
    assert means[10] == 1 and all(
        abs(mean - num_shared / 10) < 0.08 for num_shared, mean in means.items()
    )


def test_group_fingerprint_aggregates_all_paragraphs(spark):
    docs = create_corpus_df(
        spark,
        ["a\nb", "c", None, "c\nb\na", "a\nb"],
        source=["split"] * 3 + [None, "short"],
    )
    groups = index_by_key(fingerprint_groups(docs, ["source"]), "source", "fingerprint")
    assert groups["split"] == groups[None] != groups["short"]


def test_job_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    plan = get_final_plan(jobs.fingerprints(spark, str(data_dir / "sf0.001")))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
