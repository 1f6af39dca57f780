"""Tests that near-duplicate connected components match a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chordloom.llm import jobs, near_duplicates
from chordloom.llm.minhash import MinHashLSH, shingle_sets
from chordloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.compare import index_by_key, to_tuples
from tests.llm.brute_force import near_duplicate_components, shingles
from tests.llm.corpora import (
    generate_edge_case_texts,
    create_corpus_df,
    generate_words,
    read_sample_column,
)


def assert_components_match(result, texts: dict, shingle_size: int) -> int:
    """Assert that every row matches the brute-force reference, and return the number of components."""
    components = near_duplicate_components(texts, shingle_size)
    assert index_by_key(result, "doc_id", "n_shingles", "component_id", "kept") == {
        doc_id: (
            len(shingles(text, shingle_size)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    }
    return len(set(components.values()))


def make_numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_edited_copies(rng: Random, count: int, edit_counts: range) -> list[str]:
    original, copies = generate_words(rng, 100), []
    for _ in range(count):
        edit_positions = rng.sample(range(100), rng.choice(edit_counts))
        copies.append(
            " ".join(
                f"x{rng.random()}" if i in edit_positions else word
                for i, word in enumerate(original)
            )
        )
    return copies


def test_transitive_chains_near_threshold_clusters_and_edge_case_texts(spark):
    rng = Random(0)
    texts = generate_edge_case_texts(100) + [
        "one",
        "ONE\n",
        "one two",
        "É",
        "é",
        make_numbered_words(0, 5, "e"),
        make_numbered_words(0, 6, "e"),
    ]
    texts += [
        make_numbered_words(start, start + 50) for start in range(0, 150, 5)
    ] + make_edited_copies(rng, 200, range(3, 7))
    rng.shuffle(texts)
    assert_components_match(
        near_duplicate_groups(create_corpus_df(spark, texts), shingle_words=2),
        dict(enumerate(texts)),
        2,
    )


def test_finds_edges_when_all_buckets_share_an_unrelated_representative(
    spark, monkeypatch
):
    original_sketch = near_duplicates._sketch

    def sketch_into_single_bucket(*args):
        return original_sketch(*args).selectExpr(
            "doc_id", "n_shingles", "digest", "array(0L) AS buckets"
        )

    monkeypatch.setattr(near_duplicates, "_sketch", sketch_into_single_bucket)
    rng = Random(1)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(4, 11))) for _ in range(250)
    ] + ["unrelated"]
    assert (
        50
        < assert_components_match(
            near_duplicate_groups(create_corpus_df(spark, texts), 1),
            dict(enumerate(texts)),
            1,
        )
        < 230
    )


def test_large_clusters_and_shared_passages_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    original_confirmed_links = near_duplicates.confirmed_links
    pair_counts = []

    def spy_confirmed_links(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed_links(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "confirmed_links", spy_confirmed_links)
    shared_passage_texts = [
        f"{make_numbered_words(0, 80)} {make_numbered_words(0, 20, f'own{n}_')}"
        for n in range(1000)
    ]
    texts = (
        make_edited_copies(Random(2), 1000, range(2))
        + [make_numbered_words(0, 30, "same")] * 1000
        + shared_passage_texts
    )
    deduped_df = drop_near_duplicates(create_corpus_df(spark, texts))
    assert sorted(index_by_key(deduped_df, "doc_id", "text")) == [
        0,
        1000,
        *range(2000, 3000),
    ]
    assert sum(pair_counts) < 15_000


def test_handles_duplicate_and_null_ids(spark):
    texts = [
        make_numbered_words(0, 40),
        make_numbered_words(0, 40),
        make_numbered_words(0, 40),
        make_numbered_words(0, 41),
        "other words",
        "other words",
    ]
    groups_df = near_duplicate_groups(
        create_corpus_df(spark, texts, doc_id=[None, 3, 3, 5, 5, 9])
    )
    expected = [
        (None, None, True),
        (3, 3, True),
        (3, 3, True),
        (5, 3, False),
        (5, 3, False),
        (9, 3, False),
    ]
    assert (
        sorted(
            to_tuples(groups_df, "doc_id", "component_id", "kept"),
            key=lambda row: row[0] or 0,
        )
        == expected
    )


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_minhash_estimates_jaccard_similarity_regardless_of_empty_bins(size):
    texts = [
        make_numbered_words(start, start + size, f"p{pair}_")
        for pair in range(60)
        for start in (0, size // 3)
    ]
    signatures = MinHashLSH(48, 7).signatures(
        shingle_sets(pa.array(texts, pa.large_string()), 1)
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert (
        signatures.all()
        and estimates.mean() == pytest.approx(0.5, abs=0.02)
        and np.std(estimates) < 0.05
    )


def test_sample_documents_match_reference(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    assert (
        assert_components_match(
            jobs.near_duplicates(spark, sf_dir), read_sample_column(sf_dir, "text"), 2
        )
        < 1000
    )
