"""Tests for the set similarity join against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest

from chordloom.operators import joins, similarity
from chordloom.operators.similarity import find_similar_sets
from tests.compare import assert_same_rows, to_tuples


@pytest.mark.parametrize("threshold, min_size", [(0.5, 3), (0.8, 1)])
def test_finds_all_similar_pairs_with_duplicate_sets_and_skewed_item(
    spark, monkeypatch, threshold, min_size
):
    monkeypatch.setattr(joins, "TILE_ROWS", 8)
    rng = Random(5)
    sets = [
        {0, *rng.sample(range(1, 13), rng.randint(0, 9)), rng.choice([0, 100 + n])}
        for n in range(90)
    ]
    sets += [sets[0]] * 30
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= min_size and len(x & y) / len(x | y) >= threshold
    ]
    result_df = find_similar_sets(
        spark.createDataFrame(members, "set_id bigint, item bigint"),
        threshold,
        min_size,
    )
    assert_same_rows(to_tuples(result_df), expected)


def test_candidate_generation_does_not_shuffle_string_ids_or_items(spark, exchanges):
    members = [
        (set_id, item)
        for set_id in ("abcde", "abcd", "dcba", "vwxyz")
        for item in set_id
    ]
    result_df = find_similar_sets(
        spark.createDataFrame(members, "set_id string, item string"), 0.8
    )
    assert_same_rows(
        to_tuples(result_df),
        [
            ("abcd", "abcde", 4, 0.8),
            ("abcde", "dcba", 4, 0.8),
            ("abcd", "dcba", 4, 1.0),
        ],
    )
    frequency_schemas = [
        schema for schema in exchanges["Shuffle"] if "frequency" in schema
    ]
    assert frequency_schemas and not any(
        "string" in schema for schema in frequency_schemas
    )


def test_hash_collisions_do_not_add_or_drop_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_item_hash", lambda item: item % 4)
    rng = Random(7)
    sets = [set(rng.sample(range(12), rng.randint(1, 10))) for _ in range(60)]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    ]
    result_df = find_similar_sets(
        spark.createDataFrame(members, "set_id bigint, item bigint"), 0.6
    )
    assert_same_rows(to_tuples(result_df), [pair for pair in pairs if pair[3] >= 0.6])
