"""Tests for the data the recommender shuffles during candidate generation."""

from chordloom.models import introductions
from chordloom.operators import joins
from chordloom.plans import predictions
from tests.compare import to_tuples


def test_candidates_are_shuffled_without_string_artist_ids(spark, odd_dir, exchanges):
    predictions.predict_collaborators(spark, odd_dir)
    candidate_schemas = [
        schema for schema in exchanges["Shuffle"] if "suggested_degree" in schema
    ]
    assert candidate_schemas and not any(
        "string" in schema for schema in candidate_schemas
    )


def test_candidate_lists_span_pages_and_stop_at_the_limit(spark, monkeypatch):
    monkeypatch.setattr(introductions, "_PLACES_PER_PAGE", 2)
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    leaves = range(1, 10)
    edges_df = spark.createDataFrame(
        [(0, leaf, 1) for leaf in leaves], "a_id bigint, b_id bigint, weight bigint"
    )
    candidates = to_tuples(
        introductions.generate_candidates(edges_df, 3),
        "artist_id",
        "suggested_id",
        "circle_size",
    )
    top_ids_by_size = {9: range(1, 6), 10: range(1, 5)}
    expected = [
        (leaf, other, size)
        for leaf in leaves
        for size, top_ids in top_ids_by_size.items()
        for other in top_ids
        if other != leaf
    ]
    assert sorted(candidates) == sorted(expected)
