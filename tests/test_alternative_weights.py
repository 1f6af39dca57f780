"""Tests for edge weights by evidence type: shuffle behavior and counts for small and skewed artist pairs."""

import pytest

from chordloom.operators import ties
from chordloom.plans.ties import weights_by_evidence
from chordloom.sources.scratch import materialize
from tests.compare import assert_matches_sql, to_tuples, settings, get_reference_sql
from tests.tables import artist, release, track, write_tables

ARTISTS = [artist(artist_id) for artist_id in "abc"]


def test_evidence_is_shuffled_once(spark, odd_dir, exchanges):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        materialize(weights_by_evidence(spark, odd_dir))
    assert sum("title:string" in schema for schema in exchanges["Shuffle"]) == 1
    assert (
        not any("media" in schema for schema in exchanges["Shuffle"])
        and not exchanges["Broadcast"]
    )


@pytest.mark.parametrize("small_tie", [0, 3, 100])
def test_null_and_duplicate_handling_is_independent_of_skew_threshold(
    spark, tmp_path, monkeypatch, small_tie
):
    monkeypatch.setattr(ties, "SMALL_TIE", small_tie)
    track_without_recording_id = track("a") | {"recording": {"length": "1"}}
    releases = [
        release(
            "a",
            0,
            "Duo",
            track("a", "b", "b", song="one"),
            track("b", None, song="two"),
        )
    ] * 2
    releases += [
        release(
            "a",
            1,
            "Duo",
            track("b", "unlisted", song="one"),
            track("b", song=None),
            release_id="a/0",
        ),
        release("a", 2, None, track("b", song="three"), None) | {"release_id": None},
        release("a", 3, "No tracks"),
        release("b", 0, "Duo", track("a", song="one"), release_id="a/0"),
        release("c", 0, None, track_without_recording_id),
        release("c", 1, "One place", track("b")),
        release("c", 1, "One place", track("b"), track("c", song="bonus")),
        release(None, 0, "No owner", track("a")),
    ]
    weights_df = weights_by_evidence(
        spark, write_tables(tmp_path, artists=ARTISTS, releases=releases)
    )
    assert [dtype for _, dtype in weights_df.dtypes] == ["string"] * 2 + ["bigint"] * 4
    assert sorted(to_tuples(weights_df)) == [
        ("a", "b", 2, 2, 4, 6),
        ("a", "c", 0, 1, 0, 1),
        ("b", "c", 1, 1, 1, 2),
    ]


def test_skewed_pair_is_not_aggregated_in_a_single_task(spark, tmp_path, monkeypatch):
    single_task_pairs = []
    original_distinct_credits = ties.distinct_credits

    def spy_distinct_credits(*args, **kwargs):
        credits_df = original_distinct_credits(*args, **kwargs)
        if kwargs.get("gather"):
            single_task_pairs.extend(to_tuples(credits_df, *ties.PAIR))
        return credits_df

    monkeypatch.setattr(ties, "distinct_credits", spy_distinct_credits)
    monkeypatch.setattr(ties, "SMALL_TIE", 5)
    releases = [
        release("a", pos, f"Duet {pos}", track("b" if pos else "c")) for pos in range(7)
    ]
    weights_df = weights_by_evidence(
        spark, write_tables(tmp_path, artists=ARTISTS, releases=releases)
    )
    assert single_task_pairs == [("a", "c")]
    assert sorted(to_tuples(weights_df)) == [
        ("a", "b", 6, 6, 1, 6),
        ("a", "c", 1, 1, 1, 1),
    ]


def test_skew_handling_matches_sql_on_edge_case_and_empty_inputs(
    spark, odd_dir, empty_dir, monkeypatch
):
    monkeypatch.setattr(ties, "SMALL_TIE", 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            assert_matches_sql(
                weights_by_evidence(spark, odd_dir),
                get_reference_sql(weights_by_evidence),
                odd_dir,
            )
            > 0
        )
        assert weights_by_evidence(spark, empty_dir).isEmpty()
