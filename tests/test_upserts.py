"""Tests for the catalog upsert: scans, shuffles, broadcasts and merge actions."""

import re

from pyspark.sql import DataFrameWriter

from chordloom.operators.upserts import catalog_table
from chordloom.plans.upserts import catalog_upsert
from chordloom.sources.output import JobOutput
from chordloom.sources.scratch import materialize
from tests.compare import (
    assert_same_rows,
    get_final_plan,
    index_by_key,
    to_tuples,
    settings,
)
from tests.tables import page, release, track, write_tables


def test_shuffles_only_incoming_media_and_stores_latest_records_in_full(
    spark, tmp_path, exchanges
):
    existing_releases = [
        release("a", 0, "Kept", track("a", song="kept")),
        release("a", 1, "Old", track("a", song="old")),
    ]
    incoming_page = page(
        1,
        "a",
        release("a", 1, "New", track("a", song="new"), track("b", song="bonus")),
        hours=1,
    )
    input_dir = write_tables(
        tmp_path / "in",
        releases=existing_releases * 2,
        release_pages=[incoming_page] * 2,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged_df = materialize(catalog_upsert(spark, input_dir, tmp_path / "out"))
    assert index_by_key(merged_df, "release_id", "track_count", "action") == {
        "a/0": (1, "kept"),
        "a/1": (2, "replaced"),
    }
    # Expect two shuffles: one for incoming releases without an ID and one for those with an ID.
    assert sum("artist_credit" in schema for schema in exchanges["Shuffle"]) == 2
    catalog_df = catalog_table(JobOutput(spark, tmp_path / "out")).read()
    recording_ids = {
        row.release_id: [entry.recording["id"] for entry in row.media[0].tracks]
        for row in catalog_df.collect()
    }
    assert recording_ids == {"a/0": ["kept"], "a/1": ["new", "bonus"]}


def test_initial_merge_scans_source_catalog_and_first_revision_once_each(
    spark, tmp_path, monkeypatch
):
    input_files = []
    original_parquet = DataFrameWriter.parquet

    def record_inputs_and_write(writer, *args, **options) -> None:
        input_files.extend(writer._df.inputFiles())
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_inputs_and_write)
    incoming_page = page(1, "a", release("a", 0, "New"), hours=1)
    input_dir = write_tables(
        tmp_path / "in",
        releases=[release("a", 0, "Old")],
        release_pages=[incoming_page],
    )
    merged_df = catalog_upsert(spark, input_dir, tmp_path / "out")
    assert index_by_key(materialize(merged_df), "title", "action") == {
        "New": "replaced"
    }
    assert sum(file.endswith("/releases.parquet") for file in input_files) == 1
    assert sum("/revision=0/" in file for file in input_files) == 1
    _, pre_shuffle_plan = get_final_plan(merged_df).split("Exchange hashpartitioning")
    assert re.search("WindowGroupLimit .*Partial", pre_shuffle_plan)


def test_incremental_merge_filters_to_changes_before_shuffling_full_rows(
    spark, tmp_path, exchanges
):
    incoming_page = page(1, "a", release("a", 0, "New"), hours=1)
    input_dir = write_tables(
        tmp_path / "in",
        releases=[release("a", 0, "Old")],
        release_pages=[incoming_page],
    )
    catalog_upsert(spark, input_dir, tmp_path / "out")
    exchanges["Broadcast"].clear()
    catalog_upsert(spark, input_dir, tmp_path / "out")
    assert exchanges["Broadcast"] == ["struct<content:binary>"]


def test_merge_is_idempotent_with_null_keys_duplicates_and_stale_pages(spark, tmp_path):
    existing_releases = [release("a", 0, "Twice")] * 2 + [
        release("a", 1, "Newer than its page", hours=5)
    ]
    existing_releases += [
        release("a", pos, f"Listed at {pos}", release_id="relisted")
        for pos in (2, 3, 4)
    ]
    existing_releases += [
        release("a", 5, "No id") | {"release_id": None},
        release(None, 0, "No owner"),
        release(None, 1, "Old"),
    ]
    incoming_pages = [
        page(
            1,
            "a",
            release("a", 1, "Stale"),
            release("a", 6, "Draft"),
            release("a", 6, "Draft"),
            None,
            hours=1,
        ),
        page(
            2,
            "a",
            release("a", 6, "Final"),
            release("a", 2, None, release_id="relisted"),
            hours=1,
        ),
        page(3, None, release(None, 1, "New, no owner"), hours=1),
        page(4, "a"),
    ]
    input_dir = write_tables(
        tmp_path / "in", releases=existing_releases, release_pages=incoming_pages * 2
    )
    expected = [
        ("a", "a/0", "Twice", "kept"),
        ("a", "a/1", "Newer than its page", "kept"),
        ("a", "relisted", None, "replaced"),
        ("a", "a/6", "Final", "inserted"),
        ("a", None, "No id", "inserted"),
        (None, "None/0", "No owner", "inserted"),
        (None, "None/1", "New, no owner", "inserted"),
    ]
    for _ in range(2):
        merged_df = catalog_upsert(spark, input_dir, tmp_path / "out")
        assert_same_rows(
            to_tuples(merged_df, "owner_id", "release_id", "title", "action"), expected
        )
    assert spark.read.parquet(
        str(tmp_path / "out/merged_catalog/changes/revision=2")
    ).isEmpty()
