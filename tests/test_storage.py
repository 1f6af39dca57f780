"""Tests for keyed tables and materialized scratch tables."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import col

from chordloom.operators.keyed_table import KeyedTable
from chordloom.sources.output import JobOutput
from chordloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
    scratch_scope,
)
from tests.compare import get_final_plan, index_by_key, to_tuples, count_scanned_rows
from tests.tables import at

SCHEMA = "key bigint, value bigint"


def create_df(spark, values: dict):
    return spark.createDataFrame(list(values.items()), SCHEMA).coalesce(1)


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_upserts_deletes_and_snapshots(spark, tmp_path):
    output = JobOutput(spark, tmp_path)
    table = KeyedTable(
        output,
        "t",
        SCHEMA,
        ["key"],
        deleted=col("value") == 0,
        revisions_per_snapshot=2,
    )
    assert table.read().isEmpty()
    for changes in ({1: 10, 2: 20}, {2: 0, 3: 30}, {1: 11}):
        table.upsert(create_df(spark, changes))
    assert index_by_key(table.read(), "key", "value") == {1: 11, 3: 30}
    assert index_by_key(table.read(as_of=0), "key", "value") == {1: 10, 2: 20}
    assert index_by_key(
        table.look_up(spark.range(1, 3).toDF("key")), "key", "value"
    ) == {1: 11}
    input_dirs = {
        str(file.parent.relative_to(tmp_path)) for file in get_input_files(table.read())
    }
    assert input_dirs == {"t/snapshots/revision=1", "t/changes/revision=2"}


def test_snapshot_compacts_only_recent_revisions_and_retains_tombstones(
    spark, tmp_path
):
    output = JobOutput(spark, tmp_path)
    table = KeyedTable(
        output,
        "t",
        SCHEMA,
        ["key"],
        deleted=col("value") == 0,
        revisions_per_snapshot=2,
    )
    for changes in ({1: 10}, {2: 20}, {3: 30}, {4: 40}, {1: 0}, {5: 50}):
        table.upsert(create_df(spark, changes))
    assert index_by_key(table.read(), "key", "value") == {2: 20, 3: 30, 4: 40, 5: 50}
    assert index_by_key(
        spark.read.parquet(str(tmp_path / "t/snapshots/revision=5")), "key", "value"
    ) == {1: 0, 5: 50}
    assert {file.parent.name for file in get_input_files(table.read())} == {
        "revision=3",
        "revision=5",
    }


def test_lookup_on_clustered_table_skips_most_rows(spark, tmp_path):
    table = KeyedTable(
        JobOutput(spark, tmp_path), "t", SCHEMA, ["key"], cluster_by=["key"]
    )
    table.upsert(
        spark.range(0, 400_000, 1, 1).selectExpr("id AS key", "2 * id AS value")
    )
    result_df = table.look_up(spark.range(7, 9).toDF("key"))
    assert dict(result_df.collect()) == {7: 14, 8: 16}
    assert 0 < count_scanned_rows(result_df) <= 50_000
    assert table.look_up(spark.range(0).toDF("key")).isEmpty()


def test_lookup_by_time_pushes_down_range_filter(spark, tmp_path):
    table = KeyedTable(
        JobOutput(spark, tmp_path),
        "t",
        SCHEMA,
        ["key"],
        time_column="key",
        revisions_per_snapshot=1,
    )
    table.upsert(create_df(spark, {hour: hour * 10 for hour in range(9)}))
    result_df = table.look_up(spark.range(3, 6, 2).toDF("key"))
    assert index_by_key(result_df, "key", "value") == {3: 30, 5: 50}
    assert "GreaterThanOrEqual(key,3), LessThanOrEqual(key,5)" in get_final_plan(
        result_df
    )


def test_lookup_with_time_tolerance_returns_each_matching_row_once(spark, tmp_path):
    schema = "key bigint, time timestamp_ntz"
    table = KeyedTable(
        JobOutput(spark, tmp_path), "t", schema, ["key", "time"], time_column="time"
    )
    table.upsert(
        spark.createDataFrame(
            [(key, at(hour)) for key in (1, 2) for hour in range(12)], schema
        )
    )
    keys_df = spark.createDataFrame(
        [(1, at(2)), (1, at(2)), (1, at(3)), (1, at(9)), (2, None), (None, at(6))],
        schema,
    )
    result_df = table.look_up(keys_df, reach=timedelta(hours=1))
    assert sorted(to_tuples(result_df)) == [
        (1, at(hour)) for hour in (1, 2, 3, 4, 8, 9, 10)
    ]


def test_uncommitted_revision_is_ignored_then_overwritten(spark, tmp_path):
    table = KeyedTable(JobOutput(spark, tmp_path), "t", SCHEMA, ["key"])
    table.upsert(create_df(spark, {1: 10}))
    table.upsert(create_df(spark, {1: 99, 2: 99}))
    (tmp_path / "t/changes/revision=1/_SUCCESS").unlink()
    assert index_by_key(table.read(), "key", "value") == {1: 10}
    table.upsert(create_df(spark, {3: 30}))
    assert index_by_key(table.read(), "key", "value") == {1: 10, 3: 30}


def test_scratch_tables_are_stored_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_df, count = materialize_with_count(spark.range(10), col("id") > 6)
        files = get_input_files(inner_df)
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert count == 3 and all(
            file.exists() and file.is_relative_to(urlparse(checkpoint_dir).path)
            for file in files
        )
    assert not any(file.exists() for file in files) and outer_df.count() == 3


def test_drop_materialized_deletes_only_scratch_tables(spark, tmp_path):
    output_df = JobOutput(spark, tmp_path).table("kept", spark.range(3))
    scratch_df = materialize(spark.range(3))
    output_files = get_input_files(output_df)
    scratch_files = get_input_files(scratch_df)
    drop_materialized(output_df, scratch_df)
    assert all(file.exists() for file in output_files) and not any(
        file.exists() for file in scratch_files
    )
