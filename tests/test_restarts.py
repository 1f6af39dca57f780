"""Check that jobs produce the same output regardless of batching, mid-write failures or lost cached blocks."""

from functools import partial

import pytest

from chordloom.graph.core import Adjacency
from chordloom.operators.upserts import edge_table
from chordloom.plans import streams, structure, upserts
from chordloom.plans.ties_sql import COLLABORATION_EDGES
from chordloom.sources.output import JobOutput
from tests.brute_force import core_numbers, get_cached_network
from tests.compare import (
    assert_matches_sql,
    index_by_key,
    to_tuples,
    run_sql,
    get_reference_sql,
)
from tests.odd_tables import generate_edge_case_tables
from tests.tables import artist, append_file, release, write_tables

STREAMED_TABLES = {
    streams.stream_best_hits: ["search_responses"],
    streams.stream_catalog_ingest: ["release_pages"],
    streams.stream_fetch_health: ["search_responses", "release_pages"],
    streams.stream_search_followup: ["search_responses", "release_pages"],
    streams.stream_collaboration_edges: ["releases"],
    streams.stream_trending_guests: ["releases"],
    streams.stream_chart_refresh: ["saved_networks"],
    streams.stream_focus_answers: ["focus_requests"],
}


def run_with_injected_failure(
    job, spark, input_dir, output_dir, after_writing: str
) -> None:
    """Fail the job after it writes the first table whose name ends in ``after_writing``, before it commits."""
    original_write = JobOutput.table

    def write_then_fail(output, name, df):
        written_df = original_write(output, name, df)
        if name.endswith(after_writing):
            raise RuntimeError("stopped for the test")
        return written_df

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(JobOutput, "table", write_then_fail)
        job(spark, input_dir, output_dir)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_resumes_after_failure_and_ingests_late_files(spark, tmp_path, job):
    tables = generate_edge_case_tables(seed=1)
    streamed_tables = STREAMED_TABLES[job]
    source_path = tmp_path / "in"
    input_dir = write_tables(source_path, **tables | dict.fromkeys(streamed_tables))
    for table in streamed_tables:
        append_file(source_path, table, tables[table][0::3])
        append_file(source_path, table, tables[table][1::3])
    run_with_injected_failure(
        partial(job, batch_bytes=1),
        spark,
        input_dir,
        tmp_path / "out",
        after_writing="=1",
    )
    for table in streamed_tables:
        append_file(source_path, table, tables[table][2::3] + tables[table][:10])
    assert (
        assert_matches_sql(
            job(spark, input_dir, tmp_path / "out"), get_reference_sql(job), input_dir
        )
        > 0
    )
    for quarantine_dir in (tmp_path / "out").glob("set_aside/*"):
        rejected_rows = to_tuples(spark.read.parquet(str(quarantine_dir)).drop("batch"))
        assert len(set(rejected_rows)) == len(rejected_rows) > 0


@pytest.mark.parametrize(
    "job, feed",
    [
        (upserts.catalog_upsert, "release_pages"),
        (upserts.artist_upsert, "search_responses"),
    ],
)
def test_upsert_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path, job, feed
):
    tables = generate_edge_case_tables()
    responses = sorted(tables[feed], key=lambda row: row["fetched_at"])
    newer_dir = write_tables(tmp_path / "newer", **tables | {feed: responses[40:]})
    older_dir = write_tables(tmp_path / "older", **tables | {feed: responses[:50]})
    run_with_injected_failure(
        job, spark, newer_dir, tmp_path / "out", after_writing="=0"
    )
    job(spark, newer_dir, tmp_path / "out")
    assert_matches_sql(
        job(spark, older_dir, tmp_path / "out"), get_reference_sql(job), odd_dir
    )
    job(spark, odd_dir, tmp_path / "out")
    (changes_dir,) = (tmp_path / "out").glob("merged_*/changes/revision=3")
    assert spark.read.parquet(str(changes_dir)).isEmpty()


@pytest.mark.parametrize("job", [upserts.catalog_upsert, upserts.artist_upsert])
def test_rerun_picks_up_inserted_and_updated_base_rows(spark, tmp_path, job):
    def write_tables_with_artists(subdir: str, **names_by_id: str) -> str:
        tables = generate_edge_case_tables()
        tables["artists"] += [
            artist(artist_id, name) for artist_id, name in names_by_id.items()
        ]
        tables["releases"] += [
            release(artist_id, 0, name) for artist_id, name in names_by_id.items()
        ]
        return write_tables(tmp_path / subdir, **tables)

    job(spark, write_tables_with_artists("earlier", old="Mistyped"), tmp_path / "out")
    updated_dir = write_tables_with_artists("later", old="Corrected", new="Added")
    assert_matches_sql(
        job(spark, updated_dir, tmp_path / "out"), get_reference_sql(job), updated_dir
    )
    (changes_dir,) = (tmp_path / "out").glob("merged_*/changes/revision=2")
    assert spark.read.parquet(str(changes_dir)).count() == 2


def test_micro_batches_respect_byte_limit_and_state_is_off_heap(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", focus_requests=None)
    for _ in range(4):
        append_file(
            tmp_path / "in",
            "focus_requests",
            generate_edge_case_tables()["focus_requests"],
        )
    two_files_bytes = (
        2 * (tmp_path / "in/focus_requests.parquet/part-0.parquet").stat().st_size
    )
    streams.stream_focus_answers(
        spark, input_dir, tmp_path / "out", batch_bytes=two_files_bytes
    )
    checkpoint_dir = tmp_path / "out/checkpoints/live_focus_answers"
    assert len(list(checkpoint_dir.glob("commits/[0-9]"))) == 2
    assert any(checkpoint_dir.glob("state/**/*.changelog")) and not any(
        checkpoint_dir.glob("state/**/*.delta")
    )


def test_edge_refresh_applies_changes_to_existing_edges(spark, odd_dir, tmp_path):
    run_with_injected_failure(
        upserts.edge_refresh, spark, odd_dir, tmp_path, after_writing="=1"
    )
    changes = to_tuples(upserts.edge_refresh(spark, odd_dir, tmp_path))
    assert {row[-1] for row in changes} == {"added", "removed", "raised", "lowered"}
    weights = {
        (a, b): weight
        for a, b, _, _, weight in to_tuples(run_sql(COLLABORATION_EDGES, odd_dir))
    }
    weights |= {(a, b): new_weight for a, b, _, new_weight, _ in changes}
    edges_df = edge_table(JobOutput(spark, tmp_path)).read()
    assert sorted(to_tuples(edges_df)) == sorted(
        (*pair, weight) for pair, weight in weights.items() if weight
    )


def test_iterative_job_survives_cache_eviction_between_iterations(
    spark, shapes_dir, monkeypatch
):
    original_send, was_cached = Adjacency.send, []

    def evict_blocks_and_send(adjacency, values):
        jvm = spark._jvm.org.apache.spark
        block_manager = jvm.SparkEnv.get().blockManager()
        for rdd_id in spark._jsc.getPersistentRDDs():
            was_cached.append(
                block_manager.getStatus(jvm.storage.RDDBlockId(rdd_id, 0)).isDefined()
            )
            block_manager.removeRdd(rdd_id)
        return original_send(adjacency, values)

    monkeypatch.setattr(Adjacency, "send", evict_blocks_and_send)
    cores = index_by_key(
        structure.core_numbers(spark, shapes_dir), "artist_id", "core_number"
    )
    assert any(was_cached) and cores == core_numbers(
        get_cached_network(shapes_dir).partners
    )
