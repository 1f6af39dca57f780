"""Check that every job with an exact result matches its reference SQL query."""

import pytest

from chordloom.cli import get_all_jobs
from tests.compare import (
    assert_matches_sql,
    run_jobs_concurrently,
    get_selected_tests,
    settings,
    get_reference_sql,
)

EXACT_JOBS = {
    name: job for name, job in get_all_jobs().items() if get_reference_sql(job)
}
FULL_BUILD_JOBS = [
    "collaboration_edges",
    "network_documents",
    "network_table",
    "chord_table",
    "network_chords",
]


@pytest.fixture(scope="module")
def odd_results(request, session, odd_dir) -> dict:
    job_runs = [
        (test.callspec.params["name"], odd_dir) for test in get_selected_tests(request)
    ]
    # The edge-case tables contain a timestamp in this time zone's DST gap, which must not affect the results.
    with settings(session, {"spark.sql.session.timeZone": "Europe/Madrid"}):
        return run_jobs_concurrently(session, job_runs)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_edge_case_tables(odd_results, odd_dir, name):
    assert (
        assert_matches_sql(
            odd_results[name, odd_dir].result(),
            get_reference_sql(EXACT_JOBS[name]),
            odd_dir,
        )
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [*FULL_BUILD_JOBS, "network_backbone", "similar_artists", "fuzzy_name_matches"],
)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, name):
    job = EXACT_JOBS[name]
    with settings(
        spark,
        {
            "spark.sql.codegen.wholeStage": "true",
            "spark.sql.codegen.factoryMode": "FALLBACK",
        },
    ):
        assert (
            assert_matches_sql(
                job(spark, sample_dir), get_reference_sql(job), sample_dir
            )
            > 0
        )
