"""Check that iterative algorithms and models handle empty input and graphs with no edges."""

import pytest

from chordloom.cli import get_all_jobs
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_tuples,
    run_jobs_concurrently,
    get_selected_tests,
    get_reference_sql,
)
from tests.tables import artist, write_tables

# Expected output of each job when the artist directory has a single artist with no releases.
SINGLE_ARTIST_RESULTS = {
    "connected_groups": [("a", "a", 1, 0)],
    "mutual_circles": [("a", "a", 1)],
    "core_numbers": [("a", 0, 0)],
    "strongest_tie_forest": [],
    "modularity_communities": [("a", "a", 1, None)],
    "label_communities": [("a", "a", 1)],
    "influence_rank": [("a", 1.0)],
    "host_guest_scores": [("a", 0.0, 0.0)],
    "related_artists": [],
    "separation_degrees": [("a", None, None)],
    "closest_star": [("a", None, None)],
    "snowball_rounds": [],
    "approx_closeness": [("a", 0, 0, 0, 0.0)],
    "broker_scores": [("a", 0.0)],
    "learned_hit_choice": [],
    "predict_collaborators": [],
    "repeat_collaboration_forecast": [],
    "infer_country": [("a", None, None, 0.0)],
    "artist_role_clusters": [("a", 0, 0, 0, 0)],
    "artist_embeddings": [],
    "duplicate_artists": [("a", "Solo", "a", "unique", 0, 0.0, None)],
    "approx_guest_reach": [],
    "chart_node_order": [],
}


@pytest.fixture(scope="module")
def lone_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("lone"), artists=[artist("a", "Solo", "Group")]
    )


@pytest.fixture(scope="module")
def lone_results(request, session, lone_dir) -> dict:
    return run_jobs_concurrently(
        session,
        [
            (test.callspec.params["name"], lone_dir)
            for test in get_selected_tests(request)
        ],
    )


@pytest.mark.parametrize("name", SINGLE_ARTIST_RESULTS)
def test_job_handles_single_artist(lone_results, lone_dir, name):
    assert_same_rows(
        to_tuples(lone_results[name, lone_dir].result()), SINGLE_ARTIST_RESULTS[name]
    )


@pytest.mark.parametrize(
    "name",
    ["network_summary", "network_node_arcs", "gender_mixing", "stream_focus_answers"],
)
@pytest.mark.parametrize("tables", ["lone_dir", "empty_dir"])
def test_aggregations_match_sql_without_edges(spark, request, tables, name):
    job = get_all_jobs()[name]
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, input_dir), get_reference_sql(job), input_dir)
