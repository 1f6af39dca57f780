"""Compare iterative graph jobs with brute-force implementations on edge-case topologies and the sample network."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from chordloom.graph import betweenness
from chordloom.plans import reach
from chordloom.plans.stages_sql import DROP_SELF_CREDITS, INDEX_ROSTER
from tests import brute_force
from tests.brute_force import get_cached_network
from tests.compare import (
    assert_same_rows,
    index_by_key,
    to_tuples,
    run_jobs_concurrently,
    run_sql,
    get_selected_tests,
)
from tests.tables import make_network_tables, write_tables


@pytest.fixture(params=["shapes_dir", "sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def job_under_test(item) -> str:
    return item.originalname.removeprefix("test_")


@pytest.fixture(scope="module")
def graph_results(request, session) -> dict:
    selected_tests = get_selected_tests(request)
    job_calls = [
        (job_under_test(item), request.getfixturevalue(item.callspec.params["folder"]))
        for item in selected_tests
    ]
    return run_jobs_concurrently(session, job_calls)


@pytest.fixture
def result(request, graph_results, folder):
    """Return the output rows of the job under test. The requesting test must be named ``test_<job name>``."""
    return graph_results[job_under_test(request.node), folder].result()


def test_connected_groups(result, folder):
    network = get_cached_network(folder)
    expected = [
        (
            node,
            min(component),
            len(component),
            sum(map(network.strength.get, component)) // 2,
        )
        for node, component in brute_force.components(network.partners).items()
    ]
    assert_same_rows(to_tuples(result), expected)


def test_mutual_circles(result, folder):
    components = brute_force.strongly_connected_components(
        get_cached_network(folder).guests
    )
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert_same_rows(to_tuples(result), expected)


def test_core_numbers(result, folder):
    neighbors = get_cached_network(folder).partners
    expected = [
        (node, len(neighbors[node]), core)
        for node, core in brute_force.core_numbers(neighbors).items()
    ]
    assert_same_rows(to_tuples(result), expected)


def test_strongest_tie_forest(result, folder):
    expected = brute_force.spanning_forest(get_cached_network(folder).partners)
    assert_same_rows(to_tuples(result), expected)


def test_label_communities(result, folder):
    labels = brute_force.label_propagation(get_cached_network(folder).partners, 10)
    sizes = Counter(labels.values())
    expected = [(node, label, sizes[label]) for node, label in labels.items()]
    assert_same_rows(to_tuples(result), expected)


def test_modularity_communities(result, folder):
    neighbors = get_cached_network(folder).partners
    labels = index_by_key(result, "artist_id", "community_id")
    intra_community = {
        node: [other for other in neighbors[node] if labels[other] == labels[node]]
        for node in neighbors
    }
    modularity = brute_force.modularity(neighbors, labels)
    expected = [
        (node, min(members), len(members), modularity)
        for node, members in brute_force.components(intra_community).items()
    ]
    assert_same_rows(to_tuples(result), expected)
    assert modularity >= 0.93 * brute_force.louvain_modularity(neighbors)


def test_influence_rank(result, folder):
    network = get_cached_network(folder)
    uniform_teleport = np.full(len(network.ids), 1 / len(network.ids))
    expected_scores = brute_force.personalized_pagerank(
        network.as_matrix(network.guests), uniform_teleport
    )
    scores = index_by_key(result, "artist_id", "score")
    assert scores == pytest.approx(dict(zip(network.ids, expected_scores)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_related_artists(result, folder):
    network = get_cached_network(folder)
    expected_scores = brute_force.personalized_pagerank(
        network.as_matrix(network.partners), np.array(network.ids) == network.focus
    )
    scores = index_by_key(result, "artist_id", "is_focus", "score")
    assert [node for node in network.ids if scores[node][0]] == [network.focus]
    assert (
        sum(
            abs(scores[node][1] - expected)
            for node, expected in zip(network.ids, expected_scores)
        )
        <= 1e-3
    )
    unreachable = set(network.ids) - set(
        brute_force.bfs_from_seeds([network.focus], network.partners)
    )
    assert all(scores[node][1] == 0 for node in unreachable)


def test_host_guest_scores(result, folder):
    network = get_cached_network(folder)
    weights = network.as_matrix(network.guests)
    hub_scores = np.ones(len(network.ids))
    for _ in range(20):
        authority_scores = hub_scores @ weights / (hub_scores @ weights).sum()
        hub_scores = weights @ authority_scores / (weights @ authority_scores).sum()
    assert_same_rows(to_tuples(result), zip(network.ids, hub_scores, authority_scores))


def test_separation_degrees(result, folder):
    network = get_cached_network(folder)
    visited = brute_force.bfs_from_seeds([network.focus], network.partners)
    expected = [(node, *visited.get(node, (None, None))) for node in network.ids]
    assert_same_rows(to_tuples(result), expected)


def test_closest_star(result, folder):
    network = get_cached_network(folder)
    distances_by_source = {
        source: brute_force.shortest_path_distances(source, network.partners)
        for source in network.by_strength[:10]
    }
    nearest = index_by_key(result, "artist_id", "star_id", "distance")
    assert sorted(nearest) == network.ids
    for node, (source, distance) in nearest.items():
        if candidates := [
            distances[node]
            for distances in distances_by_source.values()
            if node in distances
        ]:
            assert [distance, distances_by_source[source][node]] == pytest.approx(
                [min(candidates)] * 2
            )
        else:
            assert (source, distance) == (None, None)


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"], indirect=True)
def test_snowball_rounds(result, folder):
    guests_by_owner = defaultdict(set)
    for owner, guest in to_tuples(
        run_sql(DROP_SELF_CREDITS, folder), "owner_id", "credited_id"
    ):
        guests_by_owner[owner].add(guest)
    expected = brute_force.bfs_from_seeds(
        run_sql(INDEX_ROSTER, folder)["artist_id"].to_pylist(), guests_by_owner
    )
    assert index_by_key(result, "artist_id", "round_no", "found_by") == expected


def test_approx_closeness(result, folder):
    neighbors = get_cached_network(folder).partners
    within_tolerance = []
    for node, degree, *estimates in to_tuples(result):
        hops = np.array(
            [
                depth
                for depth, _ in brute_force.bfs_from_seeds([node], neighbors).values()
                if depth
            ]
        )
        expected = np.array([(hops <= 2).sum(), (hops <= 3).sum(), (1 / hops).sum()])
        within_tolerance.append(
            np.abs(estimates - expected) <= np.maximum(0.1 * expected, 1)
        )
        assert degree == len(neighbors[node]) and estimates[0] <= estimates[1]
        assert degree or estimates == [0, 0, 0]
    assert (
        len(within_tolerance) == len(neighbors)
        and np.mean(within_tolerance, axis=0).min() >= 0.99
    )


def test_broker_scores(result, folder):
    expected = brute_force.betweenness(get_cached_network(folder).partners)
    scores = index_by_key(result, "artist_id", "betweenness")
    errors = {node: abs(scores[node] - value) for node, value in expected.items()}
    assert len(scores) == len(expected) and max(errors.values()) <= (
        0.02 if len(expected) > 100 else 0.002
    )
    assert (
        np.mean(
            [errors[node] <= 0.002 + 0.2 * value for node, value in expected.items()]
        )
        >= 0.99
    )
    assert all(scores[node] == 0 for node, value in expected.items() if value == 0)


@pytest.mark.parametrize("hub_degree, shared_hubs", [(4, 0), (4, 2), (100, 2)])
def test_betweenness_is_split_evenly_across_shortest_paths(
    spark, tmp_path, monkeypatch, hub_degree, shared_hubs
):
    monkeypatch.setattr(betweenness, "SHARED_HUBS", shared_hubs)
    monkeypatch.setattr(betweenness, "HUB_DEGREE", hub_degree)
    # Three of the four shortest paths between s and t pass through m.
    edges = ["sa", "sb", "sc", "am", "bm", "cm", "mt", "sx", "xy", "yt"]
    input_dir = write_tables(
        tmp_path, **make_network_tables("sabcmxyt", {tuple(edge): 1 for edge in edges})
    )
    scores = index_by_key(
        reach.broker_scores(spark, input_dir), "artist_id", "betweenness"
    )
    assert scores == pytest.approx(
        brute_force.betweenness(get_cached_network(input_dir).partners), abs=0.01
    )


def test_non_adjacent_hubs_are_expanded_once_instead_of_per_pair(
    spark, tmp_path, monkeypatch
):
    leaves = {hub: [f"{hub}{n}" for n in range(60)] for hub in "gh"}
    edges = [(hub, node) for hub in "gh" for node in [*leaves[hub], "x", "y"]]
    input_dir = write_tables(
        tmp_path,
        **make_network_tables(
            [*"ghxy", *leaves["g"], *leaves["h"]], dict.fromkeys(edges, 1)
        ),
    )
    original_send = betweenness.Adjacency.send
    message_counts = []

    def count_and_send(adjacency, values_df):
        message_counts.append(original_send(adjacency, values_df).count())
        return original_send(adjacency, values_df)

    monkeypatch.setattr(betweenness, "HUB_DEGREE", 50)
    monkeypatch.setattr(betweenness.Adjacency, "send", count_and_send)
    scores = index_by_key(
        reach.broker_scores(spark, input_dir), "artist_id", "betweenness"
    )
    assert scores == pytest.approx(
        brute_force.betweenness(get_cached_network(input_dir).partners), abs=0.02
    )
    assert sum(message_counts) < betweenness.SAMPLED_PAIRS
