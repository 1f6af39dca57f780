"""Check that the models beat their baselines on held-out data and are free of data leakage."""

import json
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from chordloom.models.introductions import select_top_candidates, generate_candidates
from chordloom.plans import predictions
from chordloom.plans.inputs import materialize_directory_edges
from chordloom.plans.inputs_sql import EDGES_CTES
from chordloom.plans.responses_sql import SCAN_SEARCH_HITS
from chordloom.plans.stages_sql import RELEASE_COUNT
from tests.brute_force import auc, get_cached_network
from tests.compare import assert_same_rows, index_by_key, to_tuples, run_sql
from tests.odd_tables import IDS, generate_edge_case_tables
from tests.tables import artist, make_network_tables, write_tables


def report(output_dir, name: str) -> dict:
    (line,) = [
        line
        for part in (output_dir / "reports" / name).glob("part-*")
        for line in part.read_text().splitlines()
    ]
    return json.loads(line)


def get_edges_in_year_range(input_dir: str, first_year: int, last_year: int) -> dict:
    sql = f"""
        WITH {EDGES_CTES}
        SELECT a_id, b_id, count(DISTINCT (src_id, title)) AS weight FROM mentions
        WHERE title IS NOT NULL
          AND try_cast(regexp_extract(release_date, '^[0-9]{{4}}') AS INT) BETWEEN {first_year} AND {last_year}
        GROUP BY ALL"""
    return {(a, b): weight for a, b, weight in to_tuples(run_sql(sql, input_dir))}


def get_past_partners(input_dir: str) -> dict:
    partners = defaultdict(set)
    for a, b in get_edges_in_year_range(input_dir, 0, 2019):
        partners[a].add(b)
        partners[b].add(a)
    return partners


@pytest.fixture(scope="module")
def past_only_dir(tmp_path_factory) -> str:
    """Write the edge-case tables, excluding releases that are undated or dated 2020 or later."""
    tables = generate_edge_case_tables()
    tables["releases"] = [
        row
        for row in tables["releases"]
        if "1999" <= (row["release_date"] or "") < "2020"
    ]
    return write_tables(tmp_path_factory.mktemp("past"), **tables)


def test_hit_choice_model_beats_first_hit_baseline(spark, sample_dir, tmp_path):
    hits = defaultdict(list)
    hit_rows = run_sql(SCAN_SEARCH_HITS, sample_dir)
    for search_id, _, artist_id in sorted(
        to_tuples(hit_rows, "search_id", "hit_pos", "artist_id")
    ):
        hits[search_id] += [artist_id] if artist_id else []
    # Use an early cutoff so the holdout set has enough reviewed searches for a meaningful comparison.
    choices = to_tuples(
        predictions.learned_hit_choice(
            spark, sample_dir, tmp_path, held_out_from="2025-03-25"
        )
    )
    assert sorted(row[0] for row in choices) == [
        search_id for search_id in hits if hits[search_id]
    ]
    assert all(
        chosen in hits[search_id] and 0 <= confidence <= 1
        for search_id, _, chosen, confidence in choices
    )
    labels = index_by_key(
        run_sql("FROM hit_reviews", sample_dir), "search_id", "artist_id"
    )
    reviewed = [
        (n, chosen) for n, held_out, chosen, _ in choices if held_out and labels.get(n)
    ]
    accuracy, baseline = np.mean(
        [(chosen == labels[n], hits[n][0] == labels[n]) for n, chosen in reviewed],
        axis=0,
    )
    assert accuracy >= baseline + 0.02
    expected = {
        "reviewed_searches": len(reviewed),
        "accuracy": accuracy,
        "first_hit_accuracy": baseline,
    }
    assert report(tmp_path, "hit_choices") == pytest.approx(expected)


def test_held_out_reviews_do_not_affect_predictions(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    held_out_ids = {
        row["search_id"]
        for row in tables["search_responses"]
        if row["fetched_at"] >= datetime(2025, 4, 5)
    }
    for review in tables["hit_reviews"]:
        if review["search_id"] in held_out_ids:
            review["artist_id"] = IDS[5]
    choices = sorted(to_tuples(predictions.learned_hit_choice(spark, odd_dir)))
    assert all(
        is_held_out == (search_id in held_out_ids)
        for search_id, is_held_out, _, _ in choices
    )
    assert (
        sorted(
            to_tuples(
                predictions.learned_hit_choice(spark, write_tables(tmp_path, **tables))
            )
        )
        == choices
    )


def assert_valid_suggestions(rows: list[tuple], partners: dict) -> None:
    suggestions = defaultdict(list)
    for node, *suggestion in sorted(rows):
        suggestions[node].append(suggestion)
    assert suggestions.keys() <= partners.keys()
    for node, neighbors in partners.items():
        ranks, suggested, scores = (
            zip(*suggestions[node]) if suggestions[node] else ((), (), ())
        )
        assert ranks == tuple(range(1, min(10, len(partners) - len(neighbors) - 1) + 1))
        assert len(set(suggested) - neighbors - {node}) == len(ranks) and all(
            other in partners for other in suggested
        )
        assert list(scores) == sorted(scores, reverse=True)


def test_suggestions_beat_popularity_baseline(spark, sample_dir, tmp_path):
    partners = get_past_partners(sample_dir)
    rows = to_tuples(predictions.predict_collaborators(spark, sample_dir, tmp_path))
    assert_valid_suggestions(rows, partners)
    future_edges = get_edges_in_year_range(sample_dir, 2020, 9999)
    new_pairs = [
        (a, b)
        for a, b in future_edges
        if a in partners and b in partners and b not in partners[a]
    ]
    nodes_by_degree = sorted(partners, key=lambda node: (-len(partners[node]), node))
    baseline_pairs = {
        (node, other)
        for node, neighbors in partners.items()
        for other in [
            other
            for other in nodes_by_degree[: len(neighbors) + 11]
            if other != node and other not in neighbors
        ][:10]
    }
    recall, baseline_recall = (
        np.mean([(a, b) in suggested or (b, a) in suggested for a, b in new_pairs])
        for suggested in ({(row[0], row[2]) for row in rows}, baseline_pairs)
    )
    assert recall >= 1.3 * baseline_recall
    expected = {
        "new_pairs": len(new_pairs),
        "share_found": recall,
        "baseline_share_found": baseline_recall,
    }
    assert report(tmp_path, "suggestions") == pytest.approx(expected)


def test_suggestions_ignore_future_and_undated_releases(spark, odd_dir, past_only_dir):
    rows = to_tuples(predictions.predict_collaborators(spark, odd_dir))
    assert_valid_suggestions(rows, get_past_partners(odd_dir))
    assert sorted(
        to_tuples(predictions.predict_collaborators(spark, past_only_dir))
    ) == sorted(rows)


def test_pruned_candidates_match_brute_force_top_k(spark, sample_dir):
    partners = {
        node: neighbors
        for node, neighbors in get_cached_network(sample_dir).partners.items()
        if neighbors
    }
    score = col("suggested_degree") / col("circle_size")
    top_candidates_df = select_top_candidates(
        generate_candidates(materialize_directory_edges(spark, sample_dir), 3), score, 3
    )
    expected = []
    for node, neighbors in partners.items():
        circle_sizes = {other: len(partners) for other in partners}
        for neighbor in sorted(
            neighbors, key=lambda neighbor: -len(partners[neighbor])
        ):
            circle_sizes |= dict.fromkeys(partners[neighbor], len(partners[neighbor]))
        candidates = [
            (-len(partners[x]) / circle_sizes[x], -len(partners[x]), x)
            for x in circle_sizes.keys() - {node, *neighbors}
        ]
        expected += [
            (node, rank, other, -neg_score)
            for rank, (neg_score, _, other) in enumerate(sorted(candidates)[:3], 1)
        ]
    assert_same_rows(to_tuples(top_candidates_df), expected)


def test_forecast_beats_past_weight_baseline(spark, sample_dir, tmp_path):
    rows = to_tuples(
        predictions.repeat_collaboration_forecast(spark, sample_dir, tmp_path)
    )
    assert {(a, b): weight for a, b, weight, _ in rows} == get_edges_in_year_range(
        sample_dir, 0, 2019
    )
    future_edges = get_edges_in_year_range(sample_dir, 2020, 2024)
    is_repeat = np.array([row[:2] in future_edges for row in rows])
    scores = np.array([row[2:] for row in rows])
    baseline_auc, model_auc = (
        auc(column[is_repeat], column[~is_repeat]) for column in scores.T
    )
    assert (
        model_auc > max(0.68, baseline_auc)
        and 0 <= scores[:, 1].min()
        and scores[:, 1].max() <= 1
    )
    expected = {"probability_auc": model_auc, "past_weight_auc": baseline_auc}
    assert report(tmp_path, "repeat_forecast") == pytest.approx(expected)


def test_forecast_ignores_future_and_undated_releases(spark, odd_dir, past_only_dir):
    forecast = sorted(
        to_tuples(predictions.repeat_collaboration_forecast(spark, odd_dir))
    )
    assert forecast and forecast == sorted(
        to_tuples(predictions.repeat_collaboration_forecast(spark, past_only_dir))
    )


def test_country_inference_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    rows = to_tuples(predictions.infer_country(spark, sample_dir, tmp_path))
    label_counts = Counter(row[1] for row in rows if row[1] is not None)
    assert sorted(row[0] for row in rows) == get_cached_network(sample_dir).ids
    assert all(
        predicted in label_counts and 0 <= confidence <= 1
        for _, _, predicted, confidence in rows
    )
    accuracy = sum(row[1] == row[2] for row in rows) / label_counts.total()
    baseline = max(label_counts.values()) / label_counts.total()
    assert accuracy >= baseline + 0.25
    expected = {
        "known_countries": label_counts.total(),
        "accuracy": accuracy,
        "most_common_share": baseline,
    }
    assert report(tmp_path, "inferred_countries") == pytest.approx(expected)


@pytest.mark.parametrize("subject", ["a", "loner"])
def test_own_country_does_not_leak_into_prediction(spark, tmp_path, subject):
    countries = {"a": None, "b": "Chile", "c": "Spain", "d": None, "loner": None}
    releases = make_network_tables(
        countries, {("a", "b"): 1, ("c", "a"): 2, ("b", "c"): 1, ("a", "d"): 1}
    )["releases"]
    distinct_predictions = set()
    for own_country in ("Spain", "Chile", None):
        artists = [
            artist(node, country=country)
            for node, country in (countries | {subject: own_country}).items()
        ]
        input_dir = write_tables(
            tmp_path / str(own_country), artists=artists, releases=releases
        )
        inferred_df = predictions.infer_country(spark, input_dir)
        distinct_predictions.add(
            index_by_key(inferred_df, "artist_id", "predicted_country", "confidence")[
                subject
            ]
        )
    assert len(distinct_predictions) == 1


def test_only_labeled_artist_gets_no_country_prediction(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, artists=[artist("a", country="Chile"), artist("b")]
    )
    inferred_df = predictions.infer_country(spark, input_dir)
    assert index_by_key(inferred_df, "artist_id", "predicted_country") == {
        "a": None,
        "b": "Chile",
    }


def test_role_clusters_are_compact_and_converged(spark, sample_dir):
    network = get_cached_network(sample_dir)
    rows = sorted(to_tuples(predictions.artist_role_clusters(spark, sample_dir)))
    release_counts = index_by_key(
        run_sql(RELEASE_COUNT, sample_dir), "owner_id", "number_releases"
    )
    host_counts = Counter(
        guest for guests in network.guests.values() for guest in guests
    )
    assert [row[:4] for row in rows] == [
        (n, release_counts.get(n, 0), len(network.guests[n]), host_counts[n])
        for n in network.ids
    ]
    points = np.log1p([row[1:4] for row in rows])
    roles = np.array([row[4] for row in rows])
    assert set(roles) == set(range(5))
    distances = np.array(
        [
            ((points - points[roles == role].mean(axis=0)) ** 2).sum(axis=1)
            for role in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == roles).mean() >= 0.99
    assert (
        distances[roles, range(len(roles))].sum()
        <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_each_distinct_point_gets_own_cluster_when_fewer_than_k(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, **make_network_tables("abcde", {("a", "b"): 1, ("a", "c"): 1})
    )
    roles = index_by_key(
        predictions.artist_role_clusters(spark, input_dir), "artist_id", "role_id"
    )
    assert roles == {"d": 0, "e": 0, "b": 1, "c": 1, "a": 2}


@pytest.mark.parametrize("tables", ["shapes_dir", "sample_dir"])
def test_adjacent_artists_have_similar_embeddings(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    partners = get_cached_network(input_dir).partners
    nodes, degrees, vectors = zip(
        *sorted(to_tuples(predictions.artist_embeddings(spark, input_dir)))
    )
    assert list(zip(nodes, degrees)) == [
        (node, len(neighbors)) for node, neighbors in partners.items() if neighbors
    ]
    vectors = np.array(vectors)
    assert vectors.shape[1] == 32 and np.allclose(
        np.linalg.norm(vectors, axis=1), 1, atol=1e-9
    )
    is_adjacent = np.array(
        [[other in partners[node] for other in nodes] for node in nodes]
    )
    similarity = vectors @ vectors.T
    assert auc(similarity[is_adjacent], similarity[np.triu(~is_adjacent, 1)]) >= 0.9
