"""Tests for PageRank on graphs that converge slowly."""

from itertools import count

import numpy as np
import pytest

from chordloom.graph import ranking
from chordloom.plans import reach
from tests.brute_force import get_cached_network, personalized_pagerank
from tests.compare import index_by_key
from tests.tables import make_network_tables, write_tables


def test_pagerank_converges_on_cycles_without_outgoing_edges(
    spark, tmp_path, monkeypatch
):
    edges = ["xa", "ab", "bc", "ca", "yd", "de", "ef", "fg", "gh", "hd"]
    input_dir = write_tables(
        tmp_path,
        **make_network_tables("abcdefghxy", {tuple(edge): 1 for edge in edges})
    )
    original_send = ranking.Adjacency.send
    iteration_counter = count(1)

    def send_with_iteration_limit(adjacency, values):
        assert next(iteration_counter) <= 80
        return original_send(adjacency, values)

    monkeypatch.setattr(ranking.Adjacency, "send", send_with_iteration_limit)
    scores = index_by_key(reach.influence_rank(spark, input_dir), "artist_id", "score")
    network = get_cached_network(input_dir)
    expected = personalized_pagerank(
        network.as_matrix(network.guests), np.full(10, 0.1)
    )
    assert scores == pytest.approx(dict(zip(network.ids, expected)), rel=1e-3)
