"""Check that Louvain community detection does not broadcast data through the driver."""

import pytest

from chordloom.graph import communities
from chordloom.plans.inputs import load_undirected_graph
from chordloom.sources.scratch import materialize
from tests.tables import make_network_tables, write_tables


def test_louvain_runs_without_broadcasts(spark, tmp_path, exchanges):
    edge_weights = {("a", "b"): 3, ("b", "c"): 1, ("c", "d"): 3}
    graph = load_undirected_graph(
        spark, write_tables(tmp_path, **make_network_tables("abcd", edge_weights))
    )
    exchanges["Broadcast"].clear()
    modularity_df = materialize(
        communities.modularity(graph, communities.louvain(graph))
    )
    assert modularity_df.first()["modularity"] == pytest.approx(6 / 7 - 1 / 2)
    assert exchanges["Broadcast"] == []
