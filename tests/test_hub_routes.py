"""Tests for the number of rows processed when reconstructing paths to a hub."""

from chordloom.graph import hub_routes
from chordloom.plans.inputs import load_undirected_graph
from tests.compare import index_by_key, to_tuples
from tests.tables import make_network_tables, write_tables


def test_predecessors_are_processed_only_along_sampled_paths(
    spark, tmp_path, monkeypatch
):
    leaves = [f"leaf{n}" for n in range(50)]
    edges = [("a", "b"), ("b", "h"), ("h", "c"), *[("h", leaf) for leaf in leaves]]
    input_dir = write_tables(
        tmp_path, **make_network_tables([*"abch", *leaves], dict.fromkeys(edges, 1))
    )
    graph = load_undirected_graph(spark, input_dir)
    node_ids = index_by_key(graph.nodes, "artist_id", "node")
    original_running_total = hub_routes.with_running_total
    row_counts = []

    def running_total_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_running_total(df, *args, **kwargs)

    monkeypatch.setattr(hub_routes, "with_running_total", running_total_spy)
    pairs_df = spark.createDataFrame(
        [(0, [node_ids["a"], node_ids["c"]], node_ids["h"])],
        "pair long, ends array<long>, hub long",
    )
    inner_nodes_df = hub_routes.HubSearches.run(graph, [node_ids["h"]]).inner_nodes(
        pairs_df
    )
    assert sorted(to_tuples(inner_nodes_df)) == [(node_ids["b"],), (node_ids["h"],)]
    assert sum(row_counts) == 3
