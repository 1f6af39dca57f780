"""Check that computing strongly connected components does not broadcast data through the driver."""

from chordloom.graph import components
from chordloom.plans.inputs import load_directed_graph
from chordloom.sources.scratch import materialize
from tests.compare import index_by_key
from tests.tables import make_network_tables, write_tables


def test_strongly_connected_components_runs_without_broadcasts(
    spark, tmp_path, exchanges
):
    edge_weights = {tuple(edge): 1 for edge in ["ab", "ba", "bc", "cd", "de", "ec"]}
    graph = load_directed_graph(
        spark, write_tables(tmp_path, **make_network_tables("abcdef", edge_weights))
    )
    exchanges["Broadcast"].clear()
    components_df = materialize(
        components.add_group_stats(
            graph, components.strongly_connected_components(graph)
        )
    )
    assert index_by_key(components_df, "artist_id", "group_id") == dict(
        zip("abcdef", "aacccf")
    )
    assert exchanges["Broadcast"] == []
