"""Tests for message volume in the sketch-based closeness approximation."""

import pytest
from pyspark.sql import functions as F

from chordloom.graph import closeness
from chordloom.plans import reach
from tests.compare import index_by_key
from tests.tables import make_network_tables, write_tables


def test_shared_sketch_is_not_sent_along_every_edge(spark, tmp_path, monkeypatch):
    leaves = [f"leaf{n}" for n in range(400)]
    ids = [*"gh", *leaves]
    edge_weights = {(hub, leaf): 1 for hub in "gh" for leaf in leaves}
    input_dir = write_tables(tmp_path, **make_network_tables(ids, edge_weights))
    original_send = closeness.Adjacency.send
    sketch_counts = []

    def count_and_send(adjacency, values_df):
        sketch_counts.append(values_df.dropna(subset="sketch").count())
        return original_send(adjacency, values_df)

    monkeypatch.setattr(closeness.Adjacency, "send", count_and_send)
    two_hop_counts = index_by_key(
        reach.approx_closeness(spark, input_dir), "artist_id", "within_two"
    )
    assert two_hop_counts == pytest.approx(dict.fromkeys(ids, 401), rel=0.05)
    # After the first iteration all leaves have the same sketch, and only the hubs may differ.
    assert max(sketch_counts[1:]) <= 2
