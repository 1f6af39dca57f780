"""The integer-indexed graph shared by the graph algorithms, and message passing along its arcs."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    stack,
    xxhash64,
)

from chordloom.operators.joins import join_endpoints, with_shuffle_hint, skew_join
from chordloom.sources.scratch import materialize_with_count

ARCS_PER_TASK = 20_000
_SHARDS_PER_TASK = 4


def with_reverse_arcs(arcs: DataFrame) -> DataFrame:
    """Return each ``src, dst`` row and its reverse, in a single scan."""
    endpoints = stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    return arcs.select(
        endpoints, *[name for name in arcs.columns if name not in ("src", "dst")]
    )


@dataclass(frozen=True)
class Graph:
    """Materialized ``nodes`` (artist columns plus ``node``) and ``arcs`` (``src, dst, weight``).

    Node ids are integers assigned in artist id order. They are much smaller to shuffle than artist ids,
    and the minimum node is still the lowest artist id. An undirected graph stores each edge in both directions.
    """

    nodes: DataFrame
    arcs: DataFrame
    node_count: int
    arc_count: int

    @classmethod
    def directed(cls, artists: DataFrame, weights: DataFrame) -> Self:
        """Build a directed graph from edge weights, dropping edges with an endpoint not in ``artists``."""
        return cls._build(
            artists, weights, {"src": "src_id", "dst": "dst_id"}, both_ways=False
        )

    @classmethod
    def undirected(cls, artists: DataFrame, edges: DataFrame) -> Self:
        """Build an undirected graph, dropping edges with an endpoint not in ``artists``."""
        return cls._build(
            artists, edges, {"src": "a_id", "dst": "b_id"}, both_ways=True
        )

    @classmethod
    def _build(
        cls,
        artists: DataFrame,
        edges: DataFrame,
        endpoint_columns: dict[str, str],
        both_ways: bool,
    ) -> Self:
        indexed_artists = artists.orderBy("artist_id").withColumn(
            "node", monotonically_increasing_id()
        )
        nodes, node_count = materialize_with_count(indexed_artists)
        arcs = join_endpoints(
            edges, nodes.select("artist_id", "node"), "artist_id", endpoint_columns
        ).select(col("src_node").alias("src"), col("dst_node").alias("dst"), "weight")
        arcs, arc_count = materialize_with_count(
            with_reverse_arcs(arcs) if both_ways else arcs
        )
        return cls(nodes, arcs, node_count, arc_count)

    def degrees(self) -> DataFrame:
        """Return the ``degree`` and ``strength`` (weighted degree) of each node that has an outgoing arc."""
        return self.arcs.groupBy(col("src").alias("node")).agg(
            count("*").alias("degree"), F.sum("weight").alias("strength")
        )

    def per_artist(self, node_values: DataFrame, **id_columns: str) -> DataFrame:
        """Left join every artist to ``node_values``, leaving nulls where there is no match.

        ``id_columns`` maps each artist id column to add to the node id column of ``node_values`` it is looked up from.
        """
        for id_column, node_column in id_columns.items():
            id_lookup = self.nodes.select(
                col("node").alias(node_column), col("artist_id").alias(id_column)
            )
            node_values = skew_join(node_values, id_lookup, [node_column], "left")
        return self.nodes.join(node_values, "node", "left")


class Adjacency:
    """Arcs cached for iterative algorithms, so that each iteration shuffles only node values and messages.

    The arcs are partitioned by source node once and cached; a lost partition is recomputed from the
    materialized arcs. To limit skew, a hub's arcs are salted into shards, and its value is replicated to each.
    """

    def __init__(
        self, arcs: DataFrame, arc_count: int, arcs_per_task: int = ARCS_PER_TASK
    ):
        max_partitions = int(arcs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            1, min(max_partitions, math.ceil(arc_count / arcs_per_task))
        )
        shard_size = max(arc_count / num_partitions, arcs_per_task) / _SHARDS_PER_TASK
        self._hubs = self._find_hubs(arcs, shard_size) if num_partitions > 1 else None
        self._keys = ["src"] if self._hubs is None else ["src", "shard"]
        if self._hubs is not None:
            arcs = self._with_shard_count(arcs).withColumn(
                "shard", pmod(xxhash64("dst"), "shard")
            )
        self._tasks = num_partitions
        self._arcs = arcs.repartition(num_partitions, *self._keys).sortWithinPartitions(
            *self._keys
        )

    @staticmethod
    def _find_hubs(arcs: DataFrame, shard_size: float) -> DataFrame | None:
        shard_counts = arcs.groupBy("src").agg(
            ceil(count("*") / shard_size).alias("shard")
        )
        hubs, hub_count = materialize_with_count(shard_counts.filter(col("shard") > 1))
        return hubs if hub_count else None

    def _with_shard_count(self, df: DataFrame) -> DataFrame:
        # Safe to broadcast: each hub exceeds one shard, so there are fewer than _SHARDS_PER_TASK * self._tasks hubs.
        return df.join(broadcast(self._hubs), "src", "left").fillna({"shard": 1})

    def __enter__(self) -> Self:
        self._arcs.persist()
        return self

    def __exit__(self, *error) -> None:
        self._arcs.unpersist()

    def send(self, node_values: DataFrame) -> DataFrame:
        """Send each ``node``'s row as a message along its outgoing arcs.

        In the result, ``node`` is the receiver and ``src`` the sender. The arc's other columns are included.
        """
        senders = node_values.withColumnRenamed("node", "src")
        if self._hubs is not None:
            shard_ids = explode(sequence(lit(0), col("shard") - 1))
            senders = self._with_shard_count(senders).withColumn("shard", shard_ids)
        senders = with_shuffle_hint(senders.repartition(self._tasks, *self._keys))
        return (
            self._arcs.join(senders, self._keys)
            .drop("shard")
            .withColumnRenamed("dst", "node")
        )
