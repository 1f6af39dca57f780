"""Shortest paths by hop count or weighted distance. Each iteration sends messages only from updated nodes."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from chordloom.graph.core import Adjacency, Graph
from chordloom.operators.joins import union_all
from chordloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
)

_LEVELS_PER_TABLE = 8


def top_nodes_by_strength(graph: Graph, candidates: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` candidates by ``strength`` (0 if isolated), breaking ties by lowest id."""
    strengths = (
        candidates.select("node")
        .join(graph.degrees(), "node", "left")
        .fillna({"strength": 0})
    )
    return materialize(strengths.orderBy(desc("strength"), "node").limit(limit))


def breadth_first_search(
    arcs: DataFrame, arc_count: int, seeds: DataFrame
) -> DataFrame:
    """Return every ``node`` reachable from the seeds, with its ``hops`` and its lowest predecessor as ``via``.

    Node ids may be of any orderable type.
    """
    null_node = lit(None).cast(seeds.schema["node"].dataType)
    frontier = materialize(
        seeds.select(
            "node", null_node.alias("via"), lit(0).cast("bigint").alias("hops")
        )
    )
    levels = [frontier]
    with Adjacency(arcs.select("src", "dst"), arc_count) as adjacency:
        for hops in count(1):
            reached = (
                adjacency.send(frontier.select("node"))
                .groupBy("node")
                .agg(F.min("src").alias("via"))
            )
            unvisited = reached.join(union_all(levels), "node", "left_anti").withColumn(
                "hops", lit(hops).cast("bigint")
            )
            frontier, frontier_size = materialize_with_count(unvisited)
            if not frontier_size:
                return union_all(levels)
            if len(levels) == _LEVELS_PER_TABLE:
                merged = materialize(union_all(levels))
                drop_materialized(*levels)
                levels = [merged]
            levels.append(frontier)


def find_nearest_seed(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from the seeds, with its nearest ``seed`` and the ``distance`` from it.

    An arc's length is the inverse of its weight, so strongly connected neighbours are closer.
    """
    best = seeds.select(
        "node",
        lit(0.0).alias("distance"),
        col("node").alias("seed"),
        lit(True).alias("nearer"),
    )
    with Adjacency(graph.arcs, graph.arc_count) as adjacency:
        while True:
            candidates = adjacency.send(best.filter("nearer")).select(
                "node", (col("distance") + 1 / col("weight")).alias("distance"), "seed"
            )
            is_improved = coalesce(F.min("distance") < F.min("before"), lit(True))
            relaxed = (
                union_all([best.withColumn("before", col("distance")), candidates])
                .groupBy("node")
                .agg(
                    F.min(struct("distance", "seed")).alias("route"),
                    is_improved.alias("nearer"),
                )
            )
            relaxed, improved_count = materialize_with_count(
                relaxed.select("node", "route.*", "nearer"), col("nearer")
            )
            drop_materialized(best)
            best = relaxed
            if not improved_count:
                return best.drop("nearer")
