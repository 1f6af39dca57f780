"""Local cohesion metrics: triangle counts and k-core numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
)

from chordloom.graph.core import Adjacency, Graph
from chordloom.operators.joins import join_endpoints, skew_join
from chordloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

_CHECKPOINT_INTERVAL = 3


def count_triangles(graph: Graph) -> DataFrame:
    """Return the exact number of ``triangles`` for each node that belongs to at least one.

    Each edge is oriented towards its higher-degree endpoint. Hubs then have almost no successors, and no
    node has more than the square root of the number of arcs, so successor lists are safe to collect.
    """
    with_degrees = join_endpoints(
        graph.arcs,
        graph.degrees().select("node", "degree"),
        "node",
        {"src": "src", "dst": "dst"},
    )
    oriented = with_degrees.filter(
        array("src_degree", "src") < array("dst_degree", "dst")
    )
    successors = materialize(
        oriented.groupBy("src").agg(collect_list("dst").alias("successors"))
    )
    base_edges = skew_join(
        successors.withColumn("dst", explode("successors")),
        successors.toDF("dst", "further"),
        ["dst"],
    )
    triangles = base_edges.select(
        "src", "dst", explode(array_intersect("successors", "further")).alias("apex")
    )
    triangle_nodes = triangles.select(
        explode(array("src", "dst", "apex")).alias("node")
    )
    return triangle_nodes.groupBy("node").agg(count("*").alias("triangles"))


def _h_index(neighbour_cores: DataFrame) -> DataFrame:
    """Return, per node, the largest k such that k of its neighbours have a ``core`` of at least k.

    The window runs over one row per distinct value rather than per neighbour, so hubs do not cause skew.
    """
    core_counts = neighbour_cores.groupBy("node", "core").agg(
        count("*").alias("partners")
    )
    cumulative_count = F.sum("partners").over(
        Window.partitionBy("node").orderBy(desc("core"))
    )
    candidates = core_counts.select(
        "node", least("core", cumulative_count).alias("core")
    )
    return candidates.groupBy("node").agg(F.max("core").alias("core"))


def core_decomposition(graph: Graph) -> DataFrame:
    """Return the ``core`` number of each non-isolated node.

    Starting from the degrees, iterating the h-index converges to the core numbers (Lu et al., 2016).
    """
    cores = graph.degrees().select("node", col("degree").alias("core"))
    core_sum = graph.arc_count
    with Adjacency(graph.arcs.select("src", "dst"), graph.arc_count) as adjacency:
        while True:
            next_cores = cores
            for _ in range(_CHECKPOINT_INTERVAL):
                next_cores = _h_index(adjacency.send(next_cores))
            next_cores, metrics = materialize_with_metrics(
                next_cores, total=coalesce(F.sum("core"), lit(0))
            )
            drop_materialized(cores)
            if metrics["total"] == core_sum:
                return next_cores
            cores, core_sum = next_cores, metrics["total"]
