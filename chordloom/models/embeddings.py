"""Node embeddings that place neighbors close together, computed by smoothing random vectors over the edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, sqrt

from chordloom.graph.core import Adjacency, Graph
from chordloom.sources.scratch import drop_materialized, materialize_with_metrics

# Weight of a node's own vector relative to the mean of its neighbors' vectors.
SELF_WEIGHT = 0.5

# Fraction of the global mean subtracted in each iteration, so that hubs do not cause the vectors to collapse.
# Subtracting the full mean could produce a zero vector in a very small graph.
CENTRING_FACTOR = 0.9


def embed_nodes(graph: Graph, dimensions: int, iterations: int) -> DataFrame:
    """Return ``node``, ``degree`` and a unit-length ``embedding`` for each node with at least one edge.

    Each iteration averages a node's vector with those of its neighbors and L2-normalizes it. This is power
    iteration on a random projection of the graph, as in FastRP (Chen et al., 2019). Dimensions are kept
    as separate columns while iterating, so their sums are partially aggregated before the shuffle.
    """
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    squared_norm = " + ".join(f"{dim} * {dim}" for dim in dim_cols)
    vectors = materialized = graph.nodes.join(graph.degrees(), "node").selectExpr(
        "node",
        "degree",
        *[f"xxhash64(artist_id, '{dim}') / pow(2, 63) AS {dim}" for dim in dim_cols],
    )
    with Adjacency(graph.arcs.select("src", "dst"), graph.arc_count) as adjacency:
        for _ in range(iterations):
            self_vectors = vectors.selectExpr(
                "node",
                "degree",
                *[f"{dim} * degree * {SELF_WEIGHT}D AS {dim}" for dim in dim_cols],
            )
            summed = (
                self_vectors.union(
                    adjacency.send(vectors).selectExpr("node", "0", *dim_cols)
                )
                .groupBy("node")
                .sum("degree", *dim_cols)
                .toDF("node", "degree", *dim_cols)
                .withColumn("length", sqrt(expr(squared_norm)))
            )
            normalized, means = materialize_with_metrics(
                summed.selectExpr(
                    "node", "degree", *[f"{dim} / length AS {dim}" for dim in dim_cols]
                ),
                **{dim: avg(dim) for dim in dim_cols},
            )
            drop_materialized(materialized)
            materialized = normalized
            vectors = materialized.withColumns(
                {
                    dim: col(dim) - CENTRING_FACTOR * (means[dim] or 0.0)
                    for dim in dim_cols
                }
            )
    return materialized.select("node", "degree", array(*dim_cols).alias("embedding"))
