"""Link analysis algorithms: PageRank, personalised PageRank, and HITS (hubs and authorities)."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from chordloom.graph.core import Adjacency, Graph
from chordloom.operators.joins import skew_join, union_all
from chordloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

DAMPING = 0.85

# Run several steps in one query plan before materializing the scores, to reduce writes.
CHECKPOINT_INTERVAL = 4


def _propagate_scores(adjacency: Adjacency, scores: DataFrame) -> DataFrame:
    messages = adjacency.send(scores.select("node", "score"))
    return messages.select("node", (col("score") * col("weight")).alias("score"))


def _sum_scores(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("node").agg(F.sum("score").alias("score"))


def _random_walk_with_restart(
    graph: Graph,
    restart_nodes: DataFrame,
    restart_count: int,
    damping: float,
    tolerance: float,
    norm: Callable[[Column], Column],
) -> DataFrame:
    """Compute the stationary distribution of a random walk that teleports uniformly to ``restart_nodes``.

    The distribution is proportional to the solution of ``score = inflow at restart nodes + flow along arcs``
    for any positive inflow, so dangling nodes need no separate pass. The inflow is adjusted to replace
    the lost mass, which speeds up convergence. The change over one step, measured by ``norm`` and
    divided by the inflow, bounds the error.

    Sink components leave an error that decays by exactly the damping factor per step. Once that is the
    only remaining error, it is removed by extrapolation (Haveliwala et al., 2003). In a closed cycle the
    error decays at the same rate but also oscillates, and extrapolation amplifies it. Extrapolation is
    therefore repeated only while the error is below what plain power iteration would have left.
    """
    transition_prob = (damping * col("weight") / col("strength")).alias("weight")
    transitions = skew_join(
        graph.arcs, graph.degrees().withColumnRenamed("node", "src"), ["src"]
    )
    transitions = materialize(transitions.select("src", "dst", transition_prob))
    start = checkpoint = restart_nodes.select("node", lit(1.0).alias("score"))
    inflow = 1 - damping
    last_error = math.inf
    slowest_decay = damping**CHECKPOINT_INTERVAL
    baseline_error = math.inf
    with Adjacency(transitions, graph.arc_count) as adjacency:
        while True:
            teleports, previous = (
                restart_nodes.select("node", lit(inflow).alias("score")),
                start,
            )
            for _ in range(CHECKPOINT_INTERVAL - 1):
                previous = _sum_scores(
                    _propagate_scores(adjacency, previous).union(teleports)
                )
            # These scores are read twice; materialize them so Spark does not recompute their lineage each time.
            previous = materialize(previous)
            parts = [
                _propagate_scores(adjacency, previous),
                teleports,
                previous.toDF("node", "before"),
                start.toDF("node", "start"),
            ]
            sums = [
                coalesce(F.sum(name), lit(0.0)).alias(name)
                for name in ("score", "before", "start")
            ]
            current, metrics = materialize_with_metrics(
                union_all(parts).groupBy("node").agg(*sums),
                mass=F.sum("score"),
                mass_before=F.sum("before"),
                change=norm(F.abs(col("score") - col("before"))),
            )
            drop_materialized(checkpoint, previous)
            # Normalizing the scores to sum to 1 can double the error.
            checkpoint, score, error = (
                current,
                col("score"),
                2 * (metrics["change"] or 0.0) / inflow,
            )
            if error <= tolerance:
                return checkpoint.select(
                    "node", (score / lit(metrics["mass"])).alias("score")
                )
            baseline_error *= slowest_decay
            if error < baseline_error and math.isclose(
                error / last_error, slowest_decay, rel_tol=0.1
            ):
                baseline_error = error
                score = greatest(
                    (score - slowest_decay * col("start")) / (1 - slowest_decay),
                    lit(0.0),
                )
            start, last_error = checkpoint.select("node", score.alias("score")), error
            inflow += (metrics["mass_before"] - metrics["mass"]) / restart_count


def page_rank(
    graph: Graph, damping: float = DAMPING, tolerance: float = 9e-4
) -> DataFrame:
    """Compute the weighted PageRank of every node, each with a relative error of at most ``tolerance``."""
    return _random_walk_with_restart(
        graph, graph.nodes, graph.node_count, damping, tolerance, F.max
    )


def personalised_page_rank(
    graph: Graph, source: DataFrame, damping: float = DAMPING, tolerance: float = 9e-4
) -> DataFrame:
    """Compute PageRank with restarts at the single node in ``source``. Unreached nodes are omitted.

    The total absolute (L1) error over all nodes is at most ``tolerance``.
    """
    return _random_walk_with_restart(graph, source, 1, damping, tolerance, F.sum)


def hubs_and_authorities(graph: Graph, iterations: int) -> DataFrame:
    """Run HITS and return ``host_score`` (hub) and ``guest_score`` (authority), each normalized to sum to 1.

    Normalization commutes with the update steps, so it is applied only when scores are materialized.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")

    def normalize(scores: DataFrame) -> DataFrame:
        materialized, metrics = materialize_with_metrics(scores, total=F.sum("score"))
        return materialized.withColumn("score", col("score") / lit(metrics["total"]))

    hosts = graph.nodes.select("node", lit(1.0).alias("score"))
    reverse_arcs = graph.arcs.select(
        col("dst").alias("src"), col("src").alias("dst"), "weight"
    )
    with Adjacency(graph.arcs, graph.arc_count) as to_guests, Adjacency(
        reverse_arcs, graph.arc_count
    ) as to_hosts:
        for iteration in range(1, iterations):
            hosts = _sum_scores(
                _propagate_scores(
                    to_hosts, _sum_scores(_propagate_scores(to_guests, hosts))
                )
            )
            if 2 * iteration % CHECKPOINT_INTERVAL == 0:
                hosts = normalize(hosts)
        guests = normalize(_sum_scores(_propagate_scores(to_guests, hosts)))
        hosts = normalize(_sum_scores(_propagate_scores(to_hosts, guests)))
    return hosts.toDF("node", "host_score").join(
        guests.toDF("node", "guest_score"), "node", "full"
    )
