"""Community detection: label propagation and the Louvain method."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, when

from chordloom.functions.draws import uniform
from chordloom.graph.components import compose_mappings, connected_components, relabel
from chordloom.graph.core import Adjacency, Graph
from chordloom.operators.joins import with_shuffle_hint, skew_join
from chordloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_CHECKPOINT_INTERVAL = 4
_INITIAL_MOVE_FRACTION = 0.6
_MAX_STALLED_SWEEPS = 3
_MAX_SWEEPS_BEFORE_FIRST_GAIN = 20
_MIN_MODULARITY_GAIN = 1e-12


def propagate_labels(graph: Graph, iterations: int) -> DataFrame:
    """Return each node's ``label`` after repeatedly adopting the most frequent label in its neighbourhood.

    A node's own label counts too, weights are ignored, and ties go to the lowest label.
    """
    arcs_with_loops = graph.arcs.select("src", "dst").union(
        graph.nodes.select("node", "node")
    )
    labels = checkpoint = graph.nodes.select("node", col("node").alias("label"))
    with Adjacency(arcs_with_loops, graph.arc_count + graph.node_count) as adjacency:
        for iteration in range(1, iterations + 1):
            votes = (
                adjacency.send(labels)
                .groupBy("node", "label")
                .agg(count("*").alias("votes"))
            )
            labels = votes.groupBy("node").agg(
                min_by("label", struct(-col("votes"), "label")).alias("label")
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                labels = materialize(labels)
                drop_materialized(checkpoint)
                checkpoint = labels
    return labels


def _score_moves(
    adjacency: Adjacency, members: DataFrame, total_weight: float
) -> DataFrame:
    """Add each node's modularity score in its current ``community`` (``stay``) and its ``best`` candidate."""
    links = adjacency.send(members.select("node", col("community").alias("target")))
    links = links.select("node", "target", "weight").union(
        members.select("node", "community", lit(0))
    )
    volumes = members.groupBy(col("community").alias("target")).agg(
        F.sum("strength").alias("volume")
    )
    candidates = links.groupBy("node", "target").agg(F.sum("weight").alias("weight"))
    candidates = skew_join(
        skew_join(candidates, with_shuffle_hint(volumes), ["target"]),
        with_shuffle_hint(members),
        ["node"],
    )
    is_current = col("target") == col("community")
    volume_without_node = col("volume") - when(is_current, col("strength")).otherwise(0)
    score = (
        col("weight") - col("strength") * (volume_without_node / total_weight)
    ) / total_weight
    return candidates.groupBy(*members.columns).agg(
        F.max(when(is_current, score)).alias("stay"),
        F.max(struct(score.alias("worth"), is_current.alias("is_own"), "target")).alias(
            "best"
        ),
    )


def _has_converged(
    history: list[float], potential_gain: float, tolerance: float
) -> bool:
    """Check whether the potential gain, or the actual gain over recent sweeps, is too small to continue.

    ``history`` holds the best modularity after each sweep.
    """
    min_gain = max(tolerance * history[-1], _MIN_MODULARITY_GAIN)
    max_stalled = (
        _MAX_STALLED_SWEEPS
        if history[-1] > history[0]
        else _MAX_SWEEPS_BEFORE_FIRST_GAIN
    )
    is_stalled = (
        len(history) > max_stalled
        and history[-1] - history[-1 - max_stalled] <= min_gain
    )
    return potential_gain <= min_gain or is_stalled


def _move_nodes(arcs: DataFrame, arc_count: int, tolerance: float) -> DataFrame | None:
    """Run one Louvain level and return a ``node, community`` mapping, or None if modularity did not improve.

    Simultaneous moves can cancel each other's gains, so a sweep moves only a random fraction of the nodes
    plus the node with the highest gain. A sweep that does not increase modularity is rolled back and the
    fraction halved. The level ends once gains fall below ``tolerance`` times the modularity.
    """
    is_self_loop = col("src") == col("dst")
    nodes, sums = materialize_with_metrics(
        arcs.groupBy(col("src").alias("node")).agg(
            F.sum("weight").alias("strength"),
            F.sum(when(is_self_loop, col("weight")).otherwise(0)).alias("inner"),
        ),
        total=F.sum("strength"),
        inner=F.sum("inner"),
        squares=F.sum(F.pow("strength", 2)),
    )
    total_weight = float(sums["total"])
    gain = 2 * (col("best.worth") - col("stay"))
    metric_exprs = {
        "modularity": F.sum("stay")
        + (sums["inner"] / total_weight - sums["squares"] / total_weight**2),
        "on_offer": F.sum(gain),
        "keenest": max_by("node", struct(gain, "node")),
    }
    with Adjacency(arcs.filter(~is_self_loop), arc_count) as adjacency:
        singletons = nodes.select("node", col("node").alias("community"), "strength")
        accepted, best_metrics = materialize_with_metrics(
            _score_moves(adjacency, singletons, total_weight), **metric_exprs
        )
        history, move_fraction = [best_metrics["modularity"]], _INITIAL_MOVE_FRACTION
        while not _has_converged(history, best_metrics["on_offer"], tolerance):
            should_move = (uniform("node", lit(len(history))) <= move_fraction) | (
                col("node") == best_metrics["keenest"]
            )
            new_community = (
                when(should_move, col("best.target"))
                .otherwise(col("community"))
                .alias("community")
            )
            trial = _score_moves(
                adjacency,
                accepted.select("node", new_community, "strength"),
                total_weight,
            )
            trial, trial_metrics = materialize_with_metrics(trial, **metric_exprs)
            if (
                trial_metrics["modularity"]
                > best_metrics["modularity"] + _MIN_MODULARITY_GAIN
            ):
                drop_materialized(accepted)
                accepted, best_metrics = trial, trial_metrics
            else:
                drop_materialized(trial)
                move_fraction /= 2
            history.append(best_metrics["modularity"])
    return accepted.select("node", "community") if history[-1] > history[0] else None


def louvain(graph: Graph, tolerance: float = 0.02) -> DataFrame:
    """Detect high-modularity communities and map nodes to the lowest node of their community.

    Alternates between moving nodes to better communities and aggregating communities into nodes until
    no node moves. Disconnected communities are then split, which can only increase modularity.
    """
    arcs, arc_count = graph.arcs, graph.arc_count
    levels = [graph.nodes.select("node", "node").limit(0)]
    while arc_count and (level := _move_nodes(arcs, arc_count, tolerance)) is not None:
        levels.append(level)
        community_arcs = relabel(arcs, with_shuffle_hint(level), "src", "dst")
        arcs, arc_count = materialize_with_count(
            community_arcs.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
    endpoint_labels = graph.arcs.withColumns(
        {"src_label": col("src"), "dst_label": col("dst")}
    )
    labelled = relabel(
        endpoint_labels,
        with_shuffle_hint(compose_mappings(levels)),
        "src_label",
        "dst_label",
    )
    return connected_components(
        materialize(labelled.filter(col("src_label") == col("dst_label")))
    )


def modularity(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return one row with the ``modularity`` of a ``node, label`` mapping; null if the graph has no edges."""
    internal_weight = F.sum(when(col("src") == col("dst"), col("weight")).otherwise(0))
    communities = relabel(graph.arcs, with_shuffle_hint(labels), "src", "dst").groupBy(
        "src"
    )
    communities = communities.agg(
        internal_weight.alias("inner"), F.sum("weight").alias("volume")
    )
    total_weight = F.sum("volume")
    return communities.agg(
        (
            F.sum("inner") / total_weight
            - F.sum(F.pow("volume", 2)) / F.pow(total_weight, 2)
        ).alias("modularity")
    )
