"""Connected components, strongly connected components and the maximum spanning forest.

Connected components and the spanning forest use graph contraction instead of label propagation, so
the number of iterations is logarithmic in the graph's size rather than proportional to its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
)

from chordloom.graph.core import Adjacency, Graph
from chordloom.operators.joins import (
    join_endpoints,
    with_shuffle_hint,
    skew_join,
    union_all,
)
from chordloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
)


def relabel(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` using a two-column mapping; unmapped nodes are left unchanged."""
    for column in columns:
        mapped = skew_join(df, mapping.toDF(column, "_new"), [column], "left")
        df = mapped.withColumn(column, coalesce("_new", column)).select(*df.columns)
    return df


def compose_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Compose ``mappings`` into one ``node, label`` mapping equivalent to applying them in order."""
    composed = mappings[-1].toDF("node", "label")
    for mapping in reversed(mappings[:-1]):
        earlier = mapping.toDF("node", "label")
        unmatched = composed.join(with_shuffle_hint(earlier), "node", "left_anti")
        composed = materialize(
            relabel(earlier, with_shuffle_hint(composed), "label").unionByName(
                unmatched
            )
        )
    return composed


def _find_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node``'s ``parent`` to the root of its tree by pointer jumping."""
    while True:
        parents = with_shuffle_hint(pointers.select("node", "parent"))
        jumped = relabel(parents, parents, "parent").withColumn("before", col("parent"))
        jumped, changed_count = materialize_with_count(
            relabel(jumped, parents, "parent"), col("parent") != col("before")
        )
        drop_materialized(pointers)
        pointers = jumped
        if not changed_count:
            return pointers.select("node", "parent")


def _contract_arcs(arcs: DataFrame, roots: DataFrame) -> DataFrame:
    return relabel(arcs, with_shuffle_hint(roots), "src", "dst").filter(
        col("src") != col("dst")
    )


def connected_components(arcs: DataFrame) -> DataFrame:
    """Map nodes to the lowest node of their component as ``node, label``; the lowest node itself has no row.

    ``arcs`` must contain every edge in both directions. Nodes may be of any orderable type.
    """
    arcs, mappings = arcs.select("src", "dst"), []
    while True:
        min_neighbours = arcs.groupBy(col("src").alias("node")).agg(
            F.min("dst").alias("parent")
        )
        mappings.append(_find_roots(min_neighbours.filter(col("parent") < col("node"))))
        contracted, arc_count = materialize_with_count(
            _contract_arcs(arcs, mappings[-1]).distinct()
        )
        drop_materialized(arcs)
        arcs = contracted
        if not arc_count:
            return compose_mappings(mappings)


def maximum_spanning_forest(graph: Graph) -> DataFrame:
    """Return the maximum spanning forest as ``a, b, weight`` edges, breaking weight ties by ``a``, then ``b``.

    Uses Boruvka's algorithm: each tree selects its best outgoing edge, and the joined trees are contracted.
    """
    edge = struct(
        (-col("weight")).alias("cost"),
        least("src", "dst").alias("a"),
        greatest("src", "dst").alias("b"),
    )
    arcs = graph.arcs.select("src", "dst", edge.alias("edge"))
    forest_edges = []
    while True:
        best_arcs = (
            arcs.groupBy("src")
            .agg(F.min(struct("edge", "dst")).alias("best"))
            .select("src", "best.*")
        )
        # When two trees select the same edge, the one with the lower id becomes the parent.
        selected = materialize(
            best_arcs.groupBy("edge").agg(
                F.max("src").alias("node"), F.min("dst").alias("parent")
            )
        )
        forest_edges.append(
            selected.select("edge.a", "edge.b", (-col("edge.cost")).alias("weight"))
        )
        cross_arcs = _contract_arcs(
            arcs, _find_roots(selected.select("node", "parent"))
        )
        best_cross_arcs = cross_arcs.groupBy("src", "dst").agg(
            F.min("edge").alias("edge")
        )
        contracted, arc_count = materialize_with_count(best_cross_arcs)
        drop_materialized(arcs)
        arcs = contracted
        if not arc_count:
            return union_all(forest_edges)


def _min_reachable_labels(arcs: DataFrame, arc_count: int) -> DataFrame:
    """Return, per node, the lowest node that reaches it (``upstream``) and the lowest it reaches (``downstream``).

    Both are computed together, on the graph and a reversed copy with negated node ids. Besides receiving
    its neighbours' labels, each node looks up the label of an ``ancestor`` whose distance doubles every
    iteration (pointer jumping), which speeds up convergence on long chains and cycles.
    """
    src = col("src")
    dst = col("dst")
    node = col("node")
    combined_arcs = arcs.select(
        stack(lit(2), src, dst, -1 - dst, -1 - src).alias("src", "dst")
    )
    original_node = greatest(node, -1 - node)
    predecessors = combined_arcs.select(
        stack(lit(2), dst, src, src, lit(None).cast("bigint")).alias("node", "ancestor")
    )
    labels = predecessors.groupBy("node").agg(F.min("ancestor").alias("ancestor"))
    labels = materialize(
        labels.withColumns({"label": original_node, "changed": lit(True)})
    )
    with Adjacency(combined_arcs, 2 * arc_count) as adjacency:
        changed_count = True
        while changed_count:
            ancestors = labels.select("node", "label", "ancestor").toDF(
                "ancestor", "answer", "further"
            )
            current = skew_join(
                labels, with_shuffle_hint(ancestors), ["ancestor"], "left"
            ).withColumnRenamed("label", "before")
            min_label = least(F.min("before"), F.min("answer"), F.min("label"))
            next_labels = (
                union_all(
                    [
                        current,
                        adjacency.send(
                            labels.filter("changed").select("node", "label")
                        ),
                    ]
                )
                .groupBy("node")
                .agg(F.min("further"), min_label, min_label < F.min("before"))
                .toDF("node", "ancestor", "label", "changed")
            )
            next_labels, changed_count = materialize_with_count(
                next_labels, col("changed")
            )
            drop_materialized(labels)
            labels = next_labels
    return labels.groupBy(original_node.alias("node")).agg(
        F.min(when(node >= 0, col("label"))).alias("upstream"),
        F.min(when(node < 0, col("label"))).alias("downstream"),
    )


def _trim_sources_and_sinks(arcs: DataFrame) -> DataFrame:
    """Drop arcs that leave a source or enter a sink, since they cannot be part of a cycle."""
    trimmed = skew_join(
        arcs,
        with_shuffle_hint(arcs.select(col("dst").alias("src")).distinct()),
        ["src"],
        "left_semi",
    )
    return skew_join(
        trimmed,
        with_shuffle_hint(arcs.select(col("src").alias("dst")).distinct()),
        ["dst"],
        "left_semi",
    )


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Map nodes to the lowest node of their strongly connected component; nodes on no cycle may have no row.

    Nodes joined by reciprocal arcs are contracted first. A node whose lowest ancestor is also its lowest
    descendant then belongs to that node's component. Nodes that differ in either label cannot share a
    component, so the arcs between them are dropped and the process repeats on the remaining graph.
    """
    arcs = graph.arcs.select("src", "dst")
    reciprocal_arcs = arcs.join(
        with_shuffle_hint(arcs.toDF("dst", "src")), ["src", "dst"], "left_semi"
    )
    reciprocal_labels = connected_components(materialize(reciprocal_arcs))
    arcs, arc_count = materialize_with_count(
        _contract_arcs(arcs, reciprocal_labels).distinct()
    )
    is_resolved = col("upstream") == col("downstream")
    resolved_labels = []
    while True:
        labels = _min_reachable_labels(arcs, arc_count)
        resolved_labels.append(
            labels.filter(is_resolved).select("node", col("upstream").alias("label"))
        )
        regions = labels.filter(~is_resolved).select(
            "node", struct("upstream", "downstream").alias("region")
        )
        region_arcs = join_endpoints(
            arcs, with_shuffle_hint(regions), "node", {"src": "src", "dst": "dst"}
        )
        region_arcs = region_arcs.filter(col("src_region") == col("dst_region")).select(
            "src", "dst"
        )
        region_arcs, arc_count = materialize_with_count(
            _trim_sources_and_sinks(materialize(region_arcs))
        )
        drop_materialized(arcs)
        arcs = region_arcs
        if arc_count < 2:
            return compose_mappings([reciprocal_labels, union_all(resolved_labels)])


def add_group_stats(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return every artist with its ``group_id``, ``group_size`` and ``group_strength`` (summed over members).

    ``labels`` is a ``node, label`` mapping; a node without a row is its own label.
    """
    members = graph.nodes.join(with_shuffle_hint(labels), "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    group_ids = graph.nodes.select(
        col("node").alias("label"), col("artist_id").alias("group_id")
    )
    group_stats = (
        members.join(with_shuffle_hint(graph.degrees()), "node", "left")
        .groupBy("label")
        .agg(
            count("*").alias("group_size"),
            coalesce(F.sum("strength"), lit(0)).alias("group_strength"),
        )
        .join(with_shuffle_hint(group_ids), "label")
    )
    return skew_join(members, with_shuffle_hint(group_stats), ["label"])
