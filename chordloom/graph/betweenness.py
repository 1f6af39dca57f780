"""Betweenness centrality, estimated from one random shortest path per sampled node pair.

Each pair runs a balanced bidirectional BFS, always expanding the side with fewer arcs to follow
(Borassi and Natale, 2016). The two searches meet at hubs instead of expanding them, so a pair visits
a small part of the graph. All pairs advance together, as ``pair, node`` rows with one visit per side.

The largest hubs are excluded from those searches. Each is expanded only once, by a dedicated search
shared across all pairs, and a pair's path is sampled from both those that avoid and those that use them.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    min_by,
    posexplode,
    reverse,
    sequence,
    size,
    struct,
    when,
)

from chordloom.functions.draws import lot, uniform
from chordloom.graph.core import Adjacency, Graph
from chordloom.graph.hub_routes import HubSearches
from chordloom.operators.joins import skew_join, union_all
from chordloom.operators.ordering import first_per_group, with_row_number
from chordloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# The standard error of a betweenness b is at most sqrt(b / pairs), regardless of graph size.
SAMPLED_PAIRS = 10_000

# At or above this degree, expanding a node costs more than an extra lookup that may avoid it.
HUB_DEGREE = 4096

# Maximum number of hubs that get a dedicated search. Each costs one pass over the arcs.
SHARED_HUBS = 16

_SIDES = ("out", "back")
_PLACE = ["pair", "node", "degree", "outward"]


def _sample_pairs(
    candidates: DataFrame, population_size: int, num_pairs: int
) -> DataFrame:
    """Arrange sampled nodes in a ring and pair each with the next few, so all are endpoints equally often.

    In a small graph the pairing wraps around the ring a whole number of times.
    """
    ring_size = max(min(population_size, num_pairs), 2)
    num_offsets = math.ceil(num_pairs / ring_size)
    if num_offsets >= ring_size:
        num_offsets = math.ceil(num_offsets / (ring_size - 1)) * (ring_size - 1)
    sampled = candidates.select(
        struct("node", "degree").alias("end"), uniform("artist_id").alias("draw")
    )
    # Pre-filter so that the final top-k stays small regardless of the number of tasks.
    sampled = sampled.filter(col("draw") * population_size <= 2 * ring_size + 100)
    ring = with_row_number(
        sampled.orderBy("draw", "end").limit(ring_size),
        "seat",
        (),
        ["draw", "end"],
        bounded=True,
    )
    partners = ring.withColumn(
        "gap", explode(sequence(lit(0), lit(num_offsets - 1)))
    ).select(
        (col("seat") * num_offsets + col("gap")).alias("pair"),
        col("end").alias("other_end"),
        ((col("seat") + 1 + col("gap") % (ring_size - 1)) % ring_size).alias("seat"),
    )
    return ring.join(partners, "seat").select(
        "pair", array("end", "other_end").alias("ends")
    )


def _visit_struct(age: Column, path_count: Column, sampled_path: Column) -> Column:
    """Build one side's visit state: steps since it reached the node, shortest-path count, and one such path."""
    return struct(
        age.alias("age"), path_count.alias("paths"), sampled_path.alias("trail")
    )


def _swap_by_direction(
    first: str, second: str, aliases: tuple[str, str]
) -> list[Column]:
    """Swap two columns where ``outward`` is false. Applying the swap twice restores the original order."""
    outward = col("outward")
    a = col(first)
    b = col(second)
    return [
        when(outward, a).otherwise(b).alias(aliases[0]),
        when(outward, b).otherwise(a).alias(aliases[1]),
    ]


def _select_active_frontiers(visits: DataFrame) -> DataFrame:
    """Return the visits of pairs whose searches have neither met nor run out, with the cheaper side as ``mover``.

    ``worth_probing`` flags pairs with fewer possible frontier-to-frontier arcs than the cheaper side would expand.
    """
    in_frontier = [col(side)["age"] == 0 for side in _SIDES]
    out_cost, back_cost = (
        F.sum(when(condition, col("degree"))) for condition in in_frontier
    )
    directions = visits.groupBy("pair").agg(
        when(~bool_or("met"), out_cost <= back_cost).alias("outward"),
        (
            count_if(in_frontier[0]) * count_if(in_frontier[1])
            < least(out_cost, back_cost)
        ).alias("worth_probing"),
    )
    active = skew_join(visits, directions.dropna(), ["pair"])
    return active.select(
        *_PLACE, "worth_probing", *_swap_by_direction(*_SIDES, ("mover", "waiter"))
    )


def _expand_frontiers(
    active: DataFrame, adjacency: Adjacency, arcs: DataFrame, at_hubs: bool
) -> DataFrame:
    """Return one row per arc followed by the expanding side. At hubs, look up frontier-to-frontier arcs first.

    If any exist, the pair's searches meet on them and the hub's other arcs are never followed.
    """
    frontier = active.filter(col("mover.age") == 0).select(
        "pair", "node", "outward", "mover.*"
    )
    if not at_hubs:
        return adjacency.send(frontier)
    targets = active.filter(col("worth_probing") & (col("waiter.age") == 0)).select(
        "pair", "node"
    )
    probes = frontier.withColumnRenamed("node", "src").join(targets, "pair")
    connecting_arcs = materialize(
        probes.join(arcs.withColumnRenamed("dst", "node"), ["src", "node"])
    )
    return adjacency.send(
        frontier.join(connecting_arcs, "pair", "left_anti")
    ).unionByName(connecting_arcs)


def _update_visits(active: DataFrame, steps: DataFrame) -> DataFrame:
    """Apply ``steps`` to the visits. Each side keeps two BFS levels, as an undirected arc leads no further back."""
    mover = col("mover")
    messages = steps.withColumn("lot", lot(col("paths"), "pair", "node", "src"))
    previous_visit = F.first(mover, ignorenulls=True)
    incoming_paths = F.sum("paths")
    updated_visit = when(
        previous_visit["age"] == 0, previous_visit.withField("age", lit(1))
    ).when(
        previous_visit.isNull() & incoming_paths.isNotNull(),
        _visit_struct(
            lit(0), incoming_paths, min_by(array_append("trail", col("src")), "lot")
        ),
    )
    return (
        union_all([active, messages])
        .groupBy(*_PLACE)
        .agg(
            updated_visit.alias("mover"),
            F.first("waiter", ignorenulls=True).alias("waiter"),
        )
        .dropna(how="all", subset=["mover", "waiter"])
        .select(
            "pair", "node", "degree", *_swap_by_direction("mover", "waiter", _SIDES)
        )
        .withColumn("met", col("out").isNotNull() & col("back").isNotNull())
    )


def _bidirectional_search(
    sample: DataFrame, arcs: DataFrame, arc_count: int, max_lengths: DataFrame | None
) -> DataFrame:
    """Return each pair's meeting nodes with the ``length``, the number of ``paths`` and one path's ``inner`` nodes.

    A pair that has a ``length`` in ``max_lengths`` stops after that many steps.
    """
    initial_visit = _visit_struct(lit(0), lit(1.0), array().cast("array<bigint>"))
    visits = sample.select("pair", posexplode("ends").alias("side", "end")).select(
        "pair",
        "end.*",
        *[
            when(col("side") == index, initial_visit).alias(side)
            for index, side in enumerate(_SIDES)
        ],
        lit(False).alias("met"),
    )
    meeting_nodes = []
    metrics = {"visits": 1, "at_hubs": False}
    with Adjacency(arcs, arc_count) as adjacency:
        while metrics["visits"]:
            if max_lengths is not None:
                visits = skew_join(
                    visits,
                    max_lengths.filter(col("length") <= len(meeting_nodes)),
                    ["pair"],
                    "left_anti",
                )
            active = _select_active_frontiers(visits)
            visits, metrics = materialize_with_metrics(
                _update_visits(
                    active,
                    _expand_frontiers(active, adjacency, arcs, metrics["at_hubs"]),
                ),
                visits=count("*"),
                at_hubs=bool_or(col("degree") >= HUB_DEGREE),
            )
            meeting_nodes.append(visits.filter("met"))
    path = concat("out.trail", array("node"), reverse("back.trail"))
    return union_all(meeting_nodes).select(
        "pair",
        "node",
        (size(path) - 1).alias("length"),
        (col("out.paths") * col("back.paths")).alias("paths"),
        F.slice(path, 2, size(path) - 2).alias("inner"),
    )


def _sample_path_inner_nodes(
    graph: Graph, connected_nodes: DataFrame, sample: DataFrame
) -> DataFrame:
    """Return one ``node`` row per inner node of a random shortest path for each pair."""
    hub_rows = (
        connected_nodes.filter(col("degree") >= HUB_DEGREE)
        .orderBy(desc("degree"), "node")
        .take(SHARED_HUBS)
    )
    hubs = [row["node"] for row in hub_rows]
    arcs = graph.arcs.select("src", "dst").filter(
        ~col("src").isin(hubs) & ~col("dst").isin(hubs)
    )
    arcs = materialize(
        skew_join(
            arcs, connected_nodes.select(col("node").alias("dst"), "degree"), ["dst"]
        )
    )
    path_order = ["length", lot(col("paths"), "pair", "node")]
    if not hubs:
        sampled_paths = first_per_group(
            _bidirectional_search(sample, arcs, graph.arc_count, None),
            ["pair"],
            path_order,
        )
        return sampled_paths.select(explode("inner").alias("node"))

    hub_searches = HubSearches.run(graph, hubs)
    endpoints = sample.select("pair", col("ends.node").alias("ends"))
    hub_paths = materialize(
        hub_searches.routes(endpoints).withColumn("node", col("hub"))
    )
    non_hub_paths = _bidirectional_search(
        sample,
        arcs,
        graph.arc_count,
        hub_paths.groupBy("pair").agg(F.min("length").alias("length")),
    )
    sampled_paths = materialize(
        first_per_group(union_all([non_hub_paths, hub_paths]), ["pair"], path_order)
    )
    hub_path_nodes = hub_searches.inner_nodes(
        sampled_paths.dropna(subset="hub").join(endpoints, "pair")
    )
    return sampled_paths.select(explode("inner").alias("node")).union(hub_path_nodes)


def estimate_betweenness(graph: Graph, num_pairs: int = SAMPLED_PAIRS) -> DataFrame:
    """Return an unbiased, normalised ``betweenness`` estimate for each inner node of a sampled path."""
    connected_nodes, population_size = materialize_with_count(
        graph.nodes.join(graph.degrees(), "node")
    )
    sample, sample_size = materialize_with_count(
        _sample_pairs(connected_nodes, population_size, num_pairs)
    )
    scale = math.comb(population_size, 2) / max(
        sample_size * math.comb(max(graph.node_count - 1, 0), 2), 1
    )
    return (
        _sample_path_inner_nodes(graph, connected_nodes, sample)
        .groupBy("node")
        .agg((count("*") * scale).alias("betweenness"))
    )
