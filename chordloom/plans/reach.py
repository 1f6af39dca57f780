"""Graph analytics jobs on the collaboration network: link analysis, shortest paths and centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chordloom.graph import betweenness, closeness, paths, ranking
from chordloom.graph.core import Graph
from chordloom.operators.credits import guest_credits
from chordloom.operators.roster import select_best_hits, get_resolved_profiles
from chordloom.plans.inputs import (
    load_directed_graph,
    read_searches,
    load_undirected_graph,
)
from chordloom.sources.scratch import materialize_with_count
from chordloom.sources.tables import read_releases


def _find_strongest_person(graph: Graph) -> DataFrame:
    return paths.top_nodes_by_strength(
        graph, graph.nodes.filter(col("type") == "Person"), 1
    )


def influence_rank(
    spark: SparkSession, input_dir: str, damping: float = ranking.DAMPING
) -> DataFrame:
    """Score each artist's influence with PageRank on the directed host-to-guest graph."""
    graph = load_directed_graph(spark, input_dir)
    return graph.per_artist(ranking.page_rank(graph, damping)).select(
        "artist_id", "score"
    )


def host_guest_scores(
    spark: SparkSession, input_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each artist's HITS hub (host) and authority (guest) scores."""
    graph = load_directed_graph(spark, input_dir)
    scores = graph.per_artist(ranking.hubs_and_authorities(graph, iterations))
    return scores.select("artist_id", "host_score", "guest_score").fillna(
        0.0, ["host_score", "guest_score"]
    )


def related_artists(
    spark: SparkSession, input_dir: str, damping: float = ranking.DAMPING
) -> DataFrame:
    """Score each artist with personalised PageRank, seeded at the person with the highest weighted degree."""
    graph = load_undirected_graph(spark, input_dir)
    seed = _find_strongest_person(graph).select("node", lit(True).alias("is_focus"))
    scores = graph.per_artist(
        ranking.personalised_page_rank(graph, seed, damping).join(seed, "node", "left")
    )
    scores = scores.select("artist_id", "is_focus", "score").fillna(
        {"is_focus": False, "score": 0.0}
    )
    return scores.limit(0) if seed.isEmpty() else scores


def separation_degrees(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each artist's hop count and predecessor in a BFS from the person with the highest weighted degree."""
    graph = load_undirected_graph(spark, input_dir)
    visited = paths.breadth_first_search(
        graph.arcs, graph.arc_count, _find_strongest_person(graph)
    )
    return graph.per_artist(visited, via_id="via").select("artist_id", "hops", "via_id")


def closest_star(spark: SparkSession, input_dir: str, stars: int = 10) -> DataFrame:
    """Find each artist's nearest seed among the top ``stars`` artists by weighted degree; heavier edges are shorter."""
    graph = load_undirected_graph(spark, input_dir)
    nearest = paths.find_nearest_seed(
        graph, paths.top_nodes_by_strength(graph, graph.degrees(), stars)
    )
    return graph.per_artist(nearest, star_id="seed").select(
        "artist_id", "star_id", "distance"
    )


def snowball_rounds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each artist's discovery round and predecessor in a BFS over guest credits from all resolved artists."""
    guest_edges = (
        guest_credits(read_releases(spark, input_dir))
        .select("owner_id", "credited_id")
        .distinct()
    )
    seeds = (
        get_resolved_profiles(select_best_hits(read_searches(spark, input_dir)))
        .select(col("artist_id").alias("node"))
        .distinct()
    )
    visited = paths.breadth_first_search(
        *materialize_with_count(guest_edges.toDF("src", "dst")), seeds
    )
    return visited.select("node", "hops", "via").toDF(
        "artist_id", "round_no", "found_by"
    )


def approx_closeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each artist's two- and three-hop neighbourhood sizes and harmonic centrality."""
    graph = load_undirected_graph(spark, input_dir)
    metric_columns = ["degree", "within_two", "within_three", "harmonic"]
    return (
        graph.per_artist(closeness.estimate_neighbourhood_sizes(graph))
        .select("artist_id", *metric_columns)
        .fillna(0, metric_columns)
    )


def broker_scores(
    spark: SparkSession, input_dir: str, pairs: int = betweenness.SAMPLED_PAIRS
) -> DataFrame:
    """Estimate each artist's betweenness centrality: the fraction of shortest paths that pass through it."""
    graph = load_undirected_graph(spark, input_dir)
    scores = graph.per_artist(betweenness.estimate_betweenness(graph, pairs))
    return scores.select("artist_id", "betweenness").fillna({"betweenness": 0.0})
