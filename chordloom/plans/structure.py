"""Graph structure jobs: connected components, communities, k-cores and backbone extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_divide

from chordloom.graph import cohesion, communities, components
from chordloom.operators import neighbourhoods
from chordloom.operators.joins import join_endpoints, join_totals
from chordloom.plans.inputs import (
    load_directed_graph,
    materialize_directory_edges,
    load_undirected_graph,
)


def clustering_coefficients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each artist's triangle count and local clustering coefficient."""
    graph = load_undirected_graph(spark, input_dir)
    counts = graph.per_artist(
        graph.degrees().join(cohesion.count_triangles(graph), "node", "left")
    )
    max_triangles = col("degree") / 2 * (col("degree") - 1)
    counts = counts.select(
        "artist_id",
        "degree",
        "triangles",
        try_divide("triangles", max_triangles).alias("clustering"),
    )
    return counts.fillna(0, ["degree", "triangles", "clustering"])


def similar_artists(
    spark: SparkSession, input_dir: str, threshold: float = 0.5, min_partners: int = 5
) -> DataFrame:
    """Find all artist pairs whose collaborator sets have a Jaccard similarity of at least ``threshold``."""
    return neighbourhoods.find_similar_artists(
        materialize_directory_edges(spark, input_dir), threshold, min_partners
    )


def network_backbone(
    spark: SparkSession, input_dir: str, significance: float = 0.05
) -> DataFrame:
    """Return the edges significant for at least one endpoint (disparity filter), to keep large charts readable."""
    return neighbourhoods.extract_backbone(
        materialize_directory_edges(spark, input_dir), significance
    )


def connected_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph, each identified by its lowest artist id."""
    graph = load_undirected_graph(spark, input_dir)
    memberships = components.add_group_stats(
        graph, components.connected_components(graph.arcs)
    )
    return memberships.select(
        "artist_id",
        "group_id",
        "group_size",
        expr("group_strength div 2").alias("group_weight"),
    )


def mutual_circles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the strongly connected components of the directed host-to-guest graph."""
    graph = load_directed_graph(spark, input_dir)
    memberships = components.add_group_stats(
        graph, components.strongly_connected_components(graph)
    )
    return memberships.select(
        "artist_id",
        col("group_id").alias("circle_id"),
        col("group_size").alias("circle_size"),
    )


def core_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each artist's core number by k-core decomposition."""
    graph = load_undirected_graph(spark, input_dir)
    cores = graph.per_artist(
        graph.degrees().join(cohesion.core_decomposition(graph), "node")
    )
    return cores.fillna(0, ["degree", "core"]).select(
        "artist_id", "degree", col("core").alias("core_number")
    )


def strongest_tie_forest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the edges of the collaboration graph's maximum spanning forest."""
    graph = load_undirected_graph(spark, input_dir)
    id_lookup = graph.nodes.select("node", col("artist_id").alias("id"))
    forest = join_endpoints(
        components.maximum_spanning_forest(graph),
        id_lookup,
        "node",
        {"a": "a", "b": "b"},
    )
    return forest.select("a_id", "b_id", "weight")


def modularity_communities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect communities with the Louvain method and report the modularity of the result."""
    graph = load_undirected_graph(spark, input_dir)
    labels = communities.louvain(graph)
    memberships = components.add_group_stats(graph, labels).select(
        "artist_id",
        col("group_id").alias("community_id"),
        col("group_size").alias("community_size"),
    )
    return join_totals(memberships, communities.modularity(graph, labels), ())


def label_communities(
    spark: SparkSession, input_dir: str, iterations: int = 10
) -> DataFrame:
    """Detect communities with deterministic label propagation."""
    graph = load_undirected_graph(spark, input_dir)
    memberships = components.add_group_stats(
        graph, communities.propagate_labels(graph, iterations)
    )
    return memberships.select(
        "artist_id",
        col("group_id").alias("label"),
        col("group_size").alias("community_size"),
    )
