"""Per-artist network analysis: top partners, ego networks, backbone edges and similar artists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit

from chordloom.functions.arrays import array_length, array_sum
from chordloom.functions.geometry import NODE_PADDING
from chordloom.operators.joins import join_endpoints
from chordloom.operators.layout import compute_node_intervals
from chordloom.operators.network import build_roster_cells, with_dense_rows
from chordloom.operators.ordering import top_n_per_group
from chordloom.operators.similarity import find_similar_sets
from chordloom.operators.ties import PAIR, to_bidirectional_edges, degrees
from chordloom.sources.scratch import materialize

_ALPHA_TOLERANCE = 1e-9


def get_top_partners(edges: DataFrame, count: int) -> DataFrame:
    """Return each artist's top ``count`` partners by weight, ranked from 1 with ties broken by lower id."""
    partners = to_bidirectional_edges(edges.select(*PAIR, "weight")).toDF(
        "artist_id", "partner_id", "weight"
    )
    return top_n_per_group(
        partners, "partner_rank", ["artist_id"], [desc("weight"), "partner_id"], count
    )


def build_ego_networks(
    edges: DataFrame, max_partners: int, padding: float = NODE_PADDING
) -> DataFrame:
    """Lay out an ego network for each artist with an edge: the artist at ``idx`` 0, then its top partners."""
    by = ["centre_id"]
    partners = get_top_partners(edges, max_partners).select(
        col("artist_id").alias("centre_id"),
        col("partner_rank").alias("idx"),
        col("partner_id").alias("artist_id"),
    )
    centres = partners.filter(col("idx") == 1).withColumns(
        {"idx": lit(0), "artist_id": col("centre_id")}
    )
    rosters = materialize(partners.unionByName(centres))
    nodes = with_dense_rows(
        rosters, build_roster_cells(rosters, edges, by), by
    ).withColumns(
        {
            "strength": array_sum("colaborations"),
            "n": array_length("colaborations"),
            "padding": lit(padding),
        }
    )
    return compute_node_intervals(nodes, by, bounded=True).select(
        "centre_id",
        "idx",
        col("artist_id").alias("member_id"),
        col("colaborations").alias("weights"),
        "strength",
        "start_angle",
        "end_angle",
    )


def extract_backbone(edges: DataFrame, significance: float) -> DataFrame:
    """Apply the disparity filter, keeping edges with a significant share of either endpoint's strength.

    ``alpha`` is the smaller of the two endpoints' p-values: the probability of a weight at least this
    large if the endpoint's strength were distributed randomly across its edges.
    """

    def compute_p_value(endpoint: str) -> Column:
        return F.pow(
            1 - col("weight") / col(f"{endpoint}_strength"),
            col(f"{endpoint}_degree") - 1,
        )

    scored = join_endpoints(
        edges, degrees(edges), "artist_id", {"a": "a_id", "b": "b_id"}
    ).select(
        *PAIR,
        "weight",
        least(compute_p_value("a"), compute_p_value("b")).alias("alpha"),
    )
    return scored.filter(significance - col("alpha") > _ALPHA_TOLERANCE)


def find_similar_artists(
    edges: DataFrame, threshold: float, min_partners: int
) -> DataFrame:
    """Return artist pairs whose partner sets meet the Jaccard ``threshold``, flagging those that share an edge."""
    members = to_bidirectional_edges(edges).select(
        col("src_id").alias("set_id"), col("dst_id").alias("item")
    )
    return (
        find_similar_sets(members, threshold, min_partners)
        .join(edges, PAIR, "left")
        .select(
            *PAIR,
            col("shared").alias("shared_partners"),
            "jaccard",
            col("weight").isNotNull().alias("connected"),
        )
    )
