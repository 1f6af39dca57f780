"""Jobs that build and aggregate weighted collaboration edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chordloom.operators import layout, neighbourhoods, summaries, ties
from chordloom.operators.catalog import PAGE_SIZE, cap_catalog
from chordloom.operators.credits import (
    flat_guest_credits,
    guest_credits,
    distinct_guest_credits,
)
from chordloom.operators.joins import join_endpoints
from chordloom.operators.roster import classify_entity
from chordloom.plans.inputs import load_catalog_arcs, materialize_directory_edges
from chordloom.sources.output import JobOutput
from chordloom.sources.tables import read_artist_directory, read_releases, read_table

PERCENTILES = (25, 50, 75, 90, 99, 100)

# A supplier with one of these line numbers in an order is treated as an owner of that order.
LEADING_LINES = [1, 2]


def collaboration_edges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Write the weighted collaboration edges for the whole directory, with artist names.

    The weight counts the distinct release titles in either artist's catalog that credit the other.
    Full catalogs are used unless ``limit`` restricts each one to its first releases.
    """
    credits = guest_credits(cap_catalog(read_releases(spark, input_dir), limit))
    edges = ties.label_edges(
        ties.build_weighted_edges(credits), read_artist_directory(spark, input_dir)
    )
    return JobOutput(spark, output_dir).table("edges", edges)


def first_page_edges(
    spark: SparkSession, input_dir: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Compute edge weights from each artist's first page of releases, and the weight lost to truncation."""
    losses = ties.compute_page_limit_losses(read_releases(spark, input_dir), limit)
    return ties.filter_to_roster(
        losses, read_artist_directory(spark, input_dir), ties.PAIR
    )


def supplier_collaboration_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build collaboration edges from TPC-H data: suppliers as artists, orders as releases, line items as credits."""
    suppliers = read_table(spark, input_dir, "supplier").toDF("artist_id", "name")
    supplier_credits = read_table(spark, input_dir, "lineitem").select(
        col("l_orderkey").alias("item"),
        col("l_suppkey").alias("credited_id"),
        col("l_linenumber").isin(LEADING_LINES).alias("is_owner"),
    )
    evidence = flat_guest_credits(supplier_credits, suppliers).select(
        *ties.host_guest_columns(), lit(1).alias("weight")
    )
    return ties.label_edges(ties.symmetrize(evidence), suppliers)


def evidence_mentions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the guest's credits per title for each host-guest pair."""
    mentions = ties.count_evidence_mentions(
        distinct_guest_credits(read_releases(spark, input_dir))
    )
    return ties.filter_to_roster(
        mentions, read_artist_directory(spark, input_dir), ties.ARC
    )


def directed_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each directed host-to-guest edge with its reciprocity and its share of the host's weight."""
    return ties.compute_reciprocity(materialize_directory_edges(spark, input_dir))


def weights_by_evidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute alternative weights for each edge by counting titles, releases, songs and raw credits."""
    weights = ties.compute_alternative_weights(read_releases(spark, input_dir))
    return ties.filter_to_roster(
        weights, read_artist_directory(spark, input_dir), ties.PAIR
    )


def shared_track_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build edges between artists credited on the same song, regardless of who owns the release."""
    return ties.build_co_credit_edges(
        read_artist_directory(spark, input_dir), read_releases(spark, input_dir)
    )


def top_pairs(spark: SparkSession, input_dir: str, limit: int = 100) -> DataFrame:
    """Return the network's top artist pairs by weight; the source is the artist with the higher outgoing weight."""
    directory = read_artist_directory(spark, input_dir).select("artist_id", "name")
    cells = ties.build_roster_arcs(directory, read_releases(spark, input_dir)).toDF(
        "i", "j", "value"
    )
    pairs = layout.flatten_chords(
        layout.rank_pairs(
            layout.orient_pairs(layout.pair_mirror_cells(cells)), limit=limit
        )
    )
    named_pairs = join_endpoints(
        pairs, directory, "artist_id", {"source": "source_idx", "target": "target_idx"}
    )
    return (
        named_pairs.orderBy("chord_rank")
        .limit(limit)
        .select(
            col("chord_rank").alias("pair_rank"),
            col("source_idx").alias("source_id"),
            col("target_idx").alias("target_id"),
            "source_name",
            "target_name",
            "source_value",
            "target_value",
            ((col("source_value") + col("target_value")) / 2).alias("mean_value"),
        )
    )


def top_collaborators(spark: SparkSession, input_dir: str, count: int = 5) -> DataFrame:
    """Return each artist's top collaborators by weight, with each one's share of the artist's strength."""
    edges = materialize_directory_edges(spark, input_dir)
    names = read_artist_directory(spark, input_dir).select("artist_id", "name")
    top_partners = neighbourhoods.get_top_partners(edges, count).join(
        ties.degrees(edges), "artist_id"
    )
    share = (col("weight") / col("strength")).alias("share")
    named_partners = join_endpoints(
        top_partners, names, "artist_id", {"partner": "partner_id"}
    )
    return named_partners.select(
        "artist_id", "partner_rank", "partner_id", "partner_name", "weight", share
    )


def crawl_frontier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the credited artists missing from the directory by the edge weight they would add."""
    return summaries.rank_missing_guests(
        load_catalog_arcs(spark, input_dir), read_artist_directory(spark, input_dir)
    )


def gender_mixing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate edge weight by host and guest gender, with the lift over random mixing."""
    classified_artists = classify_entity(
        read_artist_directory(spark, input_dir)
    ).fillna({"gender": "unknown"})
    return summaries.with_lift(
        summaries.aggregate_flows_by_attribute(
            load_catalog_arcs(spark, input_dir), classified_artists, "gender"
        ),
        "gender",
    )


def collaboration_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute network growth by release year."""
    return summaries.compute_yearly_growth(
        read_artist_directory(spark, input_dir), read_releases(spark, input_dir)
    )


def network_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the size, density, reciprocity and mixing of the whole network in one row."""
    return summaries.summarize_network(
        read_artist_directory(spark, input_dir),
        materialize_directory_edges(spark, input_dir),
    )


def approx_weight_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of edge weight, degree and strength, for choosing chart thresholds."""
    edges = materialize_directory_edges(spark, input_dir)
    return summaries.estimate_weight_quantiles(
        read_artist_directory(spark, input_dir), edges, PERCENTILES
    )
