"""Infer an artist's country from its neighbours in the artist network.

All counts are leave-one-out, so a prediction never depends on the artist's own country. It can
therefore be used to check a known country, and accuracy on known countries is free of label leakage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    min_by,
    struct,
    transform,
    try_divide,
)

from chordloom.operators.joins import join_endpoints, skew_join, join_totals
from chordloom.operators.ties import to_bidirectional_edges
from chordloom.sources.scratch import materialize

# Each neighbour casts one vote for its own country, and splits TWO_HOP_VOTE_WEIGHT votes among the
# countries that account for at least 1 / TYPICAL_ONE_IN of its other neighbours.
TWO_HOP_VOTE_WEIGHT = 2.0
TYPICAL_ONE_IN = 8

_VOTE_DECIMAL_TYPE = "decimal(18, 6)"


def _collect_votes(artists: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``artist_id, country, votes`` rows from one-hop and two-hop neighbours."""
    endpoint_columns = {"src": "src_id", "dst": "dst_id"}
    enriched_edges = materialize(
        join_endpoints(
            to_bidirectional_edges(edges.select("a_id", "b_id")),
            artists,
            "artist_id",
            endpoint_columns,
        )
    )
    neighbour_counts = (
        enriched_edges.dropna(subset="dst_country")
        .groupBy("src_id", col("dst_country").alias("country"))
        .agg(count("*").alias("partners"))
    )
    neighbour_counts = materialize(neighbour_counts)
    known_totals = neighbour_counts.groupBy("src_id").agg(
        F.sum("partners").alias("known")
    )
    frequent_countries = skew_join(neighbour_counts, known_totals, ["src_id"]).filter(
        col("partners") * TYPICAL_ONE_IN >= col("known") - 1
    )
    count_excl_self = col("partners") - col("country").eqNullSafe(
        col("dst_country")
    ).cast("int")
    total_excl_self = col("known") - col("dst_country").isNotNull().cast("int")
    two_hop_votes = (
        skew_join(enriched_edges, frequent_countries, ["src_id"])
        .filter(
            (count_excl_self > 0)
            & (count_excl_self * TYPICAL_ONE_IN >= total_excl_self)
        )
        .select(
            "dst_id",
            "country",
            (TWO_HOP_VOTE_WEIGHT * count_excl_self / (total_excl_self + 1)).cast(
                _VOTE_DECIMAL_TYPE
            ),
        )
    )
    one_hop_votes = neighbour_counts.withColumn(
        "partners", col("partners").cast(_VOTE_DECIMAL_TYPE)
    )
    return one_hop_votes.union(two_hop_votes).toDF("artist_id", "country", "votes")


def _add_fallback_country(artists: DataFrame) -> DataFrame:
    """Add the most common country among all other artists, and its share, as a fallback for artists with no votes."""
    negated_counts = (
        artists.dropna(subset="country")
        .groupBy("country")
        .agg((-count("*")).alias("rarity"))
    )
    top_countries = negated_counts.orderBy("rarity", "country").limit(2)
    top_countries = top_countries.agg(
        collect_list(struct("rarity", "country")).alias("leaders")
    )
    with_totals = join_totals(
        join_totals(artists, top_countries, ()),
        artists.agg(count("country").alias("known")),
        (),
    )

    def exclude_self(entry):
        return entry.withField(
            "rarity",
            entry["rarity"] + entry["country"].eqNullSafe(col("country")).cast("int"),
        )

    most_common = array_min(
        F.filter(transform("leaders", exclude_self), lambda entry: entry["rarity"] < 0)
    )
    share = try_divide(
        -most_common["rarity"], col("known") - col("country").isNotNull().cast("int")
    )
    return with_totals.select(
        *artists.columns,
        most_common["country"].alias("commonest"),
        share.alias("commonest_share")
    )


def predict_countries(artists: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each artist's ``known_country``, ``predicted_country`` and prediction ``confidence``."""
    artists = artists.select("artist_id", "country")
    vote_totals = (
        _collect_votes(artists, edges)
        .groupBy("artist_id", "country")
        .agg(F.sum("votes").alias("votes"))
    )
    winners = vote_totals.groupBy("artist_id").agg(
        min_by("country", struct(-col("votes"), "country")).alias("winner"),
        (F.max("votes").cast("double") / (F.sum("votes").cast("double") + 1)).alias(
            "winning_share"
        ),
    )
    return (
        _add_fallback_country(artists)
        .join(winners, "artist_id", "left")
        .select(
            "artist_id",
            col("country").alias("known_country"),
            coalesce("winner", "commonest").alias("predicted_country"),
            coalesce("winning_share", "commonest_share", lit(0.0)).alias("confidence"),
        )
    )


def country_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the accuracy on known countries and the majority-class baseline."""
    correct_count = count_if(col("predicted_country") == col("known_country"))
    by_country = predictions.dropna(subset="known_country").groupBy("known_country")
    return by_country.agg(
        count("*").alias("artists"), correct_count.alias("right")
    ).agg(
        coalesce(F.sum("artists"), lit(0)).alias("known_countries"),
        (F.sum("right") / F.sum("artists")).alias("accuracy"),
        (F.max("artists") / F.sum("artists")).alias("most_common_share"),
    )
