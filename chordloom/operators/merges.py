"""Merge duplicate artist entries in the directory and rebuild the network's edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from chordloom.graph.components import connected_components, relabel
from chordloom.graph.core import with_reverse_arcs
from chordloom.operators.ordering import first_per_group
from chordloom.operators.ties import (
    PAIR,
    build_weighted_edges,
    unordered_pair_columns,
    filter_to_roster,
)
from chordloom.sources.scratch import materialize


def get_confirmed_duplicates(reviews: DataFrame, entries: DataFrame) -> DataFrame:
    """Return pairs of distinct entries whose latest non-null review verdict marks them as the same artist."""
    verdicts = reviews.filter(
        col("same_artist").isNotNull() & (col("a_id") != col("b_id"))
    )
    verdicts = verdicts.select(
        *unordered_pair_columns(*PAIR), "same_artist", "reviewed_at", "review_id"
    )
    latest = first_per_group(verdicts, PAIR, [desc("reviewed_at"), desc("review_id")])
    return filter_to_roster(latest.filter("same_artist").select(*PAIR), entries, PAIR)


def resolve_canonical_ids(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Map every ``artist_id`` to its ``canonical_id``, the lowest id in its connected component of ``pairs``."""
    components = connected_components(
        materialize(with_reverse_arcs(pairs.toDF("src", "dst")))
    )
    return relabel(
        entries.select("artist_id", col("artist_id").alias("canonical_id")),
        components,
        "canonical_id",
    )


def merged_edges(credits: DataFrame, canonical_ids: DataFrame) -> DataFrame:
    """Build edges from guest credits using canonical ids, so a title shared by duplicate entries counts once."""
    id_mapping = canonical_ids.filter(col("artist_id") != col("canonical_id")).select(
        "artist_id", "canonical_id"
    )
    distinct_credits = credits.select("owner_id", "credited_id", "title").distinct()
    merged = relabel(distinct_credits, id_mapping, "owner_id", "credited_id")
    return build_weighted_edges(merged.filter(col("owner_id") != col("credited_id")))
