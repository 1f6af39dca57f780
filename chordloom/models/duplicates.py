"""Entity resolution for the artist directory: distinguish duplicates from artists that share a name.

A name match alone is not sufficient, since most people who share a name are different people. Pairs
of entries with the same normalized name are scored on their shared match signals (``clue``) and merged
once the score reaches a threshold, unless their types or genders conflict.

Each entry is matched on two profiles: its directory record and its latest search result. An entry
credited on the same track as another entry with the same name is a distinct artist and is never merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    least,
    lit,
    md5,
    to_json,
    unhex,
    when,
    xxhash64,
)

from chordloom.functions.text import fold
from chordloom.graph.components import connected_components
from chordloom.graph.core import with_reverse_arcs
from chordloom.models.clue_pairs import score_pairs
from chordloom.operators.credits import guest_credits, extract_song_casts
from chordloom.operators.joins import join_endpoints, skew_join, union_all
from chordloom.operators.ordering import first_per_group
from chordloom.operators.profiles import latest_observation_order
from chordloom.operators.ties import (
    to_bidirectional_edges,
    build_weighted_edges,
    degrees,
)
from chordloom.sources.scratch import materialize

# Weight of each match signal: a release in both catalogs, a song that credits both entries,
# the same country and home city, a title in both catalogs, and a shared collaborator.
MATCH_WEIGHTS = {"release": 3, "song": 2, "home": 2, "title": 1, "partner": 1}
MERGE_THRESHOLD = 3
REVIEW_THRESHOLD = 2

# Collaborators above this degree are down-weighted proportionally, since sharing a hub is weak evidence.
MAX_INFORMATIVE_DEGREE = 10


def _block_by_name(profiles: DataFrame) -> DataFrame:
    """Block entries by normalized name (``alias``), keeping only names shared by multiple entries."""
    aliases = profiles.select("artist_id", fold(col("name")).alias("alias")).distinct()
    aliases = materialize(aliases).filter(col("alias") != "")
    shared_aliases = (
        aliases.groupBy("alias")
        .agg(count("*").alias("bearers"))
        .filter(col("bearers") > 1)
    )
    return materialize(skew_join(aliases, shared_aliases, ["alias"]))


def _extract_clues(
    name_blocks: DataFrame, profiles: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return match signals as ``artist_id, clue, points, mark``.

    ``mark`` is a hashed match key, equal for entries in the same name block that share a signal.
    """

    def join_name_blocks(df: DataFrame, artist_col: str = "artist_id") -> DataFrame:
        return skew_join(
            df.withColumnRenamed(artist_col, "artist_id"), name_blocks, ["artist_id"]
        )

    def build_signal(
        df: DataFrame, signal_type: str, *value_cols: str, scale: Column | float = 1.0
    ) -> DataFrame:
        match_key = unhex(
            md5(to_json(array(lit(signal_type), "alias", *value_cols)))
        ).alias("mark")
        non_empty = df.filter(forall(array(*value_cols), lambda value: value != ""))
        return non_empty.select(
            "artist_id",
            lit(signal_type).alias("clue"),
            lit(scale * MATCH_WEIGHTS[signal_type]).alias("points"),
            match_key,
        )

    track_hash = xxhash64("release_id", "song_id", "cast").alias("track")
    track_credits = extract_song_casts(catalog).select(
        "song_id", track_hash, explode("cast").alias("artist_id")
    )
    track_credits = materialize(join_name_blocks(track_credits).distinct())
    name_collisions = (
        track_credits.groupBy("track", "alias").count().filter(col("count") > 1)
    )
    excluded_artists = (
        skew_join(track_credits, name_collisions, ["track", "alias"], "left_semi")
        .select("artist_id")
        .distinct()
    )
    edges = materialize(build_weighted_edges(guest_credits(catalog)))
    neighbors = join_endpoints(
        join_name_blocks(to_bidirectional_edges(edges), "src_id"),
        degrees(edges),
        "artist_id",
        {"partner": "dst_id"},
    )
    signals = [
        build_signal(join_name_blocks(catalog, "owner_id"), "release", "release_id"),
        build_signal(track_credits, "song", "song_id"),
        build_signal(join_name_blocks(profiles), "home", "country", "city"),
        build_signal(join_name_blocks(catalog, "owner_id"), "title", "title"),
        build_signal(
            neighbors,
            "partner",
            "dst_id",
            scale=least(MAX_INFORMATIVE_DEGREE / col("partner_degree"), lit(1.0)),
        ),
    ]
    return materialize(
        skew_join(
            union_all(signals).distinct(), excluded_artists, ["artist_id"], "left_anti"
        )
    )


def _build_match_links(signals: DataFrame, directory: DataFrame) -> DataFrame:
    """Return ``src``/``dst`` pairs that share match signals, with their ``score`` and a ``merge`` flag.

    A null type or gender never counts as a conflict.
    """
    kind = array("type", when(col("type") == "Person", col("gender"))).alias("kind")
    signals_with_kind = skew_join(
        signals, directory.select("artist_id", kind), ["artist_id"]
    )
    return with_reverse_arcs(
        score_pairs(signals_with_kind, MERGE_THRESHOLD, REVIEW_THRESHOLD)
    )


def resolve_duplicates(
    directory: DataFrame, catalog: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each entry's ``canonical_id`` and ``verdict``, with the ``score`` and ``evidence`` of its best match.

    The verdict is ``duplicate``, ``doubtful`` (needs manual review), ``namesake`` or ``unique``.
    ``like_named`` is the number of other entries in the entry's largest name block.
    """
    columns = ["artist_id", "name", "country", "city"]
    latest_profiles = first_per_group(
        observations, ["artist_id"], latest_observation_order()
    )
    latest_profiles = latest_profiles.join(directory, "artist_id", "left_semi")
    profiles = materialize(
        directory.select(*columns).union(latest_profiles.select(*columns))
    )
    name_blocks = _block_by_name(profiles)
    links = _build_match_links(
        _extract_clues(name_blocks, profiles, catalog), directory
    )
    best_matches = first_per_group(
        links, ["src"], [desc("merge"), desc("score"), "dst"]
    )
    same_name_counts = name_blocks.groupBy("artist_id").agg(
        (F.max("bearers") - 1).alias("like_named")
    )
    verdict = (
        when(col("merge"), "duplicate")
        .when(col("score") >= REVIEW_THRESHOLD, "doubtful")
        .when(col("like_named") > 0, "namesake")
        .otherwise("unique")
    )
    return (
        directory.join(
            connected_components(links.filter("merge")).toDF("artist_id", "lowest"),
            "artist_id",
            "left",
        )
        .join(best_matches.withColumnRenamed("src", "artist_id"), "artist_id", "left")
        .join(same_name_counts, "artist_id", "left")
        .fillna(0, ["like_named", "score"])
        .select(
            "artist_id",
            col("name").alias("artist_name"),
            coalesce("lowest", "artist_id").alias("canonical_id"),
            verdict.alias("verdict"),
            "like_named",
            "score",
            "evidence",
        )
    )
