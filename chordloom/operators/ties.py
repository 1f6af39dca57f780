"""Aggregate track credits into weighted edges.

A *directed* table has ``src_id, dst_id, weight``, where the weight is the number of distinct titles
in the host's catalog that credit the guest. An *edge* table is undirected: it has ``a_id < b_id``
and the summed weight of both directions. IDs may be of any orderable type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    md5,
    posexplode,
    size,
    stack,
    to_json,
    unhex,
    when,
)

from chordloom.operators.catalog import PAGE_SIZE, RELEASE_KEY_COLUMNS, cap_catalog
from chordloom.operators.credits import (
    distinct_credits,
    drop_self_credits,
    flatten_credits,
    guest_credits,
    require_recording,
    extract_song_casts,
)
from chordloom.operators.joins import join_endpoints, skew_join, tiled_join
from chordloom.sources.scratch import materialize, materialize_with_count

ARC = ["src_id", "dst_id"]
PAIR = ["a_id", "b_id"]
_ARC_HASHES = ["src_hash", "dst_hash"]

# Maximum credits per track for generating pairs without a join; yields about 2,000 pairs.
SMALL_CAST = 64
# Skew threshold for the credits of one guest in one catalog; about 12 MB of rows in a task.
SMALL_TIE = 50_000


def host_guest_columns() -> list[Column]:
    return [col("owner_id").alias("src_id"), col("credited_id").alias("dst_id")]


def unordered_pair_columns(
    first: str = "src_id", second: str = "dst_id"
) -> list[Column]:
    return [least(first, second).alias("a_id"), greatest(first, second).alias("b_id")]


def filter_to_roster(
    pairs: DataFrame, roster: DataFrame, id_columns: list[str]
) -> DataFrame:
    """Keep rows whose ``id_columns`` all match a roster artist. Cheapest when applied after aggregation."""
    columns = pairs.columns
    for id_column in id_columns:
        pairs = skew_join(
            pairs,
            roster.select(col("artist_id").alias(id_column)),
            [id_column],
            "left_semi",
        )
    return pairs.select(*columns)


def get_distinct_evidence(credits: DataFrame, evidence: str = "title") -> DataFrame:
    """Return the distinct non-null values of the ``evidence`` column for each host and guest.

    When deduplicating by title, ten duets on one album count once, including any reissues of the album.
    """
    return (
        credits.filter(col(evidence).isNotNull())
        .select(*host_guest_columns(), evidence)
        .distinct()
    )


def compute_directed_weights(evidence: DataFrame) -> DataFrame:
    return evidence.groupBy(*ARC).agg(count("*").alias("weight"))


def symmetrize(directed: DataFrame) -> DataFrame:
    """Sum both directions of each pair, also keeping them as ``forward`` (a hosts b) and ``backward``."""
    is_forward = col("src_id") < col("dst_id")
    return directed.groupBy(*unordered_pair_columns()).agg(
        F.sum(when(is_forward, col("weight")).otherwise(0)).alias("forward"),
        F.sum(when(~is_forward, col("weight")).otherwise(0)).alias("backward"),
        F.sum("weight").alias("weight"),
    )


def build_weighted_edges(credits: DataFrame, evidence: str = "title") -> DataFrame:
    """Build edges from guest credits in two shuffles. Each distinct ``evidence`` value adds 1 per direction."""
    return symmetrize(
        get_distinct_evidence(credits, evidence).withColumn("weight", lit(1))
    )


def build_roster_arcs(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the weighted directed edges between roster members."""
    return filter_to_roster(
        compute_directed_weights(get_distinct_evidence(guest_credits(catalog))),
        roster,
        ARC,
    )


def build_roster_edges(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the weighted undirected edges between roster members."""
    return filter_to_roster(build_weighted_edges(guest_credits(catalog)), roster, PAIR)


def label_edges(edges: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the artist name of both endpoints. The joins also drop edges with an endpoint outside the roster."""
    labeled = join_endpoints(
        edges,
        roster.select("artist_id", "name"),
        "artist_id",
        {"a": "a_id", "b": "b_id"},
    )
    return labeled.select(*PAIR, "a_name", "b_name", "weight")


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``src_id, dst_id`` plus its other columns, in a single scan."""
    endpoints = stack(lit(2), "a_id", "b_id", "b_id", "a_id").alias(*ARC)
    return edges.select(
        endpoints, *[name for name in edges.columns if name not in PAIR]
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Compute ``degree`` (edge count) and ``strength`` (total edge weight) for every artist with an edge."""
    return (
        to_bidirectional_edges(edges)
        .groupBy(col("src_id").alias("artist_id"))
        .agg(count("*").alias("degree"), F.sum("weight").alias("strength"))
    )


def with_degrees(roster: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``degree`` and ``strength`` to a roster; both are 0 for isolated artists."""
    return roster.join(degrees(edges), "artist_id", "left").fillna(
        0, ["degree", "strength"]
    )


def compute_reciprocity(edges: DataFrame) -> DataFrame:
    """Return each positive-weight directed edge with its reverse weight and share of the host's outgoing weight."""
    is_forward = col("src_id") < col("dst_id")
    arcs = to_bidirectional_edges(edges).select(
        *ARC,
        when(is_forward, col("forward")).otherwise(col("backward")).alias("weight"),
        when(is_forward, col("backward"))
        .otherwise(col("forward"))
        .alias("reverse_weight"),
    )
    arcs = arcs.filter(col("weight") > 0)
    host_totals = arcs.groupBy("src_id").agg(F.sum("weight").alias("hosted"))
    return skew_join(arcs, host_totals, ["src_id"]).select(
        *arcs.columns,
        (col("reverse_weight") > 0).alias("mutual"),
        (col("weight") / col("hosted")).alias("share"),
    )


def count_evidence_mentions(credits: DataFrame) -> DataFrame:
    """Count the credits and distinct releases per host, guest and title."""
    return (
        credits.filter(col("title").isNotNull())
        .groupBy(*host_guest_columns(), "title")
        .agg(
            count("*").alias("mentions"),
            count_distinct("release_pos").alias("release_count"),
        )
    )


def _key_credits_by_pair(credits: DataFrame) -> DataFrame:
    """Key guest credits by unordered pair, adding the ``a_hosts`` direction flag and host and guest hashes."""
    other_columns = credits.drop("owner_id", "credited_id", "has_recording").columns
    guests = drop_self_credits(require_recording(credits)).select(
        *host_guest_columns(), *other_columns
    )
    hashes = [
        F.hash(id_column).alias(name) for id_column, name in zip(ARC, _ARC_HASHES)
    ]
    return guests.select(
        *unordered_pair_columns(),
        (col("src_id") < col("dst_id")).alias("a_hosts"),
        *hashes,
        *other_columns,
    )


def compute_alternative_weights(catalog: DataFrame) -> DataFrame:
    """Compute each pair's weight by distinct titles, releases and songs, and by raw credit count.

    Credits are shuffled once, by pair, so a single task deduplicates them and computes all four counts.
    A first pass detects skewed host-guest keys, whose credits are partitioned by value across all tasks.
    That pass shuffles only hashes, so a collision may flag a small key as skewed; both paths are exact.
    """
    evidence_columns = {
        "by_title": "title",
        "by_release": "release_id",
        "by_song": "song_id",
    }
    direction_key = [*PAIR, "a_hosts"]
    mention_count = count("*").alias("by_mention")
    key_counts = (
        _key_credits_by_pair(flatten_credits(catalog)).groupBy(*_ARC_HASHES).count()
    )
    skewed_keys, skewed_key_count = materialize_with_count(
        key_counts.filter(col("count") > SMALL_TIE)
    )

    def repartition_by_pair(credits: DataFrame) -> DataFrame:
        guests = _key_credits_by_pair(credits)
        if skewed_key_count:
            guests = skew_join(guests, skewed_keys, _ARC_HASHES, "left_anti")
        return guests.drop(*_ARC_HASHES).repartition(*PAIR)

    unskewed_credits = distinct_credits(
        catalog, "release_id", "title", with_songs=True, gather=repartition_by_pair
    )
    # Multiple ``count_distinct`` aggregates would expand each row once per aggregate and add another shuffle.
    distinct_counts = [
        size(collect_set(column)).alias(name)
        for name, column in evidence_columns.items()
    ]
    directed = unskewed_credits.groupBy(*direction_key).agg(
        *distinct_counts, mention_count
    )
    if skewed_key_count:
        skewed_catalog = skew_join(
            catalog.withColumn("src_hash", F.hash("owner_id")),
            skewed_keys,
            ["src_hash"],
            "left_semi",
        )
        skewed_credits = _key_credits_by_pair(
            distinct_credits(skewed_catalog, "release_id", "title", with_songs=True)
        )
        skewed_credits = skew_join(
            skewed_credits, skewed_keys, _ARC_HASHES, "left_semi"
        )
        distinct_counts = [
            count_distinct(column).alias(name)
            for name, column in evidence_columns.items()
        ]
        directed = directed.unionByName(
            skewed_credits.groupBy(*direction_key).agg(*distinct_counts, mention_count)
        )
    return directed.groupBy(*PAIR).agg(
        *[F.sum(name).alias(name) for name in (*evidence_columns, "by_mention")]
    )


def compute_page_limit_losses(catalog: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Compare each edge's weight over full catalogs with its weight over their first ``limit`` releases.

    Tracks are exploded only once: a title is on the first page if its first qualifying release is.
    """
    evidence = (
        guest_credits(catalog.filter(col("title").isNotNull()))
        .groupBy("owner_id", "credited_id", "title")
        .agg(F.min("release_pos").alias("release_pos"))
    )
    first_page_weight = count("page_pos")
    full_weight = count("*")
    return (
        evidence.join(
            cap_catalog(catalog.select(*RELEASE_KEY_COLUMNS), limit),
            RELEASE_KEY_COLUMNS,
            "left",
        )
        .groupBy(*unordered_pair_columns("owner_id", "credited_id"))
        .agg(
            first_page_weight.alias("first_page_weight"),
            full_weight.alias("full_weight"),
            (full_weight - first_page_weight).alias("lost_weight"),
        )
    )


def _build_large_cast_pairs(roster: DataFrame, casts: DataFrame) -> DataFrame:
    track_key = ["release_id", "song_id", "cast_key"]
    keyed_casts = casts.withColumn("cast_key", unhex(md5(to_json("cast"))))
    track_artists = keyed_casts.select(
        *track_key, explode("cast").alias("a_id")
    ).distinct()
    track_artists = materialize(filter_to_roster(track_artists, roster, ["a_id"]))
    pairs = tiled_join(
        track_artists, track_artists.withColumnRenamed("a_id", "b_id"), track_key
    )
    return pairs.filter(col("a_id") < col("b_id")).drop("cast_key")


def build_co_credit_edges(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return pairs of roster members credited on the same track, with distinct song and release counts.

    Every pair on a track has to be generated, since the pairs are the output. Small casts are exploded
    in place, while large casts use a tiled self-join to distribute the work across tasks.
    """
    cast_size = size("cast")
    casts, large_cast_count = materialize_with_count(
        extract_song_casts(catalog).filter(cast_size > 1), cast_size > SMALL_CAST
    )
    exploded_casts = casts.filter(cast_size <= SMALL_CAST).select(
        "*", posexplode("cast").alias("place", "a_id")
    )
    partner_id = explode(F.slice("cast", col("place") + 2, cast_size)).alias("b_id")
    pairs = exploded_casts.select("release_id", "song_id", "a_id", partner_id)
    if large_cast_count:
        pairs = pairs.unionByName(
            _build_large_cast_pairs(roster, casts.filter(cast_size > SMALL_CAST))
        )
    distinct_counts = [
        count_distinct("song_id").alias("songs"),
        count_distinct("release_id").alias("release_count"),
    ]
    return filter_to_roster(pairs.groupBy(*PAIR).agg(*distinct_counts), roster, PAIR)
