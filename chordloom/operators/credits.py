"""Extract track credits and filter them to those that count as collaborations.

A catalog's owner is paired with each artist credited on its tracks. The owner does not have to be
credited on the track, and guests on the same track are not paired with each other.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from chordloom.functions.releases import extract_guest_ids, flatten_tracks
from chordloom.operators.catalog import RELEASE_KEY_COLUMNS, deduplicate_releases
from chordloom.operators.joins import skew_join, tiled_join
from chordloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

CREDIT = [
    "owner_id",
    "release_pos",
    "medium_pos",
    "track_pos",
    "credit_pos",
    "title",
    "credited_id",
]

# An item with this many rows produces at most about 4,000 guest credits.
SMALL_ITEM = 64


def _track_summary(track: Column, with_song: bool = True) -> Column:
    fields = {
        "credited": track["artist_credit"]["artist"]["id"],
        "has_recording": coalesce(size(track["recording"]) > 0, lit(False)),
        "song_id": track["recording"]["id"] if with_song else lit(None).cast("string"),
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _explode_credits(
    catalog: DataFrame, discs_col: str, track_summary: Column
) -> DataFrame:
    """Explode ``discs_col``, an array of arrays of tracks, into one row per credit.

    ``track_summary`` is an expression over the exploded ``track`` column.
    """
    passthrough_cols = [name for name in catalog.columns if name != "media"]
    # With an inner explode, Spark would infer a filter that evaluates a derived ``discs_col`` two more times.
    media = catalog.select(
        *passthrough_cols, posexplode_outer(discs_col).alias("medium_pos", "tracks")
    )
    tracks = media.select(
        *passthrough_cols,
        "medium_pos",
        posexplode("tracks").alias("track_pos", "track")
    )
    tracks = tracks.withColumns(
        {name: track_summary[name] for name in ("credited", "has_recording", "song_id")}
    )
    credits = tracks.select(
        "*", posexplode("credited").alias("credit_pos", "credited_id")
    )
    position_cols = [
        col(name).cast("bigint") for name in ("medium_pos", "track_pos", "credit_pos")
    ]
    return credits.select(
        *passthrough_cols, *position_cols, "credited_id", "has_recording", "song_id"
    )


def flatten_credits(catalog: DataFrame) -> DataFrame:
    """Explode ``media`` into one row per track credit, preserving all other columns.

    Adds ``medium_pos``, ``track_pos``, ``credit_pos``, ``credited_id``, ``has_recording`` and
    ``song_id``. Null or empty arrays produce no rows, while a null credit keeps its row and position.
    """
    return _explode_credits(catalog, "media.tracks", _track_summary(col("track")))


def distinct_credits(
    catalog: DataFrame,
    *columns: str,
    with_songs: bool = False,
    gather: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Like ``flatten_credits``, but deduplicate the catalog and keep only the release key and given ``columns``.

    Releases are deduplicated after each track is pruned to the fields its credits need.
    A caller that already filters and shuffles the credits can pass that step as ``gather``. Its output
    is then deduplicated instead, which avoids shuffling releases. It must preserve the position columns.
    """
    discs = transform(
        "media.tracks",
        lambda disc: transform(disc, lambda track: _track_summary(track, with_songs)),
    )
    releases = catalog.select(*RELEASE_KEY_COLUMNS, *columns, discs.alias("media"))
    if gather:
        # The hash distinguishes rows that have the same release key but different tracks.
        raw_credits = _explode_credits(
            releases.withColumn("_tracks_hash", xxhash64("media")),
            "media",
            col("track"),
        )
        credits = gather(raw_credits).distinct().drop("_tracks_hash")
    else:
        credits = _explode_credits(releases.distinct(), "media", col("track"))
    return credits if with_songs else credits.drop("song_id")


def require_recording(credits: DataFrame) -> DataFrame:
    """Drop credits on tracks whose recording is null or empty."""
    return credits.filter("has_recording")


def drop_self_credits(credits: DataFrame) -> DataFrame:
    """Drop the owner's own credits and credits with a null ``credited_id``."""
    return credits.filter(col("credited_id") != col("owner_id"))


def keep_roster_credits(credits: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep the credits whose ``credited_id`` is in the roster."""
    members = roster.select(col("artist_id").alias("credited_id"))
    return skew_join(credits, members, ["credited_id"], "left_semi")


def guest_credits(catalog: DataFrame) -> DataFrame:
    """Return the credits of artists other than the owner on tracks that have a recording."""
    return drop_self_credits(require_recording(flatten_credits(catalog)))


def with_guest_list(catalog: DataFrame) -> DataFrame:
    """Replace ``media`` with ``guests``, an array of guest ids that is much cheaper to shuffle or store."""
    return catalog.withColumn(
        "guests", extract_guest_ids(col("media"), col("owner_id"))
    ).drop("media")


def with_guest_lists_per_release(pages: DataFrame) -> DataFrame:
    """Project each release in the decoded pages to its ``title`` and distinct ``guests``."""

    def project_release(release: Column) -> Column:
        guests = array_distinct(extract_guest_ids(release["media"], col("owner_id")))
        return struct(release["title"].alias("title"), guests.alias("guests"))

    return pages.withColumn("releases", transform("releases", project_release))


def listed_guests(catalog: DataFrame) -> DataFrame:
    """Like ``guest_credits``, for releases with a ``guests`` array. Emits each guest once per input row."""
    return catalog.withColumn("credited_id", explode(array_distinct("guests"))).drop(
        "guests"
    )


def distinct_guest_credits(catalog: DataFrame) -> DataFrame:
    """Like ``guest_credits``, but deduplicate releases first so that the credits can be counted."""
    return (
        deduplicate_releases(with_guest_list(catalog))
        .withColumn("credited_id", explode("guests"))
        .drop("guests")
    )


def flat_guest_credits(participants: DataFrame, roster: DataFrame) -> DataFrame:
    """Build distinct guest credits from flat data, such as authors on papers or suppliers on orders.

    ``participants`` has ``item, credited_id, is_owner``. Each owner of an item is paired with its other
    participants. Small items are aggregated and exploded; items with more than ``SMALL_ITEM`` rows
    use a tiled join to handle skew.
    """
    participants = participants.filter(col("item").isNotNull())
    large_items, large_item_count = materialize_with_count(
        participants.groupBy("item").count().filter(col("count") > SMALL_ITEM)
    )
    participants = keep_roster_credits(participants, roster)
    small_item_rows = (
        skew_join(participants, large_items, ["item"], "left_anti")
        if large_item_count
        else participants
    )
    owners = collect_set(when(col("is_owner"), col("credited_id")))
    item_members = small_item_rows.groupBy("item").agg(
        owners.alias("owners"), collect_set("credited_id").alias("cast")
    )
    credits = item_members.withColumn("owner_id", explode("owners")).withColumn(
        "credited_id", explode("cast")
    )
    credits = credits.drop("owners", "cast")
    if large_item_count:
        large_item_rows = skew_join(participants, large_items, ["item"], "left_semi")
        large_item_rows = materialize(
            large_item_rows.groupBy("item", "credited_id").agg(
                bool_or("is_owner").alias("is_owner")
            )
        )
        large_item_owners = large_item_rows.filter("is_owner").select(
            "item", col("credited_id").alias("owner_id")
        )
        credits = credits.unionByName(
            tiled_join(large_item_owners, large_item_rows.drop("is_owner"), ["item"])
        )
    return drop_self_credits(credits)


def extract_song_casts(catalog: DataFrame) -> DataFrame:
    """Return ``release_id``, ``song_id`` and the sorted artist ids (``cast``) for each track with a song id."""
    tracks = catalog.select(
        "release_id", explode(flatten_tracks(col("media"))).alias("track")
    )
    artist_ids = sort_array(
        array_distinct(array_compact("track.artist_credit.artist.id"))
    )
    songs = tracks.select(
        "release_id",
        col("track.recording")["id"].alias("song_id"),
        artist_ids.alias("cast"),
    )
    return songs.filter(col("song_id").isNotNull())


def count_credits_by_filter_stage(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the track credits remaining after each successive filter, per roster member."""
    members = roster.select("artist_id")
    credit_counts = (
        distinct_credits(catalog, "title")
        .groupBy("owner_id", "credited_id", "title")
        .agg(F.count("*").alias("credits"), count_if("has_recording").alias("recorded"))
    )
    member_flags = members.select(
        col("artist_id").alias("credited_id"), lit(True).alias("is_member")
    )
    recorded_count = col("recorded")
    is_guest = col("credited_id") != col("owner_id")
    is_roster_guest = is_guest & col("is_member")
    is_titled_roster_guest = is_roster_guest & col("title").isNotNull()
    stage_counts = {
        "credits": F.sum("credits"),
        "with_recording": F.sum(recorded_count),
        "of_others": F.sum(when(is_guest, recorded_count)),
        "in_roster": F.sum(when(is_roster_guest, recorded_count)),
        "with_title": F.sum(when(is_titled_roster_guest, recorded_count)),
        "evidence": count_if(is_titled_roster_guest & (recorded_count > 0)),
    }
    funnel = (
        skew_join(credit_counts, member_flags, ["credited_id"], "left")
        .groupBy(col("owner_id").alias("artist_id"))
        .agg(*[count.alias(name) for name, count in stage_counts.items()])
    )
    return members.join(funnel, "artist_id", "left").fillna(0, list(stage_counts))


def find_frequent_guests(catalog: DataFrame, min_share: float) -> DataFrame:
    """Return the guests that account for at least ``min_share`` of all guest credits.

    Exact counts are affordable because partial aggregation reduces each task's output to one row per guest.
    """
    counts = (
        distinct_guest_credits(catalog)
        .groupBy("credited_id")
        .agg(F.count("*").alias("credits"))
    )
    counts, metrics = materialize_with_metrics(counts, total=F.sum("credits"))
    counts = counts.withColumn("total_credits", lit(metrics["total"]).cast("bigint"))
    return counts.filter(col("credits") / col("total_credits") >= min_share)
