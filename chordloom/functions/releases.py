"""Expressions on a release's date and nested media."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    flatten,
    size,
    substring,
    transform,
    when,
)

from chordloom.functions.arrays import array_sum


def release_year(release_date: Column) -> Column:
    """Extract the year from a date such as ``1998-05``; null unless it starts with four digits."""
    return when(
        release_date.rlike("^[0-9]{4}"),
        substring(release_date, 1, 4).try_cast("bigint"),
    )


def flatten_tracks(media: Column) -> Column:
    """Flatten the tracks of all media into one array."""
    return flatten(array_compact(media["tracks"]))


def extract_guest_ids(media: Column, owner_id: Column) -> Column:
    """Return the artist ids credited on tracks that have a recording, excluding the owner and keeping duplicates."""
    recorded_tracks = F.filter(
        flatten_tracks(media), lambda track: size(track["recording"]) > 0
    )
    credited_ids = flatten(array_compact(recorded_tracks["artist_credit"]))["artist"][
        "id"
    ]
    return F.filter(credited_ids, lambda artist_id: artist_id != owner_id)


def track_count(media: Column) -> Column:
    return array_sum(transform(media["tracks"], array_size))


def credit_count(media: Column) -> Column:
    return array_sum(transform(flatten_tracks(media)["artist_credit"], array_size))
