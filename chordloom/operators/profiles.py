"""Artist profile observations, version history and display labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, coalesce, col, desc, max_by, struct

from chordloom.operators.joins import skew_join
from chordloom.operators.ordering import (
    get_block_id,
    first_per_group,
    with_offset_value,
    with_row_number,
)
from chordloom.operators.roster import PROFILE_COLUMNS, project_profile
from chordloom.sources.responses import explode_search_hits


def latest_observation_order() -> list[Column]:
    return [desc("fetched_at"), desc("search_id"), asc("hit_pos")]


def extract_profile_observations(searches: DataFrame) -> DataFrame:
    """Return every profile with an artist id in the decoded searches, regardless of hit position."""
    observations = project_profile(explode_search_hits(searches)).filter(
        col("artist_id").isNotNull()
    )
    return observations.select(
        "artist_id", *PROFILE_COLUMNS, "fetched_at", "search_id", "hit_pos"
    )


def build_profile_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of numbered profile versions with ``valid_from`` and ``valid_to``.

    A version starts whenever the profile differs from the previous observation, so reverting to an
    earlier profile creates a new version. Timestamp ties are resolved by the highest ``search_id``.
    """
    artist_key = ["artist_id"]
    snapshots = first_per_group(
        observations, [*artist_key, "fetched_at"], latest_observation_order()
    ).select(
        *artist_key,
        col("fetched_at").alias("valid_from"),
        struct(*PROFILE_COLUMNS).alias("profile")
    )
    timeline = with_row_number(snapshots, "step", artist_key, ["valid_from"])
    timeline = with_offset_value(
        timeline, "before", col("profile"), artist_key, "step", -1
    )
    changes = timeline.filter(~col("profile").eqNullSafe(col("before"))).drop("before")
    versions = with_row_number(
        changes, "version", artist_key, ["step"], get_block_id("step"), start=1
    )
    versions = with_offset_value(
        versions, "valid_to", col("valid_from"), artist_key, "version", 1
    )
    return versions.select(
        *artist_key, "version", "profile.*", "valid_from", "valid_to"
    )


def apply_display_labels(
    df: DataFrame, labels: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Replace the values of ``fields`` with their display labels, without chaining replacements.

    Uses the latest edit with a non-null display value. Nulls and unlabeled values are left unchanged.
    """
    latest_labels = (
        labels.dropna(subset=["stored_value", "display_value"])
        .groupBy("field_name", "stored_value")
        .agg(max_by("display_value", "label_id").alias("_label"))
    )
    columns = df.columns
    for field in fields:
        field_labels = latest_labels.filter(col("field_name") == field).select(
            col("stored_value").alias(field), "_label"
        )
        df = skew_join(df, field_labels, [field], "left").withColumn(
            field, coalesce("_label", field)
        )
        df = df.select(*columns)
    return df
