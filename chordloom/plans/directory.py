"""Artist directory jobs: name matching, display profiles and profile history."""

from pyspark.sql import DataFrame, SparkSession

from chordloom.operators import names, profiles, roster
from chordloom.plans.inputs import read_searches
from chordloom.sources.output import JobOutput
from chordloom.sources.tables import read_artist_directory, read_table


def match_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the directory entries matching each search query, ignoring case and accents."""
    return names.match_names(
        read_table(spark, input_dir, "search_responses"),
        read_artist_directory(spark, input_dir),
    )


def fuzzy_name_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the closest directory entry for each search query, within an edit distance of two."""
    return names.find_nearest_names(
        read_table(spark, input_dir, "search_responses"),
        read_artist_directory(spark, input_dir),
    )


def display_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return artist profiles for charts, classified by type and with stored values mapped to display labels."""
    classified = roster.classify_entity(read_artist_directory(spark, input_dir))
    return profiles.apply_display_labels(
        classified,
        read_table(spark, input_dir, "display_labels"),
        roster.PROFILE_COLUMNS,
    )


def profile_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each artist's profile history (SCD Type 2), derived from search responses."""
    versions = profiles.build_profile_history(
        profiles.extract_profile_observations(read_searches(spark, input_dir))
    )
    columns = [
        "artist_id",
        "version",
        "name",
        "type",
        "gender",
        "country",
        "city",
        "valid_from",
        "valid_to",
    ]
    return JobOutput(spark, output_dir).table(
        "profile_history", versions.select(*columns)
    )
