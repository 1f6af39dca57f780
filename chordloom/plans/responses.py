"""Jobs on raw API responses: parsing, name resolution and detection of invalid or missing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chordloom.functions.arrays import array_length
from chordloom.functions.releases import credit_count, track_count
from chordloom.operators import catalog, quarantine, roster
from chordloom.plans.inputs import (
    read_pages,
    read_searches,
    materialize_resolved_slots,
    ingest_searches,
    materialize_rosters,
)
from chordloom.session import run_concurrently
from chordloom.sources import responses
from chordloom.sources.output import JobOutput
from chordloom.sources.tables import read_releases, read_table


def scan_search_hits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per hit of each parseable search, with its position in the search results."""
    searches = ingest_searches(JobOutput(spark, output_dir), input_dir).dropDuplicates(
        ["search_id"]
    )
    hits = roster.project_profile(responses.explode_search_hits(searches))
    profile_columns = [
        "artist_id",
        "name",
        "type",
        "gender",
        "country",
        "city",
        "score",
    ]
    return hits.select(
        "search_id", "hit_pos", *roster.SLOT_KEY, "query_text", *profile_columns
    )


def scan_release_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the releases of all parseable pages with nested media; return their media, track and credit counts."""
    output = JobOutput(spark, output_dir)
    pages = responses.readable(
        responses.decode_pages(read_table(spark, input_dir, "release_pages").distinct())
    )
    # Re-parsing the bodies without media to find errors is cheaper than writing the media twice.
    invalid_pages = responses.unreadable(
        read_pages(spark, input_dir, with_media=False), "page_id"
    )
    releases, _ = run_concurrently(
        spark,
        lambda: output.table("page_releases", responses.explode_release_pages(pages)),
        lambda: output.set_aside("unreadable_pages", invalid_pages),
    )
    media = col("media")
    return releases.select(
        "page_id",
        "release_pos",
        "owner_id",
        "release_id",
        "title",
        "release_date",
        array_length(media).alias("media_count"),
        track_count(media).alias("track_count"),
        credit_count(media).alias("credit_count"),
    )


def resolve_rosters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each lineup's searched names to an indexed roster of profiles, and quarantine dropped slots."""
    output = JobOutput(spark, output_dir)
    return materialize_rosters(output, materialize_resolved_slots(output, input_dir))


def response_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid or incomplete responses to the quarantine table, with the raw body and failure reason."""
    invalid_responses = quarantine.find_invalid_responses(
        read_searches(spark, input_dir), read_pages(spark, input_dir)
    )
    return (
        JobOutput(spark, output_dir).table("quarantine", invalid_responses).drop("body")
    )


def missing_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the pages that still need to be fetched to complete each resolved artist's catalog."""
    members = roster.get_resolved_profiles(
        roster.select_best_hits(read_searches(spark, input_dir))
    )
    return catalog.find_missing_pages(
        members, read_pages(spark, input_dir, with_media=False)
    )


def union_fetches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union each owner's stored releases and fetched pages into one ordered log, without deduplicating."""
    return catalog.build_fetch_log(
        read_releases(spark, input_dir), read_pages(spark, input_dir, with_media=False)
    )
