"""Jobs that upsert new responses and reviews into stored tables. Input tables are never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, when

from chordloom.functions.releases import track_count
from chordloom.operators import merges, upserts
from chordloom.operators.credits import guest_credits
from chordloom.operators.joins import join_endpoints, union_all
from chordloom.operators.profiles import extract_profile_observations
from chordloom.operators.roster import PROFILE_COLUMNS
from chordloom.operators.ties import PAIR, build_roster_edges
from chordloom.plans.inputs import read_pages, read_searches, ingest_pages
from chordloom.sources.output import JobOutput
from chordloom.sources.scratch import materialize
from chordloom.sources.tables import read_artist_directory, read_releases, read_table


def catalog_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed pages into a copy of the stored catalogs, keeping the latest version of each release.

    Subsequent runs with the same output directory merge into the existing table.
    """
    output = JobOutput(spark, output_dir)
    stored = upserts.get_stored_versions(read_releases(spark, input_dir))
    incoming = upserts.extract_page_versions(ingest_pages(output, input_dir))
    missing_id = incoming.filter(col("release_id").isNull()).dropDuplicates(
        ["page_id", "release_pos"]
    )
    output.set_aside(
        "releases_without_id", missing_id.withColumn("reason", lit("no_id"))
    )
    table = upserts.catalog_table(output)
    updates = incoming.dropna(subset="release_id")
    merged = upserts.merge_into(
        table, stored, updates, known="known", track_count=track_count(col("media"))
    )
    action = when(~col("known"), "inserted").when(
        col("page_id").isNotNull(), "replaced"
    )
    return merged.select(
        *upserts.RELEASE_KEY,
        "title",
        "release_date",
        "track_count",
        "fetched_at",
        action.otherwise("kept").alias("action"),
    )


def artist_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert profiles from search results into a copy of the artist directory, keeping the latest per artist.

    Subsequent runs with the same output directory merge into the existing table.
    """
    directory = read_artist_directory(spark, input_dir)
    updates = materialize(extract_profile_observations(read_searches(spark, input_dir)))
    merged = upserts.merge_into(
        upserts.artist_table(JobOutput(spark, output_dir)), directory, updates
    )
    profile = struct(*PROFILE_COLUMNS)
    old_profile = col("before")
    action = (
        when(old_profile.isNull(), "inserted")
        .when(old_profile != profile, "updated")
        .otherwise("unchanged")
    )
    return merged.join(
        directory.select("artist_id", profile.alias("before")), "artist_id", "left"
    ).select(
        "artist_id",
        col("name").alias("artist_name"),
        col("type").alias("artist_type"),
        "gender",
        "country",
        "city",
        action.alias("action"),
    )


def edge_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored catalogs' edge table from landed pages and return the changed edges.

    Revision 0 of the table holds the old edges and revision 1 the changes, so a rerun replays both.
    """
    directory = read_artist_directory(spark, input_dir)
    catalog = read_releases(spark, input_dir)
    old_edges = build_roster_edges(directory, catalog).select(*PAIR, "weight")
    output = JobOutput(spark, output_dir)
    table = upserts.edge_table(output)
    incoming = upserts.extract_page_versions(read_pages(spark, input_dir)).dropna(
        subset="release_id"
    )
    deltas = upserts.compute_weight_deltas(
        upserts.get_stored_versions(catalog), incoming
    )
    changes = output.table(
        "edge_changes",
        upserts.edge_changes(table.upsert(old_edges, 0), deltas, directory),
    )
    table.upsert(changes.select(*PAIR, col("new_weight").alias("weight")), 1)
    return changes


def merge_artists(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge imported artists into the directory using the duplicate reviews; write redirects and merged edges."""

    def read_both_sources(name: str) -> list[DataFrame]:
        return [
            read_table(spark, input_dir, table) for table in (name, f"imported_{name}")
        ]

    output = JobOutput(spark, output_dir)
    artist_ids = union_all(read_both_sources("artists")).select("artist_id").distinct()
    duplicates = merges.get_confirmed_duplicates(
        read_table(spark, input_dir, "duplicate_reviews"), artist_ids
    )
    redirects = output.table(
        "artist_redirects", merges.resolve_canonical_ids(artist_ids, duplicates)
    )
    edges = merges.merged_edges(
        union_all(
            [guest_credits(catalog) for catalog in read_both_sources("releases")]
        ),
        redirects,
    )
    group_sizes = redirects.groupBy("canonical_id").agg(count("*").alias("entries"))
    edges = join_endpoints(
        edges, group_sizes, "canonical_id", {"a": "a_id", "b": "b_id"}
    )
    return output.table(
        "merged_artist_edges", edges.select(*PAIR, "a_entries", "b_entries", "weight")
    )
