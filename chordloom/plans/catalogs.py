"""Jobs that process the releases, titles and track credits of the stored catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from chordloom.operators import catalog, credits, names, network, similarity, summaries
from chordloom.operators.roster import NOT_APPLICABLE
from chordloom.sources.output import JobOutput
from chordloom.sources.tables import read_artist_directory, read_releases


def flatten_credits(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the catalogs and write one row per track credit."""
    flat_credits = credits.distinct_credits(read_releases(spark, input_dir), "title")
    return JobOutput(spark, output_dir).table(
        "credits", flat_credits.select(*credits.CREDIT, "has_recording")
    )


def credit_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each artist's track credits remaining after each filter stage of the edge weight calculation."""
    return credits.count_credits_by_filter_stage(
        read_artist_directory(spark, input_dir), read_releases(spark, input_dir)
    )


def record_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each artist's release titles in catalog order, with total and distinct counts."""
    artists = read_artist_directory(spark, input_dir).select("artist_id")
    releases = catalog.filter_catalog_by_roster(
        artists, read_releases(spark, input_dir)
    )
    releases_by_owner = releases.groupBy(col("owner_id").alias("artist_id"))
    distinct_title_counts = releases_by_owner.agg(
        count_distinct("title").alias("distinct_titles")
    )
    enriched_artists = network.enrich_nodes(artists, catalog.record_list(releases))
    return enriched_artists.join(distinct_title_counts, "artist_id", "left").fillna(
        {"distinct_titles": 0}
    )


def cap_catalog(
    spark: SparkSession, input_dir: str, limit: int = catalog.PAGE_SIZE
) -> DataFrame:
    """Return each owner's first ``limit`` releases, matching one page of catalog API results."""
    releases = read_releases(spark, input_dir).select(
        *catalog.RELEASE_KEY_COLUMNS, "release_id", "title"
    )
    catalog_sizes = catalog.release_count(releases).withColumnRenamed(
        "number_releases", "catalog_size"
    )
    capped_releases = catalog.cap_catalog(releases, limit).join(
        catalog_sizes, "owner_id"
    )
    return capped_releases.select(
        "owner_id", "page_pos", "release_pos", "release_id", "title", "catalog_size"
    )


def title_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find titles within a catalog that differ only in case, accents or whitespace, which inflates edge weights."""
    return names.find_title_variants(read_releases(spark, input_dir))


def near_duplicate_releases(
    spark: SparkSession, input_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find all pairs of near-duplicate releases (reissues) by Jaccard similarity of their songs, ignoring titles."""
    songs = credits.extract_song_casts(read_releases(spark, input_dir)).select(
        "release_id", "song_id"
    )
    # Co-locate each release's songs so the repeated release_id compresses well in later shuffles and files.
    songs = songs.repartition("release_id").distinct()
    pairs = similarity.find_similar_sets(songs.toDF("set_id", "item"), threshold)
    return pairs.toDF("a_release_id", "b_release_id", "shared_songs", "jaccard")


def frequent_credits(
    spark: SparkSession, input_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the heavy hitters: guests who each account for at least ``min_share`` of all guest credits."""
    frequent_guests = credits.find_frequent_guests(
        read_releases(spark, input_dir), min_share
    )
    return frequent_guests.withColumnRenamed("credits", "estimated_credits")


def approx_guest_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct guests and titles in each country's catalogs."""
    owners = read_artist_directory(spark, input_dir).fillna({"country": NOT_APPLICABLE})
    return summaries.estimate_catalog_reach(owners, read_releases(spark, input_dir))
