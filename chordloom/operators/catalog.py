"""Build per-owner release catalogs from paginated responses, then filter and aggregate them.

A catalog has one row per ``owner_id`` and ``release_pos``, with ``release_id``, ``title`` and ``media``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    sequence,
)

from chordloom.operators.joins import skew_join, union_all
from chordloom.operators.ordering import (
    first_per_group,
    collect_ordered_lists,
    top_n_per_group,
    with_row_number,
)
from chordloom.sources.responses import readable, explode_release_pages
from chordloom.sources.scratch import materialize

# Maximum number of releases per page returned by the catalog service.
PAGE_SIZE = 100

RELEASE_KEY_COLUMNS = ["owner_id", "release_pos"]
PAGE_KEY_COLUMNS = ["owner_id", "page_offset"]


def latest_page_ordering() -> list[Column]:
    return [desc("fetched_at"), desc("page_id")]


def deduplicate_releases(catalog: DataFrame) -> DataFrame:
    """Deduplicate on the release key. Steps that end in a distinct count can skip this shuffle."""
    return catalog.dropDuplicates(RELEASE_KEY_COLUMNS)


def get_latest_catalog(pages: DataFrame) -> DataFrame:
    """Return the releases from the latest readable page for each owner and offset."""
    return explode_release_pages(
        first_per_group(readable(pages), PAGE_KEY_COLUMNS, latest_page_ordering())
    )


def filter_catalog_by_roster(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the releases whose owner is in the roster."""
    return skew_join(
        catalog,
        roster.select(col("artist_id").alias("owner_id")),
        ["owner_id"],
        "left_semi",
    )


def cap_catalog(catalog: DataFrame, limit: int | None = PAGE_SIZE) -> DataFrame:
    """Keep each owner's first ``limit`` distinct releases, adding a zero-based ``page_pos``.

    If ``limit`` is None, the catalog is returned unchanged.
    """
    if limit is None:
        return catalog
    capped = top_n_per_group(
        deduplicate_releases(catalog), "page_pos", ["owner_id"], ["release_pos"], limit
    )
    return capped.withColumn("page_pos", col("page_pos") - 1)


def release_count(catalog: DataFrame) -> DataFrame:
    """Return ``number_releases`` per owner, including reissues and releases without tracks."""
    return catalog.groupBy("owner_id").agg(
        count_distinct("release_pos").alias("number_releases")
    )


def record_list(catalog: DataFrame) -> DataFrame:
    """Collect each owner's titles in catalog order as ``record_list``, keeping reissues and nulls."""
    return collect_ordered_lists(
        catalog, ["owner_id"], "release_pos", record_list=col("title")
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union separately fetched batches without deduplicating, adding the batch index as ``batch_pos``."""
    indexed_batches = [
        batch.withColumn("batch_pos", lit(index).cast("bigint"))
        for index, batch in enumerate(batches)
    ]
    return union_all(indexed_batches)


def build_fetch_log(stored_catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Return every release ever fetched, with a per-owner sequence number ``seq``.

    Batch 0 is the stored catalog. Readable pages follow in fetch order, including empty ones.
    """
    pages = readable(pages).dropDuplicates(["page_id"])
    pages = with_row_number(pages, "page_no", ["owner_id"], ["fetched_at", "page_id"])
    columns = [*RELEASE_KEY_COLUMNS, "release_id", "title"]
    fetch_log = union_batches(
        stored_catalog.select(*columns).distinct(),
        explode_release_pages(pages).select(*columns, "page_id", "page_no"),
    )
    fetch_log = fetch_log.withColumn(
        "batch_pos", col("batch_pos") + coalesce("page_no", lit(0))
    )
    return with_row_number(
        fetch_log, "seq", ["owner_id"], ["batch_pos", "release_pos"]
    ).select("owner_id", "seq", "batch_pos", "page_id", "release_id", "title")


def find_missing_pages(roster: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each roster member's page offsets that have no readable page yet, with failed attempt counts.

    Expected offsets are derived from ``catalog_size`` on the owner's latest readable page.
    Offset 0 is always expected.
    """
    pages = materialize(pages.drop("body", "releases"))
    latest_pages = first_per_group(
        readable(pages), ["owner_id"], latest_page_ordering()
    )
    owners = roster.select(col("artist_id").alias("owner_id")).distinct()
    last_release_pos = greatest(col("catalog_size") - 1, lit(0))
    expected_pages = owners.join(latest_pages, "owner_id", "left").select(
        "owner_id",
        explode(sequence(lit(0), last_release_pos, lit(PAGE_SIZE))).alias(
            "page_offset"
        ),
        col("catalog_size").alias("expected_releases"),
    )
    attempts = pages.groupBy(*PAGE_KEY_COLUMNS).agg(
        bool_or(col("fault").isNull()).alias("landed"),
        count_distinct("page_id").alias("failed_attempts"),
        F.max("fetched_at").alias("last_attempt_at"),
    )
    missing_pages = expected_pages.join(attempts, PAGE_KEY_COLUMNS, "left").filter(
        ~col("landed").eqNullSafe(True)
    )
    return missing_pages.drop("landed").fillna({"failed_attempts": 0})
