"""Upsert newly landed data into stored catalogs, profiles and edges.

Every merge retains the columns that determine version precedence. Merges are therefore idempotent
and order-independent.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    lead,
    lit,
    md5,
    row_number,
    struct,
    to_json,
    unhex,
    when,
)

from chordloom.operators.credits import with_guest_list
from chordloom.operators.joins import with_shuffle_hint, skew_join, union_all
from chordloom.operators.keyed_table import KeyedTable
from chordloom.operators.ordering import first_per_group
from chordloom.operators.profiles import latest_observation_order
from chordloom.operators.roster import PROFILE_COLUMNS
from chordloom.operators.ties import (
    PAIR,
    host_guest_columns,
    symmetrize,
    filter_to_roster,
)
from chordloom.sources.output import JobOutput
from chordloom.sources.responses import readable, explode_release_pages
from chordloom.sources.scratch import materialize
from chordloom.sources.tables import SCHEMAS

RELEASE_KEY = ["owner_id", "release_id"]
_VERSION_COLUMNS = [
    *RELEASE_KEY,
    "release_pos",
    "title",
    "release_date",
    "media",
    "fetched_at",
    "page_id",
]


def latest_version_order() -> list[Column]:
    """Order by latest fetch, then highest page ID (stored rows last), then lowest release position."""
    return [desc("fetched_at"), desc_nulls_last("page_id"), asc("release_pos")]


def get_stored_versions(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("page_id", lit(None).cast("bigint")).select(
        *_VERSION_COLUMNS
    )


def extract_page_versions(pages: DataFrame) -> DataFrame:
    """Extract the releases of all readable pages, including superseded ones; ``release_id`` may be null."""
    return explode_release_pages(readable(pages)).select(*_VERSION_COLUMNS)


def catalog_table(output: JobOutput) -> KeyedTable:
    """Return the merged catalog table, which holds the latest version of each release per owner."""
    schema = f"{SCHEMAS['releases']}, page_id bigint"
    return KeyedTable(
        output, "merged_catalog", schema, RELEASE_KEY, latest_version_order()
    )


def artist_table(output: JobOutput) -> KeyedTable:
    """Return the merged artist table, which holds each artist's latest profile and its source observation."""
    profile_schema = ", ".join(
        f"{name} string" for name in ("artist_id", *PROFILE_COLUMNS)
    )
    schema = (
        f"{profile_schema}, fetched_at timestamp_ntz, search_id bigint, hit_pos bigint"
    )
    return KeyedTable(
        output, "merged_artists", schema, ["artist_id"], latest_observation_order()
    )


def edge_table(output: JobOutput) -> KeyedTable:
    """Return the refreshed edge table, in which a weight of 0 marks an edge as deleted."""
    schema = "a_id string, b_id string, weight bigint"
    return KeyedTable(
        output, "refreshed_edges", schema, PAIR, deleted=col("weight") == 0
    )


def merge_into(
    table: KeyedTable,
    stored: DataFrame,
    incoming: DataFrame,
    known: str | None = None,
    **derived: Column,
) -> DataFrame:
    """Upsert ``incoming`` into a table. ``stored`` seeds a new table, and is merged along with it on later runs.

    For a new table, the top-ranked incoming row per key is written without comparing it to ``stored``:
    it cannot have been merged yet, and reads skip it if a stored row takes precedence. Later merges
    write only changed rows.

    Returns the merged table with the ``derived`` columns of ``KeyedTable.read``. If ``known`` is given, a
    boolean column of that name flags the keys present in ``stored``. It is false for keys containing a null.
    """
    is_new_table = table.next_revision() == 0
    changes = _get_changed_rows(
        table, incoming if is_new_table else union_all([incoming, stored])
    )
    if is_new_table:
        table.upsert(stored)
    table.upsert(changes)
    if not known:
        return table.read(**derived)
    if not is_new_table:
        stored_keys = stored.select(*table.key).distinct().withColumn(known, lit(True))
        return (
            table.read(**derived)
            .join(stored_keys, table.key, "left")
            .fillna({known: False})
        )
    # Revision 0 is ``stored`` and revision 1 has one row per key, so a key with multiple rows must be in ``stored``.
    merged = table.read(contested="_contested", _stored=col("revision") == 0, **derived)
    key_not_null = reduce(and_, [col(name).isNotNull() for name in table.key])
    return merged.withColumn(
        known, key_not_null & (col("_stored") | col("_contested"))
    ).drop("_stored", "_contested")


def _get_changed_rows(table: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows that supersede the table's rows as of this call, one per key.

    If two rows tie on precedence but differ in content, the incoming row wins, so corrections to stored
    rows are applied. Rows are compared by content hash, and the full rows are joined back afterwards.
    """
    # Spark infers an IS NOT NULL filter on a nullable join key, which would compute the hash a second time.
    content_hash = coalesce(
        unhex(md5(to_json(struct(*table.read().columns)))), lit(b"")
    )
    existing = table.read(content=content_hash)
    candidates = incoming.withColumn("content", content_hash)
    sort_order = [*table.precedence, *table.key]
    top_candidates = first_per_group(candidates, table.key, sort_order)
    window = Window.partitionBy(*table.key).orderBy(*table.precedence, desc("is_new"))
    incoming_ranks_first = col("is_new") & (row_number().over(window) == 1)
    content_differs = ~lead("content").over(window).eqNullSafe(col("content"))
    versions = existing.withColumn("is_new", lit(False)).unionByName(
        top_candidates.withColumn("is_new", lit(True))
    )
    changed_hashes = (
        versions.withColumn("changes", incoming_ranks_first & content_differs)
        .filter("changes")
        .select("content")
    )
    # An existing table may have few changes. Materializing lets Spark see that and drop other rows before the shuffle.
    changed_hashes = (
        with_shuffle_hint(changed_hashes)
        if table.next_revision() == 0
        else materialize(changed_hashes)
    )
    changed_rows = first_per_group(
        candidates.join(changed_hashes, "content"), ["content"], sort_order
    )
    return changed_rows.select(*existing.columns).drop("content")


def compute_weight_deltas(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the change in each pair's weight from merging ``incoming`` versions into ``stored``.

    Only catalogs that the merge can affect are exploded: those with an incoming version, and those
    that list the same release at multiple positions, which the merge deduplicates.
    """
    incoming = materialize(with_guest_list(incoming))
    duplicate_flags = stored.groupBy(*RELEASE_KEY).agg(
        (F.min("release_pos") != F.max("release_pos")).alias("twice")
    )
    affected_owners = (
        duplicate_flags.filter("twice")
        .select("owner_id")
        .union(incoming.select("owner_id"))
        .distinct()
    )
    before = materialize(
        skew_join(with_guest_list(stored), affected_owners, ["owner_id"], "left_semi")
    )
    after = first_per_group(
        before.unionByName(incoming), RELEASE_KEY, latest_version_order()
    )
    signed_versions = before.withColumn("side", lit(-1)).unionByName(
        after.withColumn("side", lit(1))
    )
    title_deltas = (
        signed_versions.dropna(subset="title")
        .withColumn("credited_id", explode("guests"))
        .groupBy(*host_guest_columns(), "title")
        .agg(when(F.min("side") == F.max("side"), F.min("side")).alias("weight"))
        .filter(col("weight").isNotNull())
    )
    return (
        symmetrize(title_deltas)
        .filter(col("weight") != 0)
        .select(*PAIR, col("weight").alias("shift"))
    )


def edge_changes(edges: DataFrame, deltas: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the change set for ``edges``, with ``old_weight``, ``new_weight`` and the ``change`` type."""
    old_weight = coalesce("weight", lit(0))
    new_weight = old_weight + col("shift")
    change_type = (
        when(old_weight == 0, "added")
        .when(new_weight == 0, "removed")
        .when(new_weight > old_weight, "raised")
        .otherwise("lowered")
    )
    return (
        filter_to_roster(deltas, roster, PAIR)
        .join(edges, PAIR, "left")
        .select(
            *PAIR,
            old_weight.alias("old_weight"),
            new_weight.alias("new_weight"),
            change_type.alias("change"),
        )
    )
