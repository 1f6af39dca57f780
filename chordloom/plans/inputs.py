"""Input loading and ingestion steps shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chordloom.graph.core import Graph
from chordloom.operators.credits import guest_credits
from chordloom.operators.layout import Diagrams
from chordloom.operators.roster import (
    PROFILE_COLUMNS,
    select_best_hits,
    find_dropped_slots,
    build_lineup_rosters,
)
from chordloom.operators.ties import (
    build_weighted_edges,
    compute_directed_weights,
    get_distinct_evidence,
    build_roster_edges,
)
from chordloom.session import run_concurrently
from chordloom.sources.documents import decode_networks
from chordloom.sources.matrices import VALID_STATUSES, validate_charts, to_sparse_cells
from chordloom.sources.output import JobOutput
from chordloom.sources.responses import (
    decode_pages,
    decode_searches,
    drop_decoded_bodies,
    unreadable,
)
from chordloom.sources.scratch import materialize
from chordloom.sources.tables import (
    read_json_bodies,
    read_artist_directory,
    read_releases,
    read_table,
)

CHART_KEY = ["chart_id"]


def read_searches(spark: SparkSession, input_dir: str) -> DataFrame:
    return decode_searches(read_json_bodies(spark, input_dir, "search_responses"))


def read_pages(
    spark: SparkSession, input_dir: str, with_media: bool = True
) -> DataFrame:
    return decode_pages(read_json_bodies(spark, input_dir, "release_pages"), with_media)


def read_saves(spark: SparkSession, input_dir: str) -> DataFrame:
    return decode_networks(read_json_bodies(spark, input_dir, "saved_networks"))


def materialize_and_quarantine(
    decoded: DataFrame, id_column: str, output: JobOutput, name: str
) -> DataFrame:
    """Materialize decoded rows so they are parsed only once, and quarantine the unparseable ones."""
    materialized = materialize(drop_decoded_bodies(decoded))
    output.set_aside(f"unreadable_{name}", unreadable(materialized, id_column))
    return materialized


def ingest_searches(output: JobOutput, input_dir: str) -> DataFrame:
    return materialize_and_quarantine(
        read_searches(output.spark, input_dir), "search_id", output, "searches"
    )


def materialize_resolved_slots(output: JobOutput, input_dir: str) -> DataFrame:
    """Materialize each slot's best hit. Searches are truncated to their first hit within the parsing task."""
    searches = read_searches(output.spark, input_dir).withColumn(
        "hits", F.slice("hits", 1, 1)
    )
    materialized = materialize(drop_decoded_bodies(searches))
    slots, _ = run_concurrently(
        output.spark,
        lambda: materialize(select_best_hits(materialized)),
        lambda: output.set_aside(
            "unreadable_searches", unreadable(materialized, "search_id")
        ),
    )
    return slots


def materialize_rosters(output: JobOutput, slots: DataFrame) -> DataFrame:
    """Write each lineup's indexed roster and quarantine the slots that produced no member."""
    members = build_lineup_rosters(slots).select(
        "lineup_id", "idx", "list_pos", "artist_id", *PROFILE_COLUMNS
    )
    rosters = output.table("rosters", members)
    output.set_aside("lineup_slots", find_dropped_slots(slots, rosters))
    return rosters


def ingest_pages(output: JobOutput, input_dir: str) -> DataFrame:
    return materialize_and_quarantine(
        read_pages(output.spark, input_dir), "page_id", output, "pages"
    )


def ingest_saves(output: JobOutput, input_dir: str) -> DataFrame:
    return materialize_and_quarantine(
        read_saves(output.spark, input_dir), "save_id", output, "saves"
    )


def load_catalog_arcs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load weighted directed edges from the stored catalogs, without filtering to directory artists."""
    return compute_directed_weights(
        get_distinct_evidence(guest_credits(read_releases(spark, input_dir)))
    )


def load_catalog_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load weighted undirected edges from the stored catalogs, without filtering to directory artists."""
    return build_weighted_edges(guest_credits(read_releases(spark, input_dir)))


def materialize_directory_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Materialize the edges between directory artists, for jobs that read them more than once."""
    return materialize(
        build_roster_edges(
            read_artist_directory(spark, input_dir), read_releases(spark, input_dir)
        )
    )


def load_undirected_graph(spark: SparkSession, input_dir: str) -> Graph:
    roster = read_artist_directory(spark, input_dir).select("artist_id", "type")
    return Graph.undirected(roster, load_catalog_edges(spark, input_dir))


def load_directed_graph(spark: SparkSession, input_dir: str) -> Graph:
    return Graph.directed(
        read_artist_directory(spark, input_dir).select("artist_id"),
        load_catalog_arcs(spark, input_dir),
    )


def load_chart_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    settings = read_table(spark, input_dir, "charts").select(*CHART_KEY, "padding")
    return validate_charts(
        settings, read_table(spark, input_dir, "matrix_rows"), CHART_KEY
    )


def load_valid_charts(
    spark: SparkSession, input_dir: str, output: JobOutput | None = None
) -> Diagrams:
    """Load the manually maintained charts that pass validation. If ``output`` is given, quarantine the rest."""
    checks = load_chart_checks(spark, input_dir)
    is_valid = col("status").isin(VALID_STATUSES)
    if output:
        checks = materialize(checks)
        output.set_aside(
            "charts",
            checks.filter(~is_valid).select(*CHART_KEY, col("status").alias("reason")),
        )
    return Diagrams.of(
        checks.filter(is_valid),
        to_sparse_cells(read_table(spark, input_dir, "matrix_rows"), CHART_KEY),
        CHART_KEY,
    )
