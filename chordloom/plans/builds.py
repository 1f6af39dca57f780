"""End-to-end builds, from landed searches and catalog pages to networks and their diagrams.

Unreadable responses and unresolved names are quarantined and never fail a build. Full catalogs are
used unless ``limit`` is set; for example, 100 keeps only the releases in one page of API results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from chordloom.functions.geometry import NODE_PADDING, padding_fits
from chordloom.operators import layout, network, roster, views
from chordloom.operators.catalog import (
    RELEASE_KEY_COLUMNS,
    cap_catalog,
    get_latest_catalog,
)
from chordloom.operators.credits import listed_guests, with_guest_lists_per_release
from chordloom.operators.ties import build_weighted_edges
from chordloom.plans.files import chart_network_files
from chordloom.plans.inputs import (
    read_pages,
    materialize_resolved_slots,
    materialize_and_quarantine,
    materialize_rosters,
)
from chordloom.session import run_concurrently
from chordloom.sources.network_writer import write_documents, write_network
from chordloom.sources.output import JobOutput
from chordloom.sources.publishing import publish_documents
from chordloom.sources.scratch import materialize

_LINEUP = ["lineup_id"]
_DOCUMENTS = "network_documents"
_NODE_LINES = "network_nodes"


def _materialize_catalogs(
    output: JobOutput, input_dir: str, limit: int | None
) -> DataFrame:
    """Materialize the titles and guests of each latest catalog once, even if its owner is in multiple rosters.

    Nested media are reduced to guest lists in the task that parses them, so they are never stored or shuffled.
    """
    pages = materialize_and_quarantine(
        with_guest_lists_per_release(read_pages(output.spark, input_dir)),
        "page_id",
        output,
        "pages",
    )
    return materialize(
        cap_catalog(get_latest_catalog(pages), limit).select(
            *RELEASE_KEY_COLUMNS, "title", "guests"
        )
    )


def _materialize_rosters_and_catalogs(
    output: JobOutput, input_dir: str, limit: int | None
) -> list[DataFrame]:
    return run_concurrently(
        output.spark,
        lambda: materialize_rosters(
            output, materialize_resolved_slots(output, input_dir)
        ),
        lambda: _materialize_catalogs(output, input_dir, limit),
    )


def _build_lineup_nodes(rosters: DataFrame, catalogs: DataFrame) -> DataFrame:
    cells = network.build_roster_cells(
        rosters, build_weighted_edges(listed_guests(catalogs)), _LINEUP
    )
    return network.with_dense_rows(rosters, cells, _LINEUP)


def _build_combined_roster(output: JobOutput, slots: DataFrame) -> DataFrame:
    members = materialize(
        roster.index_roster(roster.get_resolved_profiles(slots), (), roster.SLOT_KEY)
    )
    output.set_aside("network_slots", roster.find_dropped_slots(slots, members))
    return members.select("idx", "artist_id", *roster.PROFILE_COLUMNS)


def _write_node_lines(
    output: JobOutput, members: DataFrame, catalogs: DataFrame
) -> DataFrame:
    cells = network.build_roster_cells(
        members, build_weighted_edges(listed_guests(catalogs))
    )
    return write_network(
        network.with_sparse_rows(members, cells), catalogs, output.path(_NODE_LINES)
    )


def network_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Write one JSON network document per lineup, with profiles, weight matrix and title lists."""
    output = JobOutput(spark, output_dir)
    rosters, catalogs = _materialize_rosters_and_catalogs(output, input_dir, limit)
    return write_documents(
        _build_lineup_nodes(rosters, catalogs),
        catalogs,
        output.path(_DOCUMENTS),
        _LINEUP,
    )


def publish_network_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Write each lineup's document to published/<lineup_id>/network.json for the front end and return a manifest."""
    output = JobOutput(spark, output_dir)
    rosters, catalogs = _materialize_rosters_and_catalogs(output, input_dir, limit)
    nodes = materialize(_build_lineup_nodes(rosters, catalogs))
    return output.table(
        "published_files",
        publish_documents(nodes, catalogs, output.path("published"), "lineup_id"),
    )


def network_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Write all lineups as a single network in JSON Lines format, one node per line with sparse weights."""
    output = JobOutput(spark, output_dir)
    members, catalogs = run_concurrently(
        spark,
        lambda: _build_combined_roster(
            output, materialize_resolved_slots(output, input_dir)
        ),
        lambda: _materialize_catalogs(output, input_dir, limit),
    )
    return _write_node_lines(output, members, catalogs).drop("record_list")


def lineup_chords(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
    padding: float = NODE_PADDING,
) -> DataFrame:
    """Write each lineup's chord diagram directly from the raw responses. Oversized lineups are quarantined."""
    output = JobOutput(spark, output_dir)
    rosters, catalogs = _materialize_rosters_and_catalogs(output, input_dir, limit)
    layout_params = rosters.groupBy(*_LINEUP).agg(
        count("*").alias("n"), lit(padding).alias("padding")
    )
    has_valid_padding = padding_fits(col("n"), col("padding"))
    cells = network.build_roster_cells(
        rosters, build_weighted_edges(listed_guests(catalogs)), _LINEUP
    )
    diagrams, _ = run_concurrently(
        spark,
        lambda: layout.Diagrams.of(
            layout_params.filter(has_valid_padding), cells, _LINEUP
        ),
        lambda: output.set_aside(
            "oversized_lineups",
            layout_params.filter(~has_valid_padding).withColumn(
                "reason", lit("bad_padding")
            ),
        ),
    )
    return output.table(
        "lineup_chords", views.build_chord_tooltips(diagrams.chords(), rosters, _LINEUP)
    )


def written_network_chords(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Write the lineup documents and the combined network, then build chord diagrams from only those files."""
    output = JobOutput(spark, output_dir)
    slots, catalogs = run_concurrently(
        spark,
        lambda: materialize_resolved_slots(output, input_dir),
        lambda: _materialize_catalogs(output, input_dir, limit),
    )
    documents_path = output.path(_DOCUMENTS)
    run_concurrently(
        spark,
        lambda: write_documents(
            _build_lineup_nodes(materialize_rosters(output, slots), catalogs),
            catalogs,
            documents_path,
            _LINEUP,
        ),
        lambda: _write_node_lines(
            output, _build_combined_roster(output, slots), catalogs
        ),
    )
    return chart_network_files(
        spark, [documents_path, output.path(_NODE_LINES)], output.folder
    )
