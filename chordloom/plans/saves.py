"""Jobs that load, audit, diff and lay out user-saved network documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col

from chordloom.functions.geometry import NODE_PADDING
from chordloom.operators import layout, saves, views
from chordloom.plans.inputs import (
    CHART_KEY,
    read_saves,
    materialize_and_quarantine,
    ingest_saves,
)
from chordloom.sources import documents
from chordloom.sources.matrices import VALID_STATUSES
from chordloom.sources.output import JobOutput, write_json_lines
from chordloom.sources.scratch import materialize
from chordloom.sources.tables import read_table


def scan_network(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert every parseable saved document to one JSON line per node, leaving values unchanged."""
    output = JobOutput(spark, output_dir)
    nodes = documents.explode_nodes(
        ingest_saves(output, input_dir).dropDuplicates(["save_id"])
    )
    records = nodes.withColumnRenamed("artist_id", "id").select(
        "save_id", "idx", *CHART_KEY, *documents.NODE_FIELDS
    )
    return write_json_lines(records, output.path("saved_nodes")).withColumnRenamed(
        "id", "artist_id"
    )


def saved_network_chords(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    padding: float = NODE_PADDING,
) -> DataFrame:
    """Lay out each chart from its latest parseable document and return its chords with names and weights."""
    output = JobOutput(spark, output_dir)
    pruned_artists = arrays_zip(
        *[col(f"artists.{field}").alias(field) for field in ("name", "colaborations")]
    )
    parsed_saves = materialize_and_quarantine(
        read_saves(spark, input_dir).withColumn("artists", pruned_artists),
        "save_id",
        output,
        "saves",
    )
    validated = materialize(
        documents.validate_saves(saves.latest_saves(parsed_saves), padding)
    )
    is_valid = col("status").isin(VALID_STATUSES)
    output.set_aside(
        "saved_charts",
        validated.filter(~is_valid).select(
            *CHART_KEY, "save_id", col("status").alias("reason")
        ),
    )
    valid_saves = validated.filter(is_valid)
    chords = layout.Diagrams.of(
        valid_saves, documents.extract_document_cells(valid_saves, CHART_KEY), CHART_KEY
    ).chords()
    return views.build_chord_tooltips(
        chords, documents.explode_nodes(valid_saves), CHART_KEY
    )


def saved_network_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each saved document is square, symmetric and consistent, as expected of a correct build."""
    return saves.audit_documents(read_saves(spark, input_dir))


def saved_network_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the weights that changed between consecutive saved versions of a network, matching nodes by id."""
    return saves.diff_consecutive_versions(read_saves(spark, input_dir))


def chart_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the nodes whose manually copied chart values differ from the chart's latest saved document."""
    nodes = documents.explode_nodes(saves.latest_saves(read_saves(spark, input_dir)))
    charts, matrix_rows = (
        read_table(spark, input_dir, name) for name in ("charts", "matrix_rows")
    )
    return saves.detect_chart_drift(nodes, charts, matrix_rows)
