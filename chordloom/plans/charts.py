"""Jobs for manually maintained charts: matrix validation, layout and lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit, when

from chordloom.functions.geometry import CHORD_KEY_PREFIX, pair_key
from chordloom.functions.totals import try_cast_bigint
from chordloom.operators import crossings, layout, views
from chordloom.operators.joins import skew_join
from chordloom.plans.inputs import CHART_KEY, load_chart_checks, load_valid_charts
from chordloom.sources import matrices
from chordloom.sources.output import JobOutput
from chordloom.sources.scratch import materialize
from chordloom.sources.tables import read_table

CHORD_ORDERS = {"descending": desc, "ascending": asc}


def chord_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    order: str = "descending",
) -> DataFrame:
    """Write each chart's ranked, oriented chords with their angles. Invalid charts are quarantined."""
    if order not in CHORD_ORDERS:
        raise ValueError(
            f"The order must be one of {list(CHORD_ORDERS)}, not {order!r}."
        )
    output = JobOutput(spark, output_dir)
    chords = load_valid_charts(spark, input_dir, output).chords(CHORD_ORDERS[order])
    endpoint_columns = ["source_idx", "target_idx", "source_value", "target_value"]
    return output.table(
        "chords",
        chords.select(
            *CHART_KEY, "chord_rank", *endpoint_columns, *layout.ANGLE_COLUMNS
        ),
    )


def chart_node_cards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each node's display data: its arc, label orientation and detail card."""
    output = JobOutput(spark, output_dir)
    arcs = load_valid_charts(spark, input_dir, output).node_arcs()
    return output.table(
        "node_cards",
        views.node_cards(arcs, zip_node_attributes(spark, input_dir), CHART_KEY),
    )


def scan_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert dense matrices to sparse cells with their transposed value and slot. Invalid matrices are quarantined."""
    matrix_rows = read_table(spark, input_dir, "matrix_rows")
    checks = materialize(matrices.validate_matrices(matrix_rows, CHART_KEY))
    rejects = checks.dropna(subset="fault").select(
        *CHART_KEY, col("fault").alias("reason")
    )
    JobOutput(spark, output_dir).set_aside("matrices", rejects)
    cells = layout.with_mirror_value(
        matrices.to_sparse_cells(matrix_rows, CHART_KEY), CHART_KEY
    ).filter(col("value") > 0)
    valid_cells = skew_join(cells, checks.filter(col("fault").isNull()), CHART_KEY)
    return layout.assign_cell_slots(valid_cells).select(
        *CHART_KEY, "i", "j", "value", "mirror_value", "slot", "n"
    )


def chart_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each chart's validation status, size, total weight, symmetry and scale."""
    pairs = layout.pair_mirror_cells(
        matrices.to_sparse_cells(
            read_table(spark, input_dir, "matrix_rows"), CHART_KEY
        ),
        CHART_KEY,
    )
    asymmetric_charts = pairs.filter(col("fwd.value") != col("rev.value")).select(
        *CHART_KEY, lit(True).alias("uneven")
    )
    is_symmetric = when(col("total").isNotNull(), col("uneven").isNull()).alias(
        "is_symmetric"
    )
    checks = load_chart_checks(spark, input_dir).join(
        asymmetric_charts.distinct(), CHART_KEY, "left"
    )
    return checks.select(
        *CHART_KEY,
        "status",
        "n",
        try_cast_bigint("total"),
        is_symmetric,
        "radians_per_unit",
    )


def zip_node_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Zip each chart's parallel attribute arrays into one row per node, flagging length mismatches."""
    return matrices.zip_node_attributes(read_table(spark, input_dir, "charts"))


def chord_anchors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each chord's string key and the page coordinates of its endpoints, which anchor its colour gradient."""
    chords = load_valid_charts(spark, input_dir).chords(order=None)
    for side in ("source", "target"):
        chords = views.with_interval_anchors(
            chords, f"{side}_start", f"{side}_end", f"{side}_"
        )
    chord_key = pair_key(
        col("source_idx"), col("target_idx"), prefix=CHORD_KEY_PREFIX
    ).alias("chord_key")
    anchor_columns = [
        "source_mid",
        "target_mid",
        "source_x",
        "source_y",
        "target_x",
        "target_y",
    ]
    return chords.select(
        *CHART_KEY, "source_idx", "target_idx", chord_key, *anchor_columns
    )


def incident_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the chords incident to each requested node, with a count of the other (faded) chords."""
    chords = layout.flatten_chords(
        layout.orient_pairs(load_valid_charts(spark, input_dir).pairs())
    )
    return views.find_incident_edges(
        materialize(chords), read_table(spark, input_dir, "focus_requests")
    )


def chart_node_order(
    spark: SparkSession, input_dir: str, nodes_per_task: int = crossings.NODES_PER_TASK
) -> DataFrame:
    """Reorder each chart's nodes to reduce chord crossings, and report the crossing counts before and after."""
    return crossings.reorder_nodes(load_valid_charts(spark, input_dir), nodes_per_task)
