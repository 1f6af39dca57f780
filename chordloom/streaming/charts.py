"""Live tables for chart pages: node layouts of saved networks and responses to node requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, struct

from chordloom.functions.arrays import collect_in_order
from chordloom.functions.geometry import NODE_PADDING
from chordloom.operators.keyed_table import KeyedTable
from chordloom.operators.ordering import first_per_group
from chordloom.operators.saves import latest_save_order
from chordloom.operators.views import resolve_node_requests, compute_document_arcs
from chordloom.sources.documents import validate_saves, decode_networks
from chordloom.sources.output import JobOutput
from chordloom.sources.responses import drop_decoded_bodies
from chordloom.sources.scratch import materialize
from chordloom.streaming.live import (
    LiveTable,
    create_batch_writer,
    read_batches,
    quarantine_new_rejects,
)

_SAVE_COLUMNS = ["chart_id", "save_id", "saved_at"]
_LAYOUT_SCHEMA = """chart_id bigint, save_id bigint, saved_at timestamp_ntz, nodes array<struct<
    idx: bigint, name: string, strength: bigint, start_angle: double, end_angle: double>>"""


def live_chart_nodes(
    saves: DataFrame, output: JobOutput, padding: float = NODE_PADDING
) -> LiveTable:
    """Maintain the node layout of each chart's latest valid save, and quarantine invalid saves.

    Each chart is stored as one row, so a new save replaces all of its nodes atomically. Rows stay
    small because the node count is bounded by the number of padding gaps that fit in a circle.
    """
    table = KeyedTable(
        output, "live_chart_nodes", _LAYOUT_SCHEMA, ["chart_id"], latest_save_order()
    )
    validated = validate_saves(drop_decoded_bodies(decode_networks(saves)), padding)
    is_valid = col("status") == "ok"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, output.spark)
        rejects = batch_df.filter(~is_valid).select(
            *_SAVE_COLUMNS, col("status").alias("reason"), "body"
        )
        quarantine_new_rejects(output, table.name, rejects, "save_id", batch_id)
        arcs = compute_document_arcs(
            first_per_group(
                batch_df.filter(is_valid), ["chart_id"], latest_save_order()
            )
        )
        node = struct("idx", "name", "strength", "start_angle", "end_angle")
        table.upsert(
            arcs.groupBy(*_SAVE_COLUMNS).agg(
                collect_in_order(node, "idx").alias("nodes")
            ),
            batch_id,
        )

    def read_nodes() -> DataFrame:
        return table.read().select("chart_id", "save_id", inline("nodes"))

    return LiveTable(
        create_batch_writer(validated, output, table.name, process_batch), read_nodes
    )


def live_focus_answers(
    requests: DataFrame, charts: DataFrame, output: JobOutput
) -> LiveTable:
    """Deduplicate requests and write one answer for each, partitioned by micro-batch."""
    spark, name = output.spark, "live_focus_answers"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Switch to the main session: the streaming session disables AQE, which joins skewed by a popular chart need.
        output.table(
            f"{name}/batch={batch_id}",
            resolve_node_requests(materialize(batch_df, spark), charts),
        )

    def read_answers() -> DataFrame:
        schema = resolve_node_requests(
            spark.createDataFrame([], requests.schema), charts
        ).schema
        return read_batches(output, name, schema).drop("batch")

    return LiveTable(
        create_batch_writer(
            requests.dropDuplicates(["request_id"]), output, name, process_batch
        ),
        read_answers,
    )
