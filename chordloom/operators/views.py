"""Lookup views for chart pages: anchors, labels, detail cards and the chords incident to a node."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    when,
)

from chordloom.functions.arrays import array_length
from chordloom.functions.geometry import (
    CHORD_RADIUS,
    PAGE_CENTRE,
    lower_half,
    polar_to_cartesian,
)
from chordloom.functions.totals import wide_array_sum
from chordloom.operators.joins import join_endpoints, skew_join
from chordloom.operators.layout import ANGLE_COLUMNS, compute_node_intervals
from chordloom.sources.documents import explode_nodes
from chordloom.sources.matrices import NODE_ATTRIBUTES, zip_node_attributes

CARD_COLUMNS = list(NODE_ATTRIBUTES.values())


def label_chords(
    chords: DataFrame, nodes: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the nodes' ``label`` column to flattened chords as ``source_<label>`` and ``target_<label>``."""
    endpoints = {"source": "source_idx", "target": "target_idx"}
    return join_endpoints(chords, nodes.select(*by, "idx", label), "idx", endpoints, by)


def build_chord_tooltips(
    chords: DataFrame, nodes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ranked, flattened chords with their tooltip fields: both endpoint names and the source weight."""
    endpoint_columns = ["source_idx", "target_idx", "source_name", "target_name"]
    labeled = label_chords(chords, nodes, "name", by)
    return labeled.select(
        *by,
        "chord_rank",
        *endpoint_columns,
        col("source_value").alias("weight"),
        *ANGLE_COLUMNS,
    )


def with_interval_anchors(
    arcs: DataFrame,
    start: str = "start_angle",
    end: str = "end_angle",
    prefix: str = "",
    radius: float = CHORD_RADIUS,
    centre: tuple[float, float] = PAGE_CENTRE,
) -> DataFrame:
    """Add each interval's midpoint angle and page coordinates as ``mid``, ``x`` and ``y``."""
    mid_angle = (col(start) + col(end)) / 2
    x, y = polar_to_cartesian(mid_angle, radius, centre)
    return arcs.withColumns(
        {f"{prefix}mid": mid_angle, f"{prefix}x": x, f"{prefix}y": y}
    )


def node_cards(
    node_arcs: DataFrame, attributes: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return each laid-out node with its label orientation and detail card fields.

    The fields are joined from ``attributes`` if given; otherwise ``node_arcs`` must already contain them.
    """
    nodes = (
        node_arcs
        if attributes is None
        else node_arcs.join(attributes, [*by, "idx"], "left")
    )
    is_lower_half = lower_half(col("start_angle"), col("end_angle")).alias("lower_half")
    return nodes.select(
        *by, "idx", "strength", "start_angle", "end_angle", is_lower_half, *CARD_COLUMNS
    )


def compute_document_arcs(saves: DataFrame) -> DataFrame:
    """Compute node arcs for deduplicated, validated saves. Each diagram comes from one row, so its size is bounded."""
    nodes = (
        explode_nodes(saves)
        .withColumn("strength", wide_array_sum("colaborations"))
        .drop("colaborations", "record_list")
    )
    return compute_node_intervals(nodes, ["save_id"], bounded=True)


def find_incident_edges(chords: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the flattened chords incident to each requested node, with a count of the other (faded) chords.

    Requests are aggregated per node before the join, so a frequently requested chart adds no join work.
    """
    node_key = ["chart_id", "node_idx"]
    request_counts = requests.groupBy(*node_key).agg(
        count_distinct("request_id").alias("requests")
    )
    incident_chords = chords.select(
        "chart_id",
        explode(array_distinct(array("source_idx", "target_idx"))).alias("node_idx"),
        "source_idx",
        "target_idx",
        col("source_value").alias("weight"),
    )
    node_counts = (
        incident_chords.groupBy(*node_key)
        .agg(count("*").alias("lit_chords"))
        .join(request_counts, node_key)
    )
    chart_counts = chords.groupBy("chart_id").agg(count("*").alias("all_chords"))
    node_stats = skew_join(node_counts, chart_counts, ["chart_id"]).select(
        *node_key,
        "requests",
        (col("all_chords") - col("lit_chords")).alias("faded_chords"),
    )
    return skew_join(incident_chords, node_stats, node_key)


def resolve_node_requests(requests: DataFrame, charts: DataFrame) -> DataFrame:
    """Add a ``status`` and the requested node's detail card to each request.

    The status is ``unknown_chart``, ``unknown_node`` (not a valid index into ``node_names``) or ``ok``.
    """
    charts = charts.join(
        requests.select("chart_id").distinct(), "chart_id", "left_semi"
    )
    chart_sizes = charts.select("chart_id", array_length("node_names").alias("n"))
    cards = zip_node_attributes(charts).withColumnRenamed("idx", "node_idx")
    joined = skew_join(
        skew_join(requests, chart_sizes, ["chart_id"], "left"),
        cards,
        ["chart_id", "node_idx"],
        "left",
    )
    is_valid_node = (col("node_idx") >= 0) & (col("node_idx") < col("n"))
    status = (
        when(col("n").isNull(), "unknown_chart")
        .when(is_valid_node, "ok")
        .otherwise("unknown_node")
    )
    card_columns = [when(is_valid_node, col(name)).alias(name) for name in CARD_COLUMNS]
    return joined.select(*requests.columns, status.alias("status"), *card_columns)
