"""Build chord diagrams from the nodes of exported networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    inline,
    size,
    when,
)

from chordloom.functions.arrays import array_length
from chordloom.functions.geometry import NODE_PADDING, TOTAL_PADDING, padding_fits
from chordloom.operators.joins import join_endpoints
from chordloom.operators.layout import ANGLE_COLUMNS, Diagrams
from chordloom.sources.matrices import to_sparse_cells
from chordloom.sources.output import JobOutput
from chordloom.sources.scratch import materialize

_NETWORK_KEY = ["network"]


def validate_networks(nodes: DataFrame, padding: float) -> DataFrame:
    """Return each network's node count ``n``, ``padding`` and rejection ``reason`` (null if valid).

    Networks with sparse rows can be arbitrarily large, so a fixed total padding is split among their nodes.
    """
    n = count("*")
    is_sparse = col("partner_idxs").isNotNull()
    weights = coalesce("partner_weights", "colaborations")
    node_padding = when(bool_or(is_sparse), TOTAL_PADDING / n).otherwise(padding)
    has_contiguous_indices = (
        (F.min("idx") == 0) & (F.max("idx") == n - 1) & (count_distinct("idx") == n)
    )
    dense_width = when(~is_sparse, array_length(weights))
    is_ragged = (
        (F.min(dense_width) != n)
        | (F.max(dense_width) != n)
        | (F.max(array_max("partner_idxs")) >= n)
    )
    is_ragged |= bool_or(
        size(F.filter("partner_idxs", lambda j: j >= 0)) != array_length(weights)
    )
    reason = (
        when(~has_contiguous_indices, "misnumbered_nodes")
        .when(is_ragged, "not_square")
        .when(
            bool_or(exists(weights, lambda weight: weight.isNull() | (weight < 0))),
            "bad_weight",
        )
        .when(~padding_fits(n, node_padding), "bad_padding")
    )
    return nodes.groupBy(*_NETWORK_KEY).agg(
        n.alias("n"), node_padding.alias("padding"), reason.alias("reason")
    )


def extract_network_cells(nodes: DataFrame) -> DataFrame:
    """Extract the positive matrix cells from both dense and sparse rows."""
    dense_cells = to_sparse_cells(
        nodes.withColumnsRenamed({"idx": "row_idx", "colaborations": "weights"}),
        _NETWORK_KEY,
    )
    sparse_cells = nodes.select(
        *_NETWORK_KEY, "idx", inline(arrays_zip("partner_idxs", "partner_weights"))
    )
    return dense_cells.union(sparse_cells.filter(col("partner_weights") > 0))


def build_network_chords(
    nodes: DataFrame, output: JobOutput, padding: float = NODE_PADDING
) -> DataFrame:
    """Build each network's ranked chords with endpoint IDs and names. Invalid networks are quarantined."""
    matrix_columns = ["colaborations", "partner_idxs", "partner_weights"]
    nodes = materialize(
        nodes.select(
            *_NETWORK_KEY, "idx", col("artist_id").alias("id"), "name", *matrix_columns
        ).distinct()
    )
    checks = materialize(validate_networks(nodes, padding))
    is_valid = col("reason").isNull()
    output.set_aside("skipped_networks", checks.filter(~is_valid))
    chords = Diagrams.of(
        checks.filter(is_valid), extract_network_cells(nodes), _NETWORK_KEY
    ).chords()
    labeled = join_endpoints(
        chords,
        nodes.drop(*matrix_columns),
        "idx",
        {"source": "source_idx", "target": "target_idx"},
        _NETWORK_KEY,
    )
    endpoint_columns = [
        f"{side}_{field}"
        for field in ("idx", "id", "name")
        for side in ("source", "target")
    ]
    return labeled.select(
        *_NETWORK_KEY,
        "chord_rank",
        *endpoint_columns,
        col("source_value").alias("weight"),
        *ANGLE_COLUMNS,
    )
