"""Manually maintained chart input: dense weight matrices and parallel attribute arrays.

A matrix is stored as rows of ``row_idx, weights`` and identified by the ``by`` columns.
Rows may be duplicated. They are reduced map-side, so the dense arrays are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from chordloom.functions.arrays import array_length
from chordloom.functions.geometry import padding_fits, radians_per_unit
from chordloom.functions.totals import wide_array_sum

# Maps each array column in the chart settings to its per-node column name.
NODE_ATTRIBUTES = {
    "node_names": "name",
    "genders": "gender",
    "cities": "city",
    "countries": "country",
    "release_counts": "number_releases",
}

# Statuses of charts whose nodes can be laid out; an all-zero chart has nodes but no angles.
VALID_STATUSES = ["ok", "all_zero"]


def validate_matrices(matrix_rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each matrix's size ``n``, overflow-safe ``total`` and ``fault`` (null if the matrix is valid).

    ``fault`` is ``not_square`` unless the rows are indexed 0..n-1 and each has length n. For a
    square matrix, it is ``bad_weight`` if any weight is null or negative.
    """
    row_sum = when(
        array_min("weights") >= 0, wide_array_sum(array_remove("weights", 0))
    )
    row_stats = matrix_rows.select(
        *by, "row_idx", array_length("weights").alias("width"), row_sum.alias("row_sum")
    )
    n = count("*")
    is_square = (F.min("row_idx") == 0) & (F.max("row_idx") == n - 1)
    is_square &= (F.min("width") == n) & (F.max("width") == n)
    total = when(is_square & (count("row_sum") == n), F.sum("row_sum"))
    fault = when(~is_square, "not_square").when(total.isNull(), "bad_weight")
    return (
        row_stats.distinct()
        .groupBy(*by)
        .agg(n.alias("n"), total.alias("total"), fault.alias("fault"))
    )


def validate_charts(
    settings: DataFrame, matrix_rows: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``n``, ``total``, ``status`` and ``radians_per_unit`` to each chart's settings.

    ``status`` is the first match among ``no_rows``, ``not_square``, ``bad_weight``,
    ``bad_padding``, ``all_zero`` and ``ok``. A null ``padding`` defaults to 0.
    """
    charts = settings.join(
        validate_matrices(matrix_rows, by), list(by), "left"
    ).withColumns(
        {"n": coalesce("n", lit(0)), "padding": coalesce("padding", lit(0.0))}
    )
    n = col("n")
    padding = col("padding")
    total = col("total")
    status = (
        when(n == 0, "no_rows")
        .when(col("fault").isNotNull(), col("fault"))
        .when(~padding_fits(n, padding), "bad_padding")
        .when(total == 0, "all_zero")
        .otherwise("ok")
    )
    scale = when(status == "ok", radians_per_unit(n, padding, total))
    return charts.withColumns({"status": status, "radians_per_unit": scale}).drop(
        "fault"
    )


def to_sparse_cells(matrix_rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the positive cells of each matrix as ``i, j, value``. Duplicate rows produce duplicate cells."""
    cells = matrix_rows.select(
        *by, col("row_idx").alias("i"), posexplode("weights").alias("j", "value")
    )
    return cells.filter(col("value") > 0).withColumn("j", col("j").cast("bigint"))


def zip_node_attributes(charts: DataFrame) -> DataFrame:
    """Zip a chart's parallel arrays into one row per ``idx``, up to the length of the longest array.

    Shorter arrays are padded with nulls. ``aligned`` is true if all arrays have the same length.
    """
    lengths = [array_length(source_col) for source_col in NODE_ATTRIBUTES]
    attribute_arrays = charts.select(
        "chart_id",
        (least(*lengths) == greatest(*lengths)).alias("aligned"),
        *[
            coalesce(source_col, array()).alias(name)
            for source_col, name in NODE_ATTRIBUTES.items()
        ],
    )
    nodes = attribute_arrays.select(
        "chart_id",
        "aligned",
        posexplode(arrays_zip(*NODE_ATTRIBUTES.values())).alias("idx", "node"),
    )
    return nodes.select("chart_id", col("idx").cast("bigint"), "node.*", "aligned")
