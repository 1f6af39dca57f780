"""Schema, decoding and validation of network documents stored as table rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exists, lit, posexplode, when

from chordloom.functions.arrays import array_length
from chordloom.functions.geometry import padding_fits
from chordloom.sources.matrices import to_sparse_cells
from chordloom.sources.responses import decode_body

# Node fields of a network document, in serialization order. Spelling matches what the chart pages expect.
NODE_FIELDS = {
    "id": "string",
    "name": "string",
    "country": "string",
    "gender": "string",
    "type": "string",
    "city": "string",
    "colaborations": "array<bigint>",
    "record_list": "array<string>",
    "number_releases": "bigint",
}
NODE_STRUCT = (
    "struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in NODE_FIELDS.items())
    + ">"
)


def decode_networks(saves: DataFrame) -> DataFrame:
    """Parse ``body`` as a network document, adding the ``artists`` array and a ``fault`` column."""
    decoded = decode_body(saves, f"artists: array<{NODE_STRUCT}>", "artists")
    return decoded.withColumn("artists", col("document.artists")).drop("document")


def explode_nodes(documents: DataFrame) -> DataFrame:
    """Explode decoded documents into one row per node, with its position as ``idx``. Values are not cleaned."""
    nodes = documents.select("*", posexplode("artists").alias("place", "node"))
    return (
        nodes.select("*", col("place").cast("bigint").alias("idx"), "node.*")
        .drop("artists", "place", "node")
        .withColumnRenamed("id", "artist_id")
    )


def extract_document_cells(documents: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the positive cells of each document's weight matrix."""
    matrix_rows = documents.select(
        *by, posexplode("artists.colaborations").alias("row_idx", "weights")
    )
    return to_sparse_cells(
        matrix_rows.withColumn("row_idx", col("row_idx").cast("bigint")), by
    )


def validate_saves(saves: DataFrame, padding: float) -> DataFrame:
    """Add ``n``, ``padding`` and a chart ``status`` to decoded saves; malformed saves use ``fault`` as the status.

    Each document is a single row, so no shuffle is needed.
    """
    matrix = col("artists.colaborations")
    n = array_length("artists")

    def any_weight(predicate: Callable[[Column], Column]) -> Column:
        return exists(matrix, lambda row: exists(row, predicate))

    status = (
        when(exists(matrix, lambda row: array_length(row) != n), "not_square")
        .when(any_weight(lambda weight: weight.isNull() | (weight < 0)), "bad_weight")
        .when(~padding_fits(n, lit(padding)), "bad_padding")
        .when(any_weight(lambda weight: weight > 0), "ok")
        .when(n == 0, "no_rows")
        .otherwise("all_zero")
    )
    return saves.withColumns(
        {"n": n, "padding": lit(padding), "status": coalesce("fault", status)}
    )
