"""Validate saved network documents, detect drift from their charts, and diff their versions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    desc,
    explode,
    forall,
    get,
    greatest,
    posexplode,
    transform,
    when,
)

from chordloom.functions.arrays import array_length
from chordloom.operators.joins import join_endpoints, skew_join
from chordloom.operators.ordering import (
    first_per_group,
    with_offset_value,
    with_row_number,
)
from chordloom.sources.documents import explode_nodes
from chordloom.sources.matrices import zip_node_attributes
from chordloom.sources.responses import readable
from chordloom.sources.scratch import materialize


def audit_documents(saves: DataFrame) -> DataFrame:
    """Validate each decoded save against the network document invariants.

    Each document is a single row, so the checks run per row and only their results are shuffled.
    """
    node_count = array_size("artists").cast("bigint")
    matrix = col("matrix")
    ids = col("artists.id")

    def all_match(values: Column, predicate: Callable[..., Column]) -> Column:
        return forall(
            transform(values, predicate), lambda result: result.eqNullSafe(True)
        )

    is_square = all_match(
        matrix,
        lambda row: (array_length(row) == node_count)
        & all_match(row, lambda w: w >= 0),
    )
    is_symmetric = all_match(
        matrix, lambda row, i: all_match(row, lambda w, j: w == get(get(matrix, j), i))
    )
    checks = {
        "readable": col("fault").isNull(),
        "node_count": node_count,
        "square": is_square,
        "is_symmetric": when(is_square, is_symmetric),
        "zero_diagonal": when(
            is_square, all_match(matrix, lambda row, i: get(row, i) == 0)
        ),
        "counts_match": all_match(
            col("artists"),
            lambda node: node["number_releases"] == array_length(node["record_list"]),
        ),
        "ids_unique": array_size(array_distinct(array_compact(ids))) == node_count,
    }
    audited = saves.withColumn("matrix", col("artists.colaborations")).withColumns(
        checks
    )
    return audited.select("save_id", "chart_id", *checks).distinct()


def latest_save_order() -> list[Column]:
    return [desc("saved_at"), desc("save_id")]


def latest_saves(saves: DataFrame) -> DataFrame:
    """Return the latest readable save for each chart."""
    return first_per_group(
        saves.filter(col("fault").isNull()), ["chart_id"], latest_save_order()
    )


def detect_chart_drift(
    nodes: DataFrame, charts: DataFrame, matrix_rows: DataFrame
) -> DataFrame:
    """Return the saved ``nodes`` whose name, release count or weights differ from their chart's copy."""
    node_key = ["chart_id", "idx"]
    chart_attributes = zip_node_attributes(charts).select(
        *node_key,
        col("name").alias("copied_name"),
        col("number_releases").alias("copied_count")
    )
    chart_weights = matrix_rows.withColumnRenamed("row_idx", "idx").dropDuplicates(
        node_key
    )
    drift_flags = {
        "name_differs": ~col("name").eqNullSafe(col("copied_name")),
        "count_differs": ~col("number_releases").eqNullSafe(col("copied_count")),
        "weights_differ": coalesce("colaborations", array())
        != coalesce("weights", array()),
    }
    matched_nodes = skew_join(
        nodes, charts.select("chart_id"), ["chart_id"], "left_semi"
    )
    compared = (
        matched_nodes.join(chart_attributes, node_key, "left")
        .join(chart_weights, node_key, "left")
        .withColumns(drift_flags)
    )
    return compared.filter(greatest(*drift_flags)).select(
        *node_key, "save_id", *drift_flags
    )


def extract_weights_by_id(saves: DataFrame) -> DataFrame:
    """Return the non-zero weights of readable saves by artist id pair; a duplicated id uses its first node."""
    nodes = explode_nodes(saves.select("save_id", "artists"))
    first_indices = (
        nodes.dropna(subset="artist_id")
        .groupBy("save_id", "artist_id")
        .agg(F.min("idx").alias("idx"))
    )
    cells = nodes.select(
        "save_id",
        col("idx").alias("i"),
        posexplode("colaborations").alias("j", "weight"),
    )
    cells = cells.filter(col("weight") != 0).withColumn("j", col("j").cast("bigint"))
    id_lookup = first_indices.withColumnRenamed("artist_id", "id")
    return join_endpoints(
        cells, id_lookup, "idx", {"src": "i", "dst": "j"}, ["save_id"]
    ).drop("i", "j")


def diff_consecutive_versions(saves: DataFrame) -> DataFrame:
    """Return the weights that differ between each chart's consecutive readable saves, matched by artist id."""
    saves = materialize(readable(saves).dropDuplicates(["save_id"]))
    chart_key = ["chart_id"]
    history = with_row_number(
        saves.drop("artists"), "version", chart_key, ["saved_at", "save_id"]
    )
    version_pairs = with_offset_value(
        history, "previous_save_id", col("save_id"), chart_key, "version", -1
    )
    diff_sides = version_pairs.dropna(subset="previous_save_id").select(
        "save_id",
        *chart_key,
        "previous_save_id",
        explode(array("previous_save_id", "save_id")).alias("side")
    )

    def sum_weight_for(save_id_col: str) -> Column:
        return F.sum(when(col("side") == col(save_id_col), col("weight")).otherwise(0))

    return (
        skew_join(
            extract_weights_by_id(saves).withColumnRenamed("save_id", "side"),
            diff_sides,
            ["side"],
        )
        .groupBy("save_id", "src_id", "dst_id", *chart_key, "previous_save_id")
        .agg(
            sum_weight_for("previous_save_id").alias("old_weight"),
            sum_weight_for("save_id").alias("new_weight"),
        )
        .filter(col("old_weight") != col("new_weight"))
    )
