"""Build adjacency matrix cells and network nodes from rosters and edges.

A roster has ``idx`` and ``artist_id`` columns; the ``by`` columns identify each roster.
Cells use sparse coordinate format: ``i, j, value`` with positive values only.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    stack,
    struct,
)

from chordloom.functions.arrays import dense_vector, array_length
from chordloom.operators.joins import join_endpoints, skew_join, join_totals
from chordloom.operators.ordering import collect_ordered_lists
from chordloom.operators.ties import PAIR
from chordloom.sources.scratch import materialize_with_metrics

CELLS_PER_TASK = 4_000_000


def build_roster_cells(
    rosters: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return both symmetric cells for every edge whose endpoints are in the same roster.

    With multiple rosters, each edge is joined first on the endpoint that belongs to fewer of them.
    This avoids fan-out for artists in every lineup, and avoids cross joining a roster's members.
    """
    members = rosters.select(*by, "artist_id", "idx")
    edges = edges.select(*PAIR, col("weight").alias("value"))
    if by:
        roster_counts = members.groupBy("artist_id").agg(count("*").alias("rosters"))
        endpoints = [
            struct(
                col(f"{side}_rosters").alias("rosters"), col(f"{side}_id").alias("id")
            )
            for side in "ab"
        ]
        edges = join_endpoints(
            edges, roster_counts, "artist_id", {"a": "a_id", "b": "b_id"}
        ).select(
            least(*endpoints)["id"].alias("a_id"),
            greatest(*endpoints)["id"].alias("b_id"),
            "value",
        )
    matched = skew_join(members.toDF(*by, "a_id", "a_idx"), edges, ["a_id"])
    matched = skew_join(matched, members.toDF(*by, "b_id", "b_idx"), [*by, "b_id"])
    return matched.select(
        *by, stack(lit(2), "a_idx", "b_idx", "b_idx", "a_idx").alias("i", "j"), "value"
    )


def with_sparse_rows(
    rosters: DataFrame, cells: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each member's sparse matrix row: ascending ``partner_idxs`` and their ``partner_weights``."""
    node_key = [*by, "idx"]
    adjacency_lists = collect_ordered_lists(
        cells.withColumnRenamed("i", "idx"),
        node_key,
        "j",
        partner_idxs=col("j"),
        partner_weights=col("value"),
    )
    return rosters.join(adjacency_lists, node_key, "left").withColumns(
        {name: coalesce(name, array()) for name in ("partner_idxs", "partner_weights")}
    )


def _dense_row() -> Column:
    return dense_vector(col("partner_idxs"), col("partner_weights"), col("n"))


def with_dense_rows(
    rosters: DataFrame, cells: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each member's dense matrix row as ``colaborations``.

    Zeros are filled in per row, after the last shuffle. The output is still quadratic in the
    roster size, so large networks are exported with ``with_sparse_rows``.
    """
    roster_sizes = rosters.groupBy(*by).agg(count("*").alias("n"))
    sparse = with_sparse_rows(join_totals(rosters, roster_sizes, by), cells, by)
    return sparse.select(*rosters.columns, _dense_row().alias("colaborations"))


def build_dense_cells(
    rosters: DataFrame, cells: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the dense matrix in long format, including zeros, for tools that cannot read sparse cells.

    Spark would size partitions by the small sparse input, so the partition count is set from the output size.
    """
    roster_sizes, metrics = materialize_with_metrics(
        rosters.groupBy(*by).agg(count("*").alias("n")), cells=F.sum(F.pow("n", 2))
    )
    sparse = with_sparse_rows(
        join_totals(rosters.select(*by, "idx"), roster_sizes, by), cells, by
    )
    repartitioned = sparse.repartition(
        math.ceil((metrics["cells"] or 1) / CELLS_PER_TASK), *by, "idx"
    )
    dense = repartitioned.select(
        *by, col("idx").alias("i"), posexplode(_dense_row()).alias("j", "value")
    )
    return dense.withColumn("j", col("j").cast("bigint"))


def enrich_nodes(rosters: DataFrame, record_lists: DataFrame) -> DataFrame:
    """Add each member's ``record_list`` and ``number_releases``, defaulting to empty and 0 without a catalog."""
    joined = skew_join(
        rosters,
        record_lists.withColumnRenamed("owner_id", "artist_id"),
        ["artist_id"],
        "left",
    )
    return joined.select(
        *rosters.columns,
        coalesce("record_list", array()).alias("record_list"),
        array_length("record_list").alias("number_releases"),
    )
