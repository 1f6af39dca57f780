"""Skew-resistant row numbers, running totals and top-N selection.

A plain window sends an entire group to one task. These operators split each group into blocks of
consecutive rows, run the window per block, and combine only one subtotal per block.
The ``by`` columns must not be null, and ``order_by`` must be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    flatten,
    floor,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from chordloom.functions.arrays import collect_in_order
from chordloom.sources.scratch import materialize_with_metrics

BLOCK_ROWS = 10_000

Order = Sequence[Column | str]


def get_block_id(position_col: str) -> Column:
    """Return the block id for rows ordered by an integer column that is unique within each group."""
    return floor(col(position_col) / BLOCK_ROWS)


def with_running_total(
    rows: DataFrame,
    name: str,
    value: Column,
    by: Sequence[str],
    order_by: Order,
    block: Column | None = None,
    *,
    total: str | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Add the sum of ``value`` over each group's preceding rows, and the group total if ``total`` names a column.

    ``block`` is any expression that is non-decreasing in ``order_by`` order. If omitted, range partitioning
    produces evenly sized blocks. The rows are materialized first so that both passes see the same blocks.
    Set ``bounded`` to use a plain window, but only after checking that all groups are small.
    """
    output_columns = [
        *rows.columns,
        name,
        *([col("_total").alias(total)] if total else []),
    ]
    if bounded:
        return _with_prefix_sums(rows, value, by, order_by, name, "_total").select(
            *output_columns
        )
    use_range_partitioning = block is None
    block_keys = [*by, "_block"]
    if use_range_partitioning:
        rows = rows.repartitionByRange(*by, *order_by)
        block = spark_partition_id()
    rows, block_range = materialize_with_metrics(
        rows.withColumn("_block", block), first=F.min("_block"), last=F.max("_block")
    )
    if block_range["first"] == block_range["last"]:
        return _with_prefix_sums(
            rows, value, block_keys, order_by, name, "_total"
        ).select(*output_columns)

    block_sums = rows.groupBy(*block_keys).agg(F.sum(value).alias("_sum"))
    offsets = _with_prefix_sums(
        block_sums, col("_sum"), by, ["_block"], "_offset", "_group_total"
    )
    offsets = offsets.filter(
        (col("_offset") != 0) | (col("_group_total") != col("_sum"))
    )
    if use_range_partitioning:
        # Only a partition's first and last groups can span partitions, so there are at most two offsets per task.
        rows = rows.repartitionById(block_range["last"] + 1, "_block")
        offsets = broadcast(offsets)
    adjusted_columns = {
        name: col(name) + coalesce("_offset", lit(0)),
        "_total": coalesce("_group_total", "_total"),
    }
    per_block = _with_prefix_sums(rows, value, block_keys, order_by, name, "_total")
    return (
        per_block.join(offsets, block_keys, "left")
        .withColumns(adjusted_columns)
        .select(*output_columns)
    )


def _with_prefix_sums(
    rows: DataFrame,
    value: Column,
    by: Sequence[str],
    order_by: Order,
    before: str,
    total: str,
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            before: coalesce(F.sum(value).over(preceding_frame), lit(0)),
            total: F.sum(value).over(full_frame),
        }
    )


def with_row_number(
    rows: DataFrame,
    name: str,
    by: Sequence[str],
    order_by: Order,
    block: Column | None = None,
    *,
    start: int = 0,
    bounded: bool = False,
) -> DataFrame:
    """Number the rows of each group consecutively from ``start``."""
    numbered = with_running_total(
        rows, name, lit(1), by, order_by, block, bounded=bounded
    )
    return numbered.withColumn(name, col(name) + start) if start else numbered


def with_offset_value(
    rows: DataFrame,
    name: str,
    value: Column,
    by: Sequence[str],
    position_col: str,
    offset: int,
) -> DataFrame:
    """Add ``value`` from the row ``offset`` positions ahead, or null if there is no such row.

    Implements ``lead`` or ``lag`` as a self-join on the position, which avoids hot keys.
    """
    shifted = rows.select(
        *by, (col(position_col) - offset).alias(position_col), value.alias(name)
    )
    return rows.join(shifted, [*by, position_col], "left")


def top_n_per_group(
    rows: DataFrame, name: str, by: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, ranked from 1 in column ``name``.

    Up to a configured threshold, Spark applies the group limit before the shuffle, so a plain window is safe.
    """
    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_row_number(rows, name, by, order_by, start=1).filter(
            col(name) <= limit
        )
    ranked = rows.withColumn(
        name, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col(name) <= limit).withColumn(name, col(name).cast("bigint"))


def first_per_group(rows: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the first row of each group in ``order_by`` order. Ties are allowed between exact duplicates."""
    return top_n_per_group(rows, "_rank", by, order_by, 1).drop("_rank")


def collect_list_blocks(
    rows: DataFrame, by: Sequence[str], position_col: str, **value_columns: Column
) -> DataFrame:
    """Collect each group's deduplicated entries in ``position_col`` order, as one bounded array per ``block``."""
    entry = struct(
        position_col, *[value.alias(name) for name, value in value_columns.items()]
    )
    entries = sort_array(collect_set(entry))
    return rows.groupBy(*by, get_block_id(position_col).alias("block")).agg(
        *[entries[name].alias(name) for name in value_columns]
    )


def collect_ordered_lists(
    rows: DataFrame, by: Sequence[str], position_col: str, **value_columns: Column
) -> DataFrame:
    """Collect each group's values in ``position_col`` order, for formats that require a single array.

    Blocks are sorted in parallel and concatenated at the end. The final array must still fit
    in one row; if it might not, use ``collect_list_blocks`` instead.
    """
    return (
        collect_list_blocks(rows, by, position_col, **value_columns)
        .groupBy(*by)
        .agg(
            *[
                flatten(collect_in_order(col(name), "block")).alias(name)
                for name in value_columns
            ]
        )
    )
