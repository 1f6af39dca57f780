"""Join helpers that handle skewed keys.

None of them forces a broadcast. Spark chooses a broadcast join when one side is small enough.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from chordloom.sources.scratch import materialize_with_count

TILE_ROWS = 256


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_shuffle_hint(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that ``lookup`` is shuffled regardless of its size.

    A broadcast goes through the driver, and inside a loop it does so on every iteration.
    """
    return lookup.hint("merge")


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if the join has its own shuffles.
    That is not the case when one side was just aggregated by the join key, or when a later step reuses
    the partitioning. Adding the key's hash to the join condition prevents both without changing the result.
    """
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup.dtypes)
    if mismatched_keys := [key for key in on if df_types[key] != lookup_types[key]]:
        raise TypeError(
            f"Join keys must have the same type on both sides: {mismatched_keys}"
        )
    hashed = [side.withColumn("_key_hash", F.hash(*on)) for side in (df, lookup)]
    return hashed[0].join(hashed[1], [*on, "_key_hash"], how).drop("_key_hash")


def join_totals(df: DataFrame, totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each group's ``totals`` row onto ``df``. If ``by`` is empty, ``totals`` must be a single row."""
    if by:
        return skew_join(df, totals, by)
    with_totals = df.withColumn(
        "_totals", totals.select(struct(*totals.columns)).scalar()
    )
    return with_totals.select(*df.columns, "_totals.*")


def join_endpoints(
    pairs: DataFrame,
    nodes: DataFrame,
    key: str,
    endpoints: dict[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Join node attributes onto each pair's endpoints, dropping pairs with an endpoint missing from ``nodes``.

    ``endpoints`` maps a prefix to the column of ``pairs`` that holds that endpoint's ``key``. Every
    non-key column ``x`` of ``nodes`` is added as ``<prefix>_x``.
    """
    attributes = [name for name in nodes.columns if name not in (key, *by)]
    for prefix, endpoint_col in endpoints.items():
        prefixed_cols = [col(name).alias(f"{prefix}_{name}") for name in attributes]
        pairs = skew_join(
            pairs,
            nodes.select(*by, col(key).alias(endpoint_col), *prefixed_cols),
            [*by, endpoint_col],
        )
    return pairs


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting keys that have many rows.

    AQE detects skew from input sizes, so it misses a key with a small input but a huge output. Such
    keys are split into tiles of about ``TILE_ROWS`` rows per side, which are spread across all tasks.
    Both inputs are read twice, so they should be materialized.
    """
    is_left = col("_is_left")
    keys = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    salt_counts = keys.groupBy(*on).agg(
        ceil(count_if(is_left) / TILE_ROWS).alias("_left"),
        ceil(count_if(~is_left) / TILE_ROWS).alias("_right"),
    )
    hot_keys, hot_key_count = materialize_with_count(
        salt_counts.filter(greatest("_left", "_right") > 1)
    )
    if not hot_key_count:
        return left.join(right, list(on))

    def get_salt_count(name: str) -> Column:
        return greatest(name, lit(1))

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            skew_join(df, hot_keys, on, "left")
            .withColumn(salt_col, pmod(xxhash64(*df.columns), get_salt_count(salt_col)))
            .withColumn(
                other_salt_col,
                explode(sequence(lit(0), get_salt_count(other_salt_col) - 1)),
            )
        )

    joined = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left").hint("merge"),
        [*on, "_left", "_right"],
    )
    return joined.drop("_left", "_right")
