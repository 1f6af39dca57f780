"""Overflow-safe sums of 64-bit weights."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, lit


def to_wide_decimal(weight: Column) -> Column:
    """Cast an integer to ``decimal(38, 0)`` so that sums stay exact and do not overflow."""
    return weight.cast("decimal(38, 0)")


def wide_array_sum(weights: Column | str) -> Column:
    """Sum an array as a wide decimal; null if the array or any element is null."""
    return aggregate(
        weights,
        to_wide_decimal(lit(0)),
        lambda acc, weight: acc + to_wide_decimal(weight),
    )


def try_cast_bigint(col_name: str) -> Column:
    """Cast a wide decimal column to bigint for output; null on overflow."""
    return col(col_name).try_cast("bigint").alias(col_name)
