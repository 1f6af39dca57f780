"""Array expressions. Null arrays are treated as empty."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
)


def array_length(array: Column | str) -> Column:
    return coalesce(array_size(array), lit(0)).cast("bigint")


def array_sum(array: Column | str) -> Column:
    zero = lit(0).cast("bigint")
    return coalesce(
        aggregate(array, zero, lambda acc, x: acc + coalesce(x, zero)), zero
    )


def collect_in_order(value: Column, order_col: str) -> Column:
    """Collect ``value`` into an array sorted by ``order_col``, keeping nulls. Use only on bounded groups."""
    entry = struct(col(order_col).alias("position"), value.alias("value"))
    return sort_array(collect_list(entry))["value"]


def dense_vector(indices: Column, values: Column, size: Column) -> Column:
    """Expand sparse ``values`` at ascending ``indices`` into a zero-filled array of length ``size``, in linear time."""

    def zeros_between(prev_index: Column, next_index: Column) -> Column:
        gap = next_index - coalesce(prev_index, lit(-1)) - 1
        return array_repeat(lit(0).cast("bigint"), gap.cast("int"))

    segments = transform(
        coalesce(indices, F.array()),
        lambda index, k: concat(
            zeros_between(get(indices, k - 1), index), F.array(values[k])
        ),
    )
    return concat(flatten(segments), zeros_between(array_max(indices), size))
