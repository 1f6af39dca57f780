"""A mergeable quantile sketch with bounded relative error, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch is stored as ``bucket, count`` rows with geometrically growing bucket widths. Merging sums
the counts, so quantiles are unaffected by partitioning and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

RELATIVE_ERROR = 0.01
# Values at or below this fall into the lowest bucket and are treated as zero.
_MIN_VALUE = 1e-4
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, by: Sequence[str], value_column: str) -> DataFrame:
    """Build a sketch of a non-negative column for each group, ignoring nulls."""
    bucket = ceil(
        log(greatest(col(value_column) / _MIN_VALUE, lit(1.0)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(col(value_column).isNotNull())
        .groupBy(*by, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge sketches from finer-grained groups or multiple batches into one sketch per group."""
    return sketches.groupBy(*by, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, by: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the ``count`` and named quantiles of each merged sketch. A sketch has at most a few thousand rows."""
    window = Window.partitionBy(*by)
    ranked = sketches.withColumn(
        "rank",
        F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window),
    )
    bucket_estimate = (
        _MIN_VALUE * F.pow(_BUCKET_GROWTH_FACTOR, col("bucket")) * (1 - RELATIVE_ERROR)
    )
    value = when(col("bucket") > 0, bucket_estimate).otherwise(0.0)
    quantile_columns = [
        F.min(when(col("rank") >= probability, value)).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked.groupBy(*by).agg(F.sum("count").alias("count"), *quantile_columns)
