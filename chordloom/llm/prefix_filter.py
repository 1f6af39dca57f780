"""Prefix filtering for cross-component pairs that may meet a Jaccard threshold, with no false negatives.

Under a global shingle ordering, similar sets must share a shingle in their prefixes (Xiao, Wang, Lin
and Yu, 2008). Here shingles are sorted by how many components contain them. Those unique to one
component come first, so a set with enough of them yields no candidates, however common the rest are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    size,
    struct,
    when,
)

from chordloom.operators.joins import skew_join, tiled_join
from chordloom.sources.scratch import materialize_with_count


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix shingles that also occur in another component.

    ``remaining`` counts the shingles from this one on; ``in_majority`` is true if the set's component has it most often.
    """
    entries = sets.select(
        "set_id",
        "doc_id",
        "component",
        size("shingles").alias("size"),
        explode("shingles"),
    )
    entries = entries.withColumnRenamed("col", "shingle")
    component_counts = entries.groupBy("shingle", "component").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        count("*").alias("components"),
        F.max(struct("count", "component"))["component"].alias("majority"),
    )
    descending_window = Window.partitionBy("set_id").orderBy(
        desc("components"), desc("shingle")
    )
    return (
        skew_join(entries, shingle_stats.filter(col("components") > 1), ["shingle"])
        .withColumn("remaining", row_number().over(descending_window).cast("bigint"))
        .withColumns(
            {
                "size": col("size").cast("bigint"),
                "in_majority": col("component") == col("majority"),
            }
        )
        .filter(100 * col("remaining") >= percent * col("size"))
        .select("shingle", "in_majority", "doc_id", "component", "size", "remaining")
    )


def find_cross_component_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return candidate ``src, dst`` pairs. ``sets`` needs a unique ``set_id`` and ``doc_id, component, shingles``."""

    def can_meet_threshold(remaining: Column, total_size: Column) -> Column:
        return (100 + percent) * remaining >= percent * total_size

    in_index_prefix = can_meet_threshold(col("remaining"), 2 * col("size"))
    prefixes, n_index_entries = materialize_with_count(
        _build_prefixes(sets, percent), in_index_prefix
    )
    if not n_index_entries:
        return prefixes.select("doc_id", "doc_id").toDF("src", "dst").limit(0)

    # Sets in a shingle's majority all belong to one component, so the join key excludes pairs of them.
    entry = struct("doc_id", "component", "size", "remaining")
    join_flags = when(col("in_majority"), array(lit(False))).otherwise(
        array(lit(False), lit(True))
    )
    smaller = prefixes.filter(in_index_prefix).select(
        "shingle", "in_majority", entry.alias("a")
    )
    larger = prefixes.select(
        "shingle", explode(join_flags).alias("in_majority"), entry.alias("b")
    )
    a, b = col("a"), col("b")
    return (
        tiled_join(smaller, larger, ["shingle", "in_majority"])
        .filter((a["component"] != b["component"]) & (a["size"] <= b["size"]))
        .filter(
            can_meet_threshold(
                least(a["remaining"], b["remaining"]), a["size"] + b["size"]
            )
        )
        .select(
            greatest(a["doc_id"], b["doc_id"]).alias("src"),
            least(a["doc_id"], b["doc_id"]).alias("dst"),
        )
        .distinct()
    )
