"""An exact Jaccard similarity join on sets that are stored one member per row.

No set is ever collected into an array, so a set may be as large as the table.
The candidate filters follow Xiao et al., "Efficient similarity joins for near duplicate detection".
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from chordloom.operators.joins import skew_join, tiled_join
from chordloom.operators.ordering import with_row_number
from chordloom.sources.scratch import materialize

_ROUNDING_SLACK = 1e-9


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``members`` has distinct rows of ``set_id, item``. The result has ``a_id < b_id``, ``shared``
    and ``jaccard``. Identical sets are deduplicated to one representative and expanded again in
    the final step. Intermediate steps identify sets by integer surrogate keys. Candidates are
    generated from item hashes and verified against the original items.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    members = materialize(members)
    sets = materialize(_group_equal_sets(members, min_size))
    representatives = sets.filter(col("number") == col("representative"))
    hashed = members.withColumn("item", _item_hash(col("item")))
    candidates = materialize(
        _candidates(_with_set_numbers(hashed, representatives), threshold)
    )
    candidate_ids = candidates.select(
        explode(array("small_id", "large_id")).alias("number")
    ).distinct()
    candidate_members = materialize(
        _with_set_numbers(
            members, materialize(sets.join(candidate_ids, "number", "left_semi"))
        ).drop("size")
    )
    similar_pairs = _compute_overlap(candidates, candidate_members).filter(
        col("jaccard") >= threshold
    )
    identical_pairs = sets.filter(col("number") != col("representative")).select(
        col("representative").alias("small_id"),
        col("representative").alias("large_id"),
        col("size").alias("shared"),
        lit(1.0).alias("jaccard"),
    )
    return _expand_duplicate_sets(
        similar_pairs.unionByName(identical_pairs.distinct()), sets
    )


def _group_equal_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return each set's ``number``, ``size`` and ``representative``, grouping by a 128-bit fingerprint of its items."""
    hash_parts = [
        bit_xor(xxhash64(lit(part), "item")).alias(part) for part in ("high", "low")
    ]
    fingerprint_columns = ["size", "high", "low"]
    sets = (
        members.groupBy("set_id")
        .agg(count("*").alias("size"), *hash_parts)
        .filter(col("size") >= min_size)
    )
    sets = materialize(sets.withColumn("number", monotonically_increasing_id()))
    representatives = sets.groupBy(*fingerprint_columns).agg(
        F.min("number").alias("representative")
    )
    return skew_join(sets, representatives, fingerprint_columns).select(
        "set_id", "number", "size", "representative"
    )


def _item_hash(item: Column) -> Column:
    """Hash an item. Colliding items keep separate rows, so a collision can only add candidates."""
    return xxhash64(item)


def _with_set_numbers(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the members of ``sets``, with the set's surrogate key as ``set_id`` and its ``size``."""
    return skew_join(members, sets, ["set_id"]).select(
        col("number").alias("set_id"), "size", "item"
    )


def _ceil_with_tolerance(value: Column) -> Column:
    return ceil(value - _ROUNDING_SLACK)


def _candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs using prefix and positional filtering, with no false negatives.

    With items ordered by ascending frequency, two similar sets must share an item in their prefixes.
    Frequent items sort last, which keeps near-universal items from generating candidates.
    """
    frequencies = members.groupBy("item").agg(count("*").alias("frequency"))
    shared_items = skew_join(
        members, frequencies.filter(col("frequency") > 1), ["item"]
    )
    descending_order = [desc("frequency"), desc("item")]
    ranked = with_row_number(
        shared_items, "items_left", ["set_id"], descending_order, start=1
    )
    size = col("size")
    items_left = col("items_left")
    prefixes = materialize(
        ranked.filter(items_left >= _ceil_with_tolerance(size * threshold))
    )
    overlap_ratio = threshold / (1 + threshold)

    def select_join_side(df: DataFrame, side: str) -> DataFrame:
        return df.select("item", struct("size", "set_id", "items_left").alias(side))

    small_prefixes = select_join_side(
        prefixes.filter(items_left >= _ceil_with_tolerance(2 * size * overlap_ratio)),
        "small",
    )
    min_overlap = _ceil_with_tolerance(
        (col("small.size") + col("large.size")) * overlap_ratio
    )
    return (
        tiled_join(small_prefixes, select_join_side(prefixes, "large"), ["item"])
        .filter(
            (col("small") < col("large"))
            & (least("small.items_left", "large.items_left") >= min_overlap)
        )
        .select(
            col("small.set_id").alias("small_id"),
            col("large.set_id").alias("large_id"),
            (col("small.size") + col("large.size")).alias("sizes"),
        )
        .distinct()
    )


def _compute_overlap(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Count shared items by looking up the smaller set's items in the larger set."""
    probes = skew_join(
        candidates, members.withColumnRenamed("set_id", "small_id"), ["small_id"]
    )
    matches = skew_join(
        probes,
        members.withColumnRenamed("set_id", "large_id"),
        ["large_id", "item"],
        "left_semi",
    )
    shared_count = count("*")
    return (
        matches.groupBy("small_id", "large_id", "sizes")
        .agg(
            shared_count.alias("shared"),
            (shared_count / (col("sizes") - shared_count)).alias("jaccard"),
        )
        .drop("sizes")
    )


def _expand_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representatives into pairs of the original sets."""

    def select_set_mapping(side: str) -> DataFrame:
        return sets.select(
            col("representative").alias(f"{side}_id"), col("set_id").alias(side)
        )

    partially_expanded = materialize(
        skew_join(select_set_mapping("small"), pairs, ["small_id"])
    )
    return (
        tiled_join(partially_expanded, select_set_mapping("large"), ["large_id"])
        .filter((col("small_id") != col("large_id")) | (col("small") < col("large")))
        .select(
            least("small", "large").alias("a_id"),
            greatest("small", "large").alias("b_id"),
            "shared",
            "jaccard",
        )
    )
