"""Pair scoring for entity resolution, without generating every pair of records that shares a clue.

A clue is a weighted match feature, stored as a row of ``artist_id, kind, mark, clue, points``, where
``mark`` is the blocking key. ``kind`` is an array of attributes, and two records cannot be merged if
they differ on an attribute that is non-null in both. Pruned pairs affect neither the resulting
clusters nor which records have a match at or above the review threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exists,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from chordloom.graph.components import connected_components
from chordloom.graph.core import with_reverse_arcs
from chordloom.operators.joins import join_endpoints, skew_join, tiled_join
from chordloom.operators.ordering import with_running_total
from chordloom.sources.scratch import materialize

SCORE_DIGITS = 3


def _has_conflict(left_col: str, right_col: str) -> Column:
    return exists(
        zip_with(left_col, right_col, lambda a, b: a != b),
        lambda differs: differs.eqNullSafe(True),
    )


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(
        greatest("src", "dst").alias("src"), least("src", "dst").alias("dst")
    )
    return ordered.filter(col("src") != col("dst")).distinct()


def _build_star_pairs(shared_clues: DataFrame) -> DataFrame:
    """Pair each record with the lowest ``artist_id`` of each ``kind`` that shares one of its clues.

    These pairs are sufficient whenever a single clue decides the match.
    """
    min_ids = (
        shared_clues.groupBy("mark", "kind")
        .agg(F.min("artist_id").alias("dst"))
        .drop("kind")
    )
    return _distinct_pairs(
        skew_join(shared_clues, min_ids, ["mark"]).withColumnRenamed("artist_id", "src")
    )


def _prefix_filter_clues(shared_clues: DataFrame, thresholds: list[float]) -> DataFrame:
    """Apply prefix filtering, per threshold (``needed``), to the clues that score below it on their own.

    If a pair reaches the threshold with such clues, then for either record the pair's rarest shared
    clue plus all of that record's more frequent clues reach it too. A record's most frequent clues
    can therefore be excluded from the join as long as their total stays below the threshold.
    """
    threshold = col("needed")
    weak_clues = shared_clues.withColumn("needed", explode(lit(thresholds))).filter(
        col("points") < threshold
    )
    most_frequent_first = [desc("holders"), "mark"]
    cumulative = with_running_total(
        weak_clues,
        "commoner",
        col("points"),
        ["needed", "artist_id"],
        most_frequent_first,
    )
    return cumulative.filter(
        col("commoner") + col("points") >= threshold - 10.0**-SCORE_DIGITS
    )


def _undecided_pairs(
    prefix_clues: DataFrame,
    scored: DataFrame,
    merge_threshold: float,
    review_threshold: float,
) -> DataFrame:
    """Return the candidate pairs that share a prefix clue and could still change a match decision.

    Records that are already merged, or that all meet the review threshold, form one group (``side``)
    and are not compared. Pairs within a clue's largest group are never generated by the join.
    """
    edges = with_reverse_arcs(scored)
    is_merge_threshold = col("needed") == merge_threshold
    merged = connected_components(edges.filter("merge")).select(
        lit(merge_threshold), "node", "label"
    )
    flagged = (
        edges.filter(col("score") >= review_threshold)
        .select(lit(review_threshold), "src", lit(None))
        .distinct()
    )
    groups = (
        merged.union(flagged)
        .toDF("needed", "artist_id", "side")
        .withColumn("side", array("side"))
    )
    members = skew_join(prefix_clues, groups, ["needed", "artist_id"], "left")
    members = materialize(
        members.withColumn("side", coalesce("side", array("artist_id")))
    )

    block_key = ["needed", "mark"]
    group_sizes = members.groupBy(
        *block_key, col("kind").alias("met_kind"), "side"
    ).count()
    largest_groups = group_sizes.groupBy(*block_key, "met_kind").agg(
        F.max(struct("count", "side"))["side"].alias("largest")
    )
    candidates = skew_join(members, largest_groups, block_key).filter(
        ~(is_merge_threshold & _has_conflict("kind", "met_kind"))
    )
    candidates = materialize(
        candidates.select(
            *block_key, "met_kind", "kind", "artist_id", "side", "largest"
        )
    )
    in_largest_group = col("side") == col("largest")
    join_key = [*block_key, "met_kind"]
    probe_flags = explode(array_distinct(array(lit(False), ~in_largest_group))).alias(
        "on_largest"
    )
    dst_records = candidates.filter(col("kind") == col("met_kind"))
    dst_records = dst_records.select(
        *join_key,
        in_largest_group.alias("on_largest"),
        col("artist_id").alias("dst"),
        "side"
    )
    src_records = candidates.select(
        *join_key,
        probe_flags,
        col("artist_id").alias("src"),
        col("side").alias("src_side")
    )
    return _distinct_pairs(
        tiled_join(dst_records, src_records, [*join_key, "on_largest"]).filter(
            col("side") != col("src_side")
        )
    )


def score_pairs(
    clues: DataFrame, merge_threshold: float, review_threshold: float
) -> DataFrame:
    """Return pairs ``src > dst`` with the ``score`` and ``evidence`` of all shared clues, and a ``merge`` flag."""
    clue_frequencies = (
        clues.groupBy("mark")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    shared_clues = materialize(skew_join(clues, clue_frequencies, ["mark"]))
    records = materialize(
        shared_clues.groupBy("artist_id", "kind").agg(count("*").alias("clues"))
    )

    def score_candidates(pairs: DataFrame) -> DataFrame:
        """Score each pair by expanding the record with fewer clues and semi-joining to the other's clues."""
        ordered_ids = when(
            col("src_clues") < col("dst_clues"), array("src", "dst")
        ).otherwise(array("dst", "src"))
        enriched_pairs = join_endpoints(
            pairs, records, "artist_id", {"src": "src", "dst": "dst"}
        ).withColumns(
            {
                "artist_id": ordered_ids[0],
                "other": ordered_ids[1],
                "conflict": _has_conflict("src_kind", "dst_kind"),
            }
        )
        probe_clues = skew_join(enriched_pairs, shared_clues, ["artist_id"])
        matched_clues = probe_clues.join(
            shared_clues.select(col("artist_id").alias("other"), "mark"),
            ["other", "mark"],
            "left_semi",
        )
        total_score = F.round(F.sum("points"), SCORE_DIGITS)
        return matched_clues.groupBy("src", "dst").agg(
            total_score.alias("score"),
            array_join(sort_array(collect_set("clue")), ",").alias("evidence"),
            ((total_score >= merge_threshold) & ~bool_or("conflict")).alias("merge"),
        )

    scored = materialize(score_candidates(_build_star_pairs(shared_clues)))
    undecided = _undecided_pairs(
        _prefix_filter_clues(shared_clues, [merge_threshold, review_threshold]),
        scored,
        merge_threshold,
        review_threshold,
    )
    return scored.union(
        materialize(
            score_candidates(undecided.join(scored, ["src", "dst"], "left_anti"))
        )
    )
