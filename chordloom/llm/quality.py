"""Quality filtering with thresholds fitted to the corpus for each language and source.

A document fails a rule if its ratio is an outlier within its group (Tukey's fences). Unlike a
percentile cutoff, this rejects nothing from a clean source. Unlike a fixed cutoff, it allows for
symbol-heavy sources such as code and for languages with long words.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    isnull,
    lit,
    map_from_entries,
    min_by,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chordloom.llm import quantile_sketch
from chordloom.llm.corpus import exclude_keys
from chordloom.llm.quality_signals import COUNTS, compute_quality_signals
from chordloom.operators.joins import skew_join
from chordloom.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
IQR_MULTIPLIER = 3.0
MIN_GROUP_SIZE = 100


class QualityRule(NamedTuple):
    """An outlier rule on the ratio ``part / whole``, with the interquartile range floored at ``min_spread``.

    Most ratios are zero for most texts, so without the floor any non-zero value would be an outlier.
    """

    part: str
    whole: str
    min_spread: float
    two_sided: bool = False


RULES = {
    "word_length": QualityRule("word_chars", "n_words", 1.0, two_sided=True),
    "symbols": QualityRule("n_symbols", "word_chars", 0.01),
    "capitals": QualityRule("n_capitals", "word_chars", 0.1),
    "non_letters": QualityRule("n_non_letters", "word_chars", 0.1),
    "duplicate_lines": QualityRule("n_dup_lines", "n_lines", 0.17),
    "stutters": QualityRule("n_stutters", "n_words", 0.06),
    "repeated_words": QualityRule("n_repeat_words", "n_words", 0.1),
}

_GROUP_COLUMNS = ["lang", "source"]


def _ratio(rule: QualityRule) -> Column:
    return try_divide(rule.part, rule.whole)


def sketch_ratios(
    counts: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule``. Sketches from separate batches can be unioned."""
    ratios = create_map(
        *[entry for name, rule in rules.items() for entry in (lit(name), _ratio(rule))]
    )
    values = counts.select(*_GROUP_COLUMNS, explode(ratios).alias("rule", "value"))
    return quantile_sketch.sketch(values, [*_GROUP_COLUMNS, "rule"], "value")


def fit_thresholds(
    sketches: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    spreads: float = IQR_MULTIPLIER,
    min_peers: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return a ``limits`` map from rule name to ``low`` and ``high`` thresholds for each ``lang`` and ``source``.

    A group with fewer than ``min_peers`` documents falls back to the merged sketches for its
    language, or for the whole corpus if the language also has too few.
    """
    null_string = lit(None).cast("string")
    scopes = [
        (col("lang"), col("source")),
        (col("lang"), null_string),
        (null_string, null_string),
    ]
    scope_structs = [
        struct(lit(level).alias("width"), lang.alias("lang"), source.alias("source"))
        for level, (lang, source) in enumerate(scopes)
    ]
    scope = explode(array(*scope_structs)).alias("scope")
    merged = quantile_sketch.merge(
        sketches.select(scope, "rule", "bucket", "count"), ["scope", "rule"]
    )
    quartiles = quantile_sketch.estimate_quantiles(
        merged, ["scope", "rule"], lower=0.25, upper=0.75
    )

    def get_rule_field(field: str) -> Column:
        pairs = [
            lit(entry)
            for name, rule in rules.items()
            for entry in (name, getattr(rule, field))
        ]
        return create_map(*pairs)[col("rule")]

    margin = spreads * greatest(
        col("upper") - col("lower"), get_rule_field("min_spread")
    )
    low = when(get_rule_field("two_sided"), col("lower") - margin).otherwise(0.0)
    fence = struct(
        "rule", struct(low.alias("low"), (col("upper") + margin).alias("high"))
    )
    fences = quartiles.groupBy("scope").agg(
        F.max("count").alias("count"), collect_list(fence).alias("fences")
    )
    eligible_fences = fences.filter(
        (col("count") >= min_peers) | (col("scope.width") == len(scopes) - 1)
    )
    candidates = skew_join(
        sketches.select(*_GROUP_COLUMNS).distinct().select(*_GROUP_COLUMNS, scope),
        eligible_fences,
        ["scope"],
    )
    return candidates.groupBy(*_GROUP_COLUMNS).agg(
        map_from_entries(min_by("fences", "scope.width")).alias("limits")
    )


def apply_thresholds(
    counts: DataFrame, thresholds: DataFrame, rules: Mapping[str, QualityRule] = RULES
) -> DataFrame:
    """Add ``base_failed``, the list of rule names ``failed_rules`` and the overall pass flag ``kept``."""
    group_key = struct(*_GROUP_COLUMNS).alias("peers")
    joined = skew_join(
        counts.select("*", group_key),
        thresholds.select(group_key, "limits"),
        ["peers"],
        "left",
    )

    def name_if_failed(name: str, rule: QualityRule) -> Column:
        limits = col("limits")[name]
        return when(~_ratio(rule).between(limits["low"], limits["high"]), name)

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    failed_rules = array_compact(
        array(*[name_if_failed(name, rule) for name, rule in rules.items()])
    )
    evaluated = joined.select(
        *counts.columns,
        base_failed.alias("base_failed"),
        failed_rules.alias("failed_rules")
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def _evaluate_quality(
    docs: DataFrame,
    key: Column,
    rules: Mapping[str, QualityRule],
    spreads: float,
    min_peers: int,
) -> DataFrame:
    """Fit thresholds on all rows and return each row's ``key``, counts and rule results."""
    counts = materialize(
        compute_quality_signals(
            docs, [key, *[col(name).cast("string") for name in _GROUP_COLUMNS]]
        )
    )
    thresholds = materialize(
        fit_thresholds(
            materialize(sketch_ratios(counts, rules)), rules, spreads, min_peers
        )
    )
    return apply_thresholds(counts, thresholds, rules)


def judge_quality(
    docs: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    spreads: float = IQR_MULTIPLIER,
    min_peers: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the counts and ``base_failed, failed_rules, kept`` per row. Requires ``lang`` and ``source``.

    Texts with fewer than ``MIN_WORDS`` words (including null and empty texts) and highly repetitive
    texts always fail, regardless of the fitted thresholds. A null language or source forms its own
    group. Thresholds are inclusive, and long texts are not truncated. Duplicate rows and rows with a
    null id all contribute to the sketches and are evaluated individually.
    """
    evaluated = _evaluate_quality(docs, col("doc_id"), rules, spreads, min_peers)
    return evaluated.select("doc_id", *COUNTS, "base_failed", "failed_rules", "kept")


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, QualityRule] = RULES,
    spreads: float = IQR_MULTIPLIER,
    min_peers: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``judge_quality``, unchanged. Ids may be duplicated or null."""
    # xxhash64 skips nulls, so include a flag to distinguish a null language from a null source.
    content_hash = xxhash64("text", "lang", isnull("lang"), "source")
    row_key = struct("doc_id", content_hash.alias("content"))
    evaluated = _evaluate_quality(docs, row_key.alias("row"), rules, spreads, min_peers)
    return exclude_keys(
        docs, row_key, evaluated.filter(~col("kept")).select("row").distinct()
    )
