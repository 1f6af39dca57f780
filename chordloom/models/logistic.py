"""Logistic regression on named column expressions, fitted with MLlib and scored as a single expression."""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    try_divide,
    when,
)

from chordloom.operators.ordering import with_running_total
from chordloom.sources.scratch import drop_materialized, materialize_with_metrics

# Floating-point sums across partitions vary slightly between runs; rounding makes fits reproducible.
_WEIGHT_DIGITS = 4


@dataclass(frozen=True)
class LogisticModel:
    features: Mapping[str, Column]
    weights: Mapping[str, float]
    intercept: float

    def probability(self) -> Column:
        terms = (
            weight * _to_numeric(self.features[name])
            for name, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def _to_numeric(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))


def fit_logistic(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    fallback: Mapping[str, float],
    non_negative: Collection[str] = (),
) -> LogisticModel:
    """Fit a binary classifier for the boolean ``label``, treating null features as 0.

    Features in ``non_negative`` are constrained to non-negative coefficients. If either class is
    missing from the examples, no model can be fitted and the ``fallback`` weights are used.
    """
    columns = [
        _to_numeric(value).alias(name)
        for name, value in {**features, "label": label}.items()
    ]
    sample_weight = col("count")
    # Count features produce many identical examples, so collapse them into weighted rows.
    weighted_examples, class_counts = materialize_with_metrics(
        examples.groupBy(*columns).count(),
        positives=coalesce(F.sum(sample_weight * col("label")), lit(0.0)),
        negatives=coalesce(F.sum(sample_weight * (1 - col("label"))), lit(0.0)),
    )
    if not all(class_counts.values()):
        return LogisticModel(
            features,
            fallback,
            math.log((class_counts["positives"] + 1) / (class_counts["negatives"] + 1)),
        )
    estimator = LogisticRegression(
        weightCol="count", regParam=1 / sum(class_counts.values()), maxIter=40, tol=1e-5
    )
    if non_negative:
        lower_bounds = [0.0 if name in non_negative else -math.inf for name in features]
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, len(lower_bounds), lower_bounds)
        )
    model = estimator.fit(
        weighted_examples.withColumn("features", array_to_vector(array(*features)))
    )
    drop_materialized(weighted_examples)
    weights = [
        round(float(weight), _WEIGHT_DIGITS) for weight in model.coefficients.toArray()
    ]
    return LogisticModel(
        features, dict(zip(features, weights)), round(model.intercept, _WEIGHT_DIGITS)
    )


def compute_auc(df: DataFrame, score_cols: list[str], label: Column) -> DataFrame:
    """Return one row with the ROC AUC of each score column, counting tied scores as half."""
    labeled_scores = df.select(
        label.alias("label"), *[col(name).cast("double") for name in score_cols]
    )
    class_counts = (
        labeled_scores.unpivot("label", score_cols, "ranking", "score")
        .groupBy("ranking", "score")
        .agg(
            count_if("label").alias("positives"),
            count_if(~col("label")).alias("negatives"),
        )
    )
    class_counts = with_running_total(
        class_counts, "beaten", col("negatives"), ["ranking"], ["score"]
    )

    def auc(name: str) -> Column:
        def total(value: Column) -> Column:
            return F.sum(when(col("ranking") == name, value.cast("double")))

        u_statistic = total(col("positives") * (col("beaten") + col("negatives") / 2))
        return try_divide(
            u_statistic, total(col("positives")) * total(col("negatives"))
        ).alias(f"{name}_auc")

    return class_counts.agg(*[auc(name) for name in score_cols])
