"""Forecast which artist pairs will collaborate again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, log1p

from chordloom.models.history import edges_before, pairs_between
from chordloom.models.logistic import fit_logistic, compute_auc
from chordloom.operators.joins import join_endpoints
from chordloom.operators.ties import PAIR, to_bidirectional_edges


def _feature_columns() -> dict:
    features = {
        name: log1p(name)
        for name in ("weight", "recent_weight", "idle_years", "known_years")
    }
    for name in ("degree", "strength", "activity"):
        features[f"lower_{name}"] = log1p(least(f"a_{name}", f"b_{name}"))
        features[f"higher_{name}"] = log1p(greatest(f"a_{name}", f"b_{name}"))
    return features


def _build_edge_features(evidence: DataFrame, year: int) -> DataFrame:
    edges = edges_before(evidence, year)
    artist_stats = (
        to_bidirectional_edges(edges)
        .groupBy("src_id")
        .agg(
            count("*").alias("degree"),
            F.sum("weight").alias("strength"),
            F.sum("recent_weight").alias("activity"),
        )
    )
    return join_endpoints(edges, artist_stats, "src_id", {"a": "a_id", "b": "b_id"})


def forecast_repeats(evidence: DataFrame, cutoff_year: int, horizon: int) -> DataFrame:
    """Predict the ``probability`` that each edge before ``cutoff_year`` recurs within ``horizon`` years.

    The model is trained on the same task one horizon earlier, so no data leaks from the cutoff year onward.
    """
    train_cutoff = cutoff_year - horizon
    examples = _build_edge_features(evidence, train_cutoff).join(
        pairs_between(evidence, train_cutoff, cutoff_year), PAIR, "left"
    )
    model = fit_logistic(
        examples, _feature_columns(), col("together"), fallback={"recent_weight": 1.0}
    )
    return _build_edge_features(evidence, cutoff_year).select(
        *PAIR,
        col("weight").alias("past_weight"),
        F.round(model.probability(), 6).alias("probability"),
    )


def evaluate_forecast(
    forecast: DataFrame, evidence: DataFrame, cutoff_year: int, horizon: int
) -> DataFrame:
    """Return one row with the AUC of the forecast and of the ``past_weight`` baseline."""
    labeled_forecast = forecast.join(
        pairs_between(evidence, cutoff_year, cutoff_year + horizon), PAIR, "left"
    )
    return compute_auc(
        labeled_forecast, ["probability", "past_weight"], col("together").isNotNull()
    )
