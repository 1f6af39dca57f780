"""Select the best hit for each search, using a model trained on reviewed searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    levenshtein,
    lit,
    log,
    log1p,
    min_by,
    struct,
    try_divide,
)

from chordloom.functions.text import fold
from chordloom.models.logistic import fit_logistic
from chordloom.operators.joins import skew_join
from chordloom.operators.roster import SLOT_KEY, project_profile
from chordloom.sources.responses import readable, explode_search_hits
from chordloom.sources.scratch import materialize

_MAX_EDIT_DISTANCE = 6


def _feature_columns() -> dict:
    edit_distance = col("edits")
    return {
        "is_first": col("hit_pos") == col("first_pos"),
        "place": log1p("hit_pos"),
        "score_gap": log1p(col("top_score") - col("score")),
        "same_spelling": col("name") == col("query_text"),
        "same_name": edit_distance == 0,
        "nearest_name": edit_distance == col("fewest_edits"),
        "extra_edits": edit_distance - col("fewest_edits"),
        "has_compatriot": col("compatriots") > 0,
        "compatriots": log1p("compatriots"),
        "fewer_compatriots": log1p("most_compatriots") - log1p("compatriots"),
        "no_country": col("country").isNull(),
        "is_person": col("type") == "Person",
        "fewer_first_places": log1p("most_first_places") - log1p("first_places"),
        "rivals": log("hits"),
    }


def add_hit_features(searches: DataFrame) -> DataFrame:
    """Return each hit that has an artist id, with hit-level features and per-search aggregates.

    Artists in a lineup tend to share a country, so ``compatriots`` counts the lineup's other slots whose
    top hit has the same country as this hit. ``first_places`` counts other searches that ranked the artist first.
    """
    hits = project_profile(
        explode_search_hits(readable(searches).dropDuplicates(["search_id"]))
    )
    edit_distance = levenshtein(
        fold(col("query_text")), fold(col("name")), _MAX_EDIT_DISTANCE
    )
    hits = (
        hits.dropna(subset="artist_id")
        .withColumn("edits", edit_distance)
        .replace(-1, None, "edits")
    )
    hits = materialize(hits.fillna({"edits": _MAX_EDIT_DISTANCE}))
    top_hits = hits.filter(col("hit_pos") == 0)
    slot_countries = top_hits.select(
        *SLOT_KEY, "country", lit(1).alias("own_slot")
    ).distinct()
    lineup_countries = slot_countries.groupBy("lineup_id", "country").agg(
        count("*").alias("slots")
    )
    top_hit_counts = top_hits.groupBy("artist_id").agg(count("*").alias("leads"))
    for counts in (slot_countries, lineup_countries, top_hit_counts):
        hits = skew_join(hits, counts, counts.columns[:-1], "left").fillna(
            {counts.columns[-1]: 0}
        )
    context_features = {
        "compatriots": col("slots") - col("own_slot"),
        "first_places": col("leads") - (col("hit_pos") == 0).cast("int"),
    }
    hits = materialize(hits.withColumns(context_features))
    search_stats = hits.groupBy("search_id").agg(
        count("*").alias("hits"),
        F.min("hit_pos").alias("first_pos"),
        F.max("score").alias("top_score"),
        F.min("edits").alias("fewest_edits"),
        F.max("compatriots").alias("most_compatriots"),
        F.max("first_places").alias("most_first_places"),
    )
    return hits.join(search_stats, "search_id")


def _review_labels(reviews: DataFrame) -> DataFrame:
    return reviews.select("search_id", col("artist_id").alias("meant_id")).dropna()


def select_best_hits(
    searches: DataFrame, reviews: DataFrame, holdout_start: str
) -> DataFrame:
    """Return each search's most likely ``artist_id``, its ``confidence``, and the top hit as ``first_id``.

    Searches fetched at or after ``holdout_start`` are flagged ``held_out`` and excluded from training.
    """
    is_held_out = col("fetched_at") >= lit(holdout_start).cast("timestamp_ntz")
    hits = add_hit_features(searches).withColumn("held_out", is_held_out)
    examples = hits.filter(~is_held_out).join(_review_labels(reviews), "search_id")
    label = col("artist_id") == col("meant_id")
    model = fit_logistic(
        examples,
        _feature_columns(),
        label,
        fallback={"nearest_name": 2.0, "place": -1.0},
    )
    return (
        hits.withColumn("chance", model.probability())
        .groupBy("search_id", "held_out")
        .agg(
            min_by("artist_id", struct(-col("chance"), "hit_pos")).alias("artist_id"),
            F.round(
                coalesce(try_divide(F.max("chance"), F.sum("chance")), lit(0.0)), 6
            ).alias("confidence"),
            min_by("artist_id", "hit_pos").alias("first_id"),
        )
    )


def held_out_accuracy(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and of the top-hit baseline on held-out reviews."""
    return (
        predictions.filter("held_out")
        .join(_review_labels(reviews), "search_id")
        .agg(
            count("*").alias("reviewed_searches"),
            avg((col("artist_id") == col("meant_id")).cast("int")).alias("accuracy"),
            avg((col("first_id") == col("meant_id")).cast("int")).alias(
                "first_hit_accuracy"
            ),
        )
    )
