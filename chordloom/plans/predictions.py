"""Machine learning jobs. Those that can be evaluated write their metrics under ``reports/``."""

from pyspark.sql import DataFrame, SparkSession

from chordloom.models import (
    countries,
    duplicates,
    embeddings,
    hit_choice,
    introductions,
    repeats,
    roles,
)
from chordloom.models.history import build_dated_evidence
from chordloom.operators.credits import guest_credits
from chordloom.operators.merges import merged_edges
from chordloom.operators.numbering import IdMapping
from chordloom.operators.profiles import extract_profile_observations
from chordloom.operators.ties import ARC, label_edges
from chordloom.plans.inputs import (
    load_catalog_edges,
    read_searches,
    load_undirected_graph,
)
from chordloom.sources.output import JobOutput
from chordloom.sources.scratch import materialize
from chordloom.sources.tables import read_artist_directory, read_releases, read_table

HELD_OUT_FROM = "2025-04-05"
CUTOFF_YEAR = 2020
HORIZON_YEARS = 5


def learned_hit_choice(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    held_out_from: str = HELD_OUT_FROM,
) -> DataFrame:
    """Predict the intended artist for each search, using a model trained on reviews of earlier searches."""
    output = JobOutput(spark, output_dir)
    reviews = read_table(spark, input_dir, "hit_reviews")
    choices = hit_choice.select_best_hits(
        read_searches(spark, input_dir), reviews, held_out_from
    )
    choices = output.table("hit_choices", choices)
    output.report("hit_choices", hit_choice.held_out_accuracy(choices, reviews))
    return choices.drop("first_id")


def predict_collaborators(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff_year: int = CUTOFF_YEAR,
    count: int = 10,
) -> DataFrame:
    """Recommend new collaborators for each artist, training on releases before the cutoff year."""
    output = JobOutput(spark, output_dir)
    directory = read_artist_directory(spark, input_dir)
    id_mapping = IdMapping.of(directory, "artist_id")
    evidence = materialize(
        id_mapping.to_numbers(
            build_dated_evidence(directory, read_releases(spark, input_dir)), *ARC
        )
    )
    indexed_suggestions = materialize(
        introductions.suggest_collaborators(evidence, cutoff_year, HORIZON_YEARS, count)
    )
    suggestions = output.table(
        "suggestions",
        id_mapping.to_ids(indexed_suggestions, "artist_id", "suggested_id"),
    )
    output.report(
        "suggestions",
        introductions.suggestion_recall(
            indexed_suggestions, evidence, cutoff_year, count
        ),
    )
    return suggestions


def repeat_collaboration_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff_year: int = CUTOFF_YEAR,
    horizon: int = HORIZON_YEARS,
) -> DataFrame:
    """Predict the probability that each pair seen before the cutoff year collaborates again within ``horizon`` years."""
    output = JobOutput(spark, output_dir)
    evidence = build_dated_evidence(
        read_artist_directory(spark, input_dir), read_releases(spark, input_dir)
    )
    forecast = output.table(
        "repeat_forecast", repeats.forecast_repeats(evidence, cutoff_year, horizon)
    )
    output.report(
        "repeat_forecast",
        repeats.evaluate_forecast(forecast, evidence, cutoff_year, horizon),
    )
    return forecast


def infer_country(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each artist's country from its collaborators alone, to impute missing values and flag suspect ones."""
    output = JobOutput(spark, output_dir)
    predictions = countries.predict_countries(
        read_artist_directory(spark, input_dir), load_catalog_edges(spark, input_dir)
    )
    predictions = output.table("inferred_countries", predictions)
    output.report("inferred_countries", countries.country_accuracy(predictions))
    return predictions


def artist_role_clusters(
    spark: SparkSession, input_dir: str, count: int = 5
) -> DataFrame:
    """Cluster artists into roles by their release, host and guest activity counts."""
    counts = roles.activity_counts(
        read_artist_directory(spark, input_dir), read_releases(spark, input_dir)
    )
    return roles.assign_roles(counts, count)


def artist_embeddings(
    spark: SparkSession, input_dir: str, dimensions: int = 32, steps: int = 3
) -> DataFrame:
    """Compute an embedding for each artist with at least one edge, so that collaborators have similar vectors."""
    graph = load_undirected_graph(spark, input_dir)
    vectors = graph.nodes.join(embeddings.embed_nodes(graph, dimensions, steps), "node")
    return vectors.select("artist_id", "degree", "embedding")


def duplicate_artists(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run entity resolution on similarly named directory entries, and also write the edges with duplicates merged."""
    output = JobOutput(spark, output_dir)
    directory = read_artist_directory(spark, input_dir)
    catalog = read_releases(spark, input_dir)
    resolved = duplicates.resolve_duplicates(
        directory,
        catalog,
        extract_profile_observations(read_searches(spark, input_dir)),
    )
    resolved = output.table("artist_identities", resolved)
    output.table(
        "merged_edges",
        label_edges(merged_edges(guest_credits(catalog), resolved), directory),
    )
    return resolved
