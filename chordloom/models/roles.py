"""Cluster artists into roles, such as prolific host or frequent guest, using k-means on activity counts."""

from itertools import islice

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, count, lit, log1p, stack, struct

from chordloom.operators.catalog import release_count
from chordloom.operators.joins import skew_join
from chordloom.operators.ordering import with_row_number
from chordloom.operators.ties import build_roster_arcs
from chordloom.sources.scratch import materialize, materialize_with_count

ACTIVITY_COLUMNS = ["number_releases", "guests", "hosts"]
RESTARTS = 3
_MAX_ATTEMPTS = 50


def activity_counts(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each roster member's release count, out-degree (``guests``) and in-degree (``hosts``)."""
    one, zero = lit(1), lit(0)
    endpoints = stack(lit(2), "src_id", one, zero, "dst_id", zero, one).alias(
        "artist_id", "guests", "hosts"
    )
    arcs_by_artist = (
        build_roster_arcs(roster, catalog).select(endpoints).groupBy("artist_id")
    )
    return (
        roster.select("artist_id")
        .join(
            release_count(catalog).withColumnRenamed("owner_id", "artist_id"),
            "artist_id",
            "left",
        )
        .join(
            arcs_by_artist.agg(
                F.sum("guests").alias("guests"), F.sum("hosts").alias("hosts")
            ),
            "artist_id",
            "left",
        )
        .fillna(0, ACTIVITY_COLUMNS)
    )


def _nearest_centre(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            F.pow(log1p(name) - value, 2)
            for name, value in zip(ACTIVITY_COLUMNS, centroid)
        )

    distances = [
        struct(
            squared_distance(centroid).alias("distance"),
            lit(role_id).cast("bigint").alias("role_id"),
        )
        for role_id, centroid in enumerate(centroids)
    ]
    return array_min(array(*distances))["role_id"]


def _fit_centres(points: DataFrame, num_roles: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means restart, ordered from least to most active."""
    log_features = array_to_vector(array(*[log1p(name) for name in ACTIVITY_COLUMNS]))
    vectors = points.select(log_features.alias("features"), "artists")
    estimator = KMeans(k=num_roles, weightCol="artists", maxIter=200, tol=1e-3)
    models = (estimator.setSeed(seed).fit(vectors) for seed in range(_MAX_ATTEMPTS))
    valid_models = (model for model in models if min(model.summary.clusterSizes) > 0)
    best_model = min(
        islice(valid_models, RESTARTS), key=lambda model: model.summary.trainingCost
    )
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )


def assign_roles(counts: DataFrame, num_roles: int) -> DataFrame:
    """Add a ``role_id`` by clustering the log-transformed activity counts.

    Many artists have identical counts, so only the distinct points are clustered,
    each weighted by its number of artists.
    """
    counts = materialize(counts)
    points, point_count = materialize_with_count(
        counts.groupBy(*ACTIVITY_COLUMNS)
        .agg(count("*").alias("artists"))
        .orderBy(*ACTIVITY_COLUMNS)
    )
    if point_count <= num_roles:
        points = with_row_number(points, "role_id", (), ACTIVITY_COLUMNS)
    else:
        points = points.withColumn(
            "role_id", _nearest_centre(_fit_centres(points, num_roles))
        )
    return skew_join(counts, points, ACTIVITY_COLUMNS).select(
        *counts.columns, "role_id"
    )
