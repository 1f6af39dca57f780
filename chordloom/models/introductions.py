"""Recommend new collaborators by link prediction.

Candidates are drawn from pools (``circle``): the neighbors of one of an artist's neighbors, or the
whole graph. A pair's score is its highest probability across pools. For a given artist and pool, the
score is non-decreasing in the candidate's degree, so the best candidates are at the top of each
pool's degree ranking. Reading only that prefix gives the exact top-k over all non-neighbors,
without enumerating every pair of a hub's neighbors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    log,
    sequence,
    struct,
)

from chordloom.models.history import edges_before, pairs_between
from chordloom.models.logistic import fit_logistic
from chordloom.operators.joins import join_endpoints, tiled_join
from chordloom.operators.ordering import top_n_per_group, with_row_number
from chordloom.operators.ties import (
    PAIR,
    to_bidirectional_edges,
    degrees,
    unordered_pair_columns,
    filter_to_roster,
)
from chordloom.sources.scratch import materialize, materialize_with_count

_PLACES_PER_PAGE = 32
_OFFER = ["artist_id", "suggested_id"]


def _feature_columns() -> dict:
    return {
        "popularity": log("suggested_degree"),
        "circle_size": log("circle_size"),
        "tie_to_circle": log("weight"),
    }


def _build_memberships(edges: DataFrame, through_partners: bool) -> DataFrame:
    """Return one row per pool (``circle``) and member, with the member's ``degree``.

    ``weight`` is that of the member's edge to the pool's central artist, or 1 in the global pool.
    """
    artists, artist_count = materialize_with_count(
        degrees(edges).select("artist_id", "degree")
    )

    def pool_key(centre_id: Column) -> Column:
        return struct(
            centre_id.cast(edges.schema["a_id"].dataType).alias("centre_id")
        ).alias("circle")

    global_pool = artists.select(
        "*",
        pool_key(lit(None)),
        lit(artist_count).cast("bigint").alias("circle_size"),
        lit(1).alias("weight"),
    )
    if not through_partners:
        return global_pool
    edges_with_degrees = join_endpoints(
        to_bidirectional_edges(edges),
        artists,
        "artist_id",
        {"centre": "src_id", "member": "dst_id"},
    )
    neighbor_pools = edges_with_degrees.select(
        col("dst_id").alias("artist_id"),
        col("member_degree").alias("degree"),
        pool_key(col("src_id")),
        col("centre_degree").alias("circle_size"),
        "weight",
    )
    return materialize(global_pool.unionByName(neighbor_pools))


def generate_candidates(
    edges: DataFrame, count: int, through_partners: bool = True
) -> DataFrame:
    """Generate every candidate that could rank in an artist's top ``count``.

    Only the artist and its neighbors are excluded from a pool's ranking, so reading that many positions
    beyond ``count`` is sufficient. The total cost is of the same order as triangle counting.

    Rankings are joined in pages, so individual candidates are shuffled only once, on the pair key.
    """
    members = _build_memberships(edges, through_partners)
    rankings = members.select("circle", "artist_id", "degree").toDF(
        "circle", "suggested_id", "suggested_degree"
    )
    rankings = with_row_number(
        rankings, "place", ["circle"], [desc("suggested_degree"), "suggested_id"]
    )
    pages = rankings.groupBy(
        "circle", floor(col("place") / _PLACES_PER_PAGE).alias("page")
    ).agg(
        collect_list(struct("place", "suggested_id", "suggested_degree")).alias(
            "entries"
        )
    )
    max_rank = least(col("degree") + count, col("circle_size") - 1)
    member_pages = members.withColumn(
        "page", explode(sequence(lit(0), floor(max_rank / _PLACES_PER_PAGE)))
    )
    return (
        tiled_join(member_pages, materialize(pages), ["circle", "page"])
        .select(*members.columns, inline("entries"))
        .filter((col("place") <= max_rank) & (col("artist_id") != col("suggested_id")))
        .join(
            to_bidirectional_edges(edges.select(*PAIR)).toDF(*_OFFER),
            _OFFER,
            "left_anti",
        )
    )


def select_top_candidates(
    candidates: DataFrame, score: Column, count: int
) -> DataFrame:
    """Return each artist's top ``count`` candidates, ranked by their maximum ``score`` across pools."""
    pairs = candidates.groupBy("artist_id", "suggested_id", "suggested_degree").agg(
        F.max(score).alias("score")
    )
    order_by = [desc("score"), desc("suggested_degree"), "suggested_id"]
    return top_n_per_group(
        pairs, "suggestion_rank", ["artist_id"], order_by, count
    ).select("artist_id", "suggestion_rank", "suggested_id", "score")


def suggest_collaborators(
    evidence: DataFrame, cutoff_year: int, horizon: int, count: int
) -> DataFrame:
    """Return the ``count`` most likely new collaborators for each artist with an edge before ``cutoff_year``.

    The model is trained on candidates from ``horizon`` years earlier, labeled by whether they formed
    an edge before the cutoff.
    """
    train_cutoff = cutoff_year - horizon
    examples = generate_candidates(edges_before(evidence, train_cutoff), count)
    labels = to_bidirectional_edges(
        pairs_between(evidence, train_cutoff, cutoff_year)
    ).toDF(*_OFFER, "together")
    examples = examples.join(labels, _OFFER, "left")
    fallback = {"popularity": 0.5, "circle_size": -0.5}
    model = fit_logistic(
        examples,
        _feature_columns(),
        col("together"),
        fallback,
        non_negative=["popularity"],
    )
    return select_top_candidates(
        generate_candidates(edges_before(evidence, cutoff_year), count),
        model.probability(),
        count,
    )


def suggestion_recall(
    suggestions: DataFrame, evidence: DataFrame, cutoff_year: int, count: int
) -> DataFrame:
    """Return one row with the recall of the suggestions and of a degree baseline on new pairs from the cutoff on."""
    past_edges = edges_before(evidence, cutoff_year)
    new_pairs = filter_to_roster(
        pairs_between(evidence, cutoff_year).join(past_edges, PAIR, "left_anti"),
        degrees(past_edges),
        PAIR,
    )
    baseline = select_top_candidates(
        generate_candidates(past_edges, count, through_partners=False),
        col("suggested_degree"),
        count,
    )
    predictions_by_metric = {
        "share_found": suggestions,
        "baseline_share_found": baseline,
    }
    for metric, predictions in predictions_by_metric.items():
        predicted_pairs = predictions.select(
            *unordered_pair_columns("artist_id", "suggested_id"), lit(1).alias(metric)
        ).distinct()
        new_pairs = new_pairs.join(predicted_pairs, PAIR, "left").fillna({metric: 0})
    return new_pairs.agg(
        F.count("*").alias("new_pairs"),
        *[avg(metric).alias(metric) for metric in predictions_by_metric]
    )
