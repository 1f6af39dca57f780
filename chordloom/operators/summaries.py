"""Network-wide aggregates: flows by artist attribute, yearly growth and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from chordloom.functions.releases import release_year
from chordloom.operators.catalog import release_count
from chordloom.operators.credits import guest_credits, with_guest_list
from chordloom.operators.joins import join_endpoints, skew_join
from chordloom.operators.ordering import (
    get_block_id,
    with_row_number,
    with_running_total,
)
from chordloom.operators.ties import (
    ARC,
    PAIR,
    host_guest_columns,
    unordered_pair_columns,
    with_degrees,
    filter_to_roster,
)
from chordloom.sources.scratch import materialize, materialize_with_metrics

# HyperLogLog sketches with 2^14 registers: 8 KB each, with a standard error of 0.8%.
SKETCH_PRECISION = 14
QUANTILE_ACCURACY = 10_000


def aggregate_flows_by_attribute(
    directed_edges: DataFrame, artist_attributes: DataFrame, attribute: str
) -> DataFrame:
    """Aggregate directed edge weights by ``host_<attribute>`` and ``guest_<attribute>``."""
    endpoints = {"host": "src_id", "guest": "dst_id"}
    return (
        join_endpoints(
            directed_edges,
            artist_attributes.select("artist_id", attribute),
            "artist_id",
            endpoints,
        )
        .groupBy(f"host_{attribute}", f"guest_{attribute}")
        .agg(count("*").alias("pairs"), F.sum("weight").alias("weight"))
    )


def with_lift(flows: DataFrame, attribute: str) -> DataFrame:
    """Add each flow's expected weight under host-guest independence, and its lift (observed / expected)."""
    flows, metrics = materialize_with_metrics(flows, total=F.sum("weight"))
    joined = flows
    for role in ("host", "guest"):
        marginals = flows.groupBy(f"{role}_{attribute}").agg(
            F.sum("weight").cast("double").alias(role)
        )
        joined = skew_join(joined, marginals, [f"{role}_{attribute}"])
    expected = col("host") * col("guest") / lit(metrics["total"])
    return joined.select(
        *flows.columns,
        expected.alias("expected_weight"),
        (col("weight") / expected).alias("lift"),
    )


def compute_yearly_growth(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute network growth per year. Each host, guest and title combination counts in its earliest release year."""
    year_col = "release_year"
    dated_releases = catalog.withColumn(
        year_col, release_year(col("release_date"))
    ).dropna(subset=[year_col, "title"])
    first_credits = (
        guest_credits(dated_releases)
        .groupBy(*host_guest_columns(), "title")
        .agg(F.min(year_col).alias(year_col))
    )
    pair_years = first_credits.groupBy(*unordered_pair_columns(*ARC), year_col).agg(
        count("*").alias("weight")
    )
    pair_years = materialize(filter_to_roster(pair_years, roster, PAIR))

    def count_new_per_year(
        df: DataFrame, keys: list[str], output_col: str
    ) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.min(year_col).alias(year_col))
            .groupBy(year_col)
            .agg(count("*").alias(output_col))
        )

    artist_years = pair_years.select(explode(array(*PAIR)).alias("artist_id"), year_col)
    yearly_stats = (
        pair_years.groupBy(year_col)
        .agg(F.sum("weight").alias("added_weight"), count("*").alias("active_pairs"))
        .join(count_new_per_year(pair_years, PAIR, "new_pairs"), year_col, "left")
        .join(
            count_new_per_year(artist_years, ["artist_id"], "new_artists"),
            year_col,
            "left",
        )
        .fillna(0, ["new_pairs", "new_artists"])
    )
    yearly_stats = with_running_total(
        yearly_stats,
        "total_weight",
        col("added_weight"),
        (),
        [year_col],
        get_block_id(year_col),
    )
    return yearly_stats.withColumn(
        "total_weight", col("total_weight") + col("added_weight")
    )


def summarize_network(roster: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row of size, density, reciprocity and assortativity metrics. Undefined ratios are null."""
    nodes, node_metrics = materialize_with_metrics(
        with_degrees(roster.select("artist_id", "country"), edges),
        nodes=count("*"),
        isolated=count_if(col("degree") == 0),
        max_degree=coalesce(F.max("degree"), lit(0)),
    )
    metric_columns = {
        name: lit(value).cast("bigint").alias(name)
        for name, value in node_metrics.items()
    }
    possible_edges = node_metrics["nodes"] * (node_metrics["nodes"] - 1) / 2
    # Counting each edge in both directions, the correlation of endpoint degrees follows from these two moments.
    degree_sum_variance = var_pop(col("a_degree") + col("b_degree"))
    mean_squared_diff = avg(F.pow(col("a_degree") - col("b_degree"), 2))
    return join_endpoints(edges, nodes, "artist_id", {"a": "a_id", "b": "b_id"}).agg(
        metric_columns["nodes"],
        metric_columns["isolated"],
        count("*").alias("edges"),
        coalesce(F.sum("weight"), lit(0)).alias("total_weight"),
        metric_columns["max_degree"],
        try_divide(count("*"), lit(possible_edges)).alias("density"),
        avg((least("forward", "backward") > 0).cast("int")).alias("reciprocity"),
        avg((col("a_country") == col("b_country")).cast("int")).alias(
            "same_country_share"
        ),
        try_divide(
            degree_sum_variance - mean_squared_diff,
            degree_sum_variance + mean_squared_diff,
        ).alias("degree_assortativity"),
    )


def estimate_catalog_reach(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count releases and estimate distinct guests and titles, per owner ``country`` and overall.

    Each task aggregates its rows into fixed-size HyperLogLog sketches per country, which the overall row merges.
    """
    owners = roster.select(col("artist_id").alias("owner_id"), "country")
    # Sketches ignore empty strings, which must be counted here. Hashing avoids that and reduces shuffle size.
    hashed = with_guest_list(catalog).select(
        "owner_id",
        when(col("title").isNotNull(), xxhash64("title")).alias("titles"),
        transform(array_distinct("guests"), lambda guest: xxhash64(guest)).alias(
            "guests"
        ),
    )
    sketch_columns = ["guests", "titles"]
    sketches = (
        skew_join(hashed, owners, ["owner_id"])
        .withColumn("guests", explode_outer("guests"))
        .groupBy("country")
        .agg(
            *[
                hll_sketch_agg(name, SKETCH_PRECISION).alias(name)
                for name in sketch_columns
            ]
        )
    )
    counts_by_country = (
        release_count(catalog).join(owners, "owner_id").groupBy("country")
    )
    country_stats = counts_by_country.agg(
        F.sum("number_releases").alias("releases")
    ).join(sketches, "country")
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_columns
    ]
    scope = when(grouping("country") == 1, "all").otherwise("country").alias("scope")
    return (
        country_stats.rollup("country")
        .agg(scope, F.sum("releases").alias("release_count"), *estimates)
        .fillna({"country": "ALL"})
        .select("scope", "country", "release_count", *sketch_columns)
    )


def estimate_weight_quantiles(
    roster: DataFrame, edges: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of edge ``weight``, and of the ``degree`` and ``strength`` of all members."""
    node_measures = with_degrees(roster.select("artist_id"), edges).unpivot(
        [], ["degree", "strength"], "measure", "value"
    )
    measures = node_measures.union(edges.select(lit("weight"), "weight"))
    measure_stats = measures.groupBy("measure").agg(
        percentile_approx(
            "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
        ).alias("estimates"),
        F.max("value").alias("largest"),
        count("*").alias("value_count"),
    )
    exploded = measure_stats.select(
        "*", posexplode(lit(list(percentiles))).alias("place", "percentile")
    )
    estimate = when(col("percentile") == 100, col("largest")).otherwise(
        get("estimates", "place")
    )
    return exploded.select(
        "measure",
        col("percentile").cast("bigint"),
        estimate.alias("estimate"),
        "value_count",
    )


def rank_missing_guests(directed_edges: DataFrame, roster: DataFrame) -> DataFrame:
    """Rank the guests that members credit but the roster lacks, by the total weight they would add."""
    guests = filter_to_roster(directed_edges, roster, ["src_id"]).groupBy(
        col("dst_id").alias("artist_id")
    )
    guests = guests.agg(
        F.sum("weight").alias("weight"),
        count("*").alias("hosts"),
        min_by("src_id", struct(-col("weight"), "src_id")).alias("top_host_id"),
    )
    missing_guests = guests.join(roster, "artist_id", "left_anti").withColumnRenamed(
        "artist_id", "credited_id"
    )
    return with_row_number(
        missing_guests,
        "fetch_rank",
        (),
        [desc("weight"), desc("hosts"), "credited_id"],
        start=1,
    )
