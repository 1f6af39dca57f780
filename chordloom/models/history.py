"""Point-in-time snapshots of the collaboration graph, for models trained on its growth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from chordloom.functions.releases import release_year
from chordloom.operators.credits import guest_credits
from chordloom.operators.ties import (
    ARC,
    host_guest_columns,
    unordered_pair_columns,
    filter_to_roster,
)
from chordloom.sources.scratch import materialize

# Exponential decay factor applied to evidence in ``recent_weight``, per year of age.
YEARLY_DECAY = 0.85


def build_dated_evidence(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Materialize the distinct ``src_id, dst_id, title, year`` rows, excluding undated releases."""
    dated_releases = catalog.withColumn(
        "year", release_year(col("release_date"))
    ).dropna(subset=["year", "title"])
    evidence = (
        guest_credits(dated_releases)
        .select(*host_guest_columns(), "title", "year")
        .distinct()
    )
    return materialize(filter_to_roster(evidence, roster, ARC))


def edges_before(evidence: DataFrame, year: int) -> DataFrame:
    """Materialize the edges from releases before ``year``, with weight and recency features."""
    age = year - col("year")
    titles = (
        evidence.filter(age > 0).groupBy(*ARC, "title").agg(F.min(age).alias("age"))
    )
    edges = titles.groupBy(*unordered_pair_columns()).agg(
        count("*").alias("weight"),
        F.round(F.sum(F.pow(lit(YEARLY_DECAY), col("age") - 1)), 6).alias(
            "recent_weight"
        ),
        F.min("age").alias("idle_years"),
        F.max("age").alias("known_years"),
    )
    return materialize(edges)


def pairs_between(
    evidence: DataFrame, start_year: int, end_year: int | None = None
) -> DataFrame:
    """Return the distinct pairs with evidence in ``[start_year, end_year)``, flagged as ``together``."""
    in_range = evidence.filter(col("year") >= start_year)
    if end_year is not None:
        in_range = in_range.filter(col("year") < end_year)
    return in_range.select(
        *unordered_pair_columns(), lit(True).alias("together")
    ).distinct()
