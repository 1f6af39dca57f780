"""Identify invalid or incomplete raw responses for quarantine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exists, get, isnull, lit, when

from chordloom.functions.arrays import array_length


def find_invalid_responses(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each invalid or incomplete decoded response with its first failure ``reason`` and its body."""
    hit = get("hits", 0)
    required_fields = array(
        hit["name"], hit["type"], hit["area"]["name"], hit["begin-area"]["name"]
    )
    has_missing_field = exists(required_fields, isnull) | (
        (hit["type"] == "Person") & hit["gender"].isNull()
    )
    search_error = (
        when(array_length("hits") == 0, "no_hits")
        .when(hit["id"].isNull(), "no_id")
        .when(has_missing_field, "missing_field")
    )
    has_incomplete_release = exists(
        "releases",
        lambda release: release["title"].isNull() | release["media"].isNull(),
    )
    page_error = when(has_incomplete_release, "missing_field")

    def with_reason(df: DataFrame, feed: str, validation_error: Column) -> DataFrame:
        return df.select(
            lit(feed).alias("feed"),
            col(f"{feed}_id").alias("response_id"),
            "fetched_at",
            coalesce("fault", validation_error).alias("reason"),
            "body",
        )

    responses = with_reason(searches, "search", search_error).union(
        with_reason(pages, "page", page_error)
    )
    return responses.filter(col("reason").isNotNull()).dropDuplicates(
        ["feed", "response_id"]
    )
