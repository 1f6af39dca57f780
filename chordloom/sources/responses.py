"""Decoders for landed JSON responses: name searches and catalog pages.

Every decoder takes a DataFrame with a ``body`` column, preserves all rows, and adds the decoded fields
and a ``fault`` error code that is null if and only if the body was decoded successfully.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    posexplode,
    try_parse_json,
    when,
    xxhash64,
)

from chordloom.sources.tables import MEDIA_SCHEMA

SEARCH_BODY_SCHEMA = """artists: array<struct<
    id: string, name: string, type: string, gender: string, score: bigint,
    area: struct<name: string>, `begin-area`: struct<name: string>>>"""

PAGE_BODY_SCHEMA = """`release-count`: bigint, releases: array<struct<
    id: string, title: string, date: string,
    media: array<struct<tracks: array<struct<
        recording: map<string, string>,
        `artist-credit`: array<struct<artist: struct<id: string>>>>>>>>>"""

PAGE_BODY_SCHEMA_WITHOUT_MEDIA = """`release-count`: bigint,
    releases: array<struct<id: string, title: string, date: string>>"""

_RELEASE_FIELDS = "release_id: string, title: string, release_date: string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def decode_body(df: DataFrame, schema: str, *required_fields: str) -> DataFrame:
    """Parse ``body`` once into a ``document`` struct with the given ``schema``, or null if it is malformed.

    ``fault`` is ``no_body``, ``not_json``, or ``no_array`` if all ``required_fields`` are missing.
    Spark's parser stops after the first JSON value and ignores trailing content. To detect this,
    the body is parsed as the middle element of a three-element array, between two sentinels that
    contain its hash, so the body cannot spoof them. The parse is wrapped in a generator expression
    because predicate pushdown would otherwise make downstream filters parse the body again.
    """
    body_hash = xxhash64("body")
    parts = col("parts")
    sentinel = concat(lit('{"_seal":'), body_hash.cast("string"), lit("}"))
    envelope = concat(
        lit('{"parts":['),
        sentinel,
        lit(","),
        col("body"),
        lit(","),
        sentinel,
        lit("]}"),
    )
    parsed = from_json(
        envelope,
        f"parts array<struct<{schema}, _seal: bigint>>, misfit string",
        _STRICT_JSON_OPTIONS,
    )
    document = get(parts, 1)
    is_envelope_valid = (
        (array_size(parts) == 3)
        & (get(parts, 0)["_seal"] == body_hash)
        & (get(parts, 2)["_seal"] == body_hash)
    )
    # The corrupt record column (misfit) is set for both type mismatches and syntax errors the parser recovered from.
    has_syntax_error = col("misfit").isNotNull() & try_parse_json("body").isNull()
    fault = (
        when(col("body").isNull() | (col("body") == ""), "no_body")
        .when(
            ~is_envelope_valid.eqNullSafe(True) | document.isNull() | has_syntax_error,
            "not_json",
        )
        .when(
            reduce(and_, [document[field].isNull() for field in required_fields]),
            "no_array",
        )
    )
    return (
        df.select("*", inline_outer(array(parsed)))
        .withColumn("fault", fault)
        .withColumn("document", when(col("fault").isNull(), document))
        .drop("parts", "misfit")
    )


def decode_searches(responses: DataFrame) -> DataFrame:
    """Add ``hits`` (best match first) and ``fault`` to landed search responses."""
    decoded = decode_body(responses, SEARCH_BODY_SCHEMA, "artists")
    return decoded.withColumn("hits", col("document.artists")).drop("document")


def decode_pages(responses: DataFrame, with_media: bool = True) -> DataFrame:
    """Add ``catalog_size``, ``releases`` and ``fault`` to landed catalog pages.

    Release fields are renamed to match the stored catalog schema. Media make up most of a page,
    so jobs that don't need tracks should pass ``with_media=False``.
    """
    decoded = decode_body(
        responses,
        PAGE_BODY_SCHEMA if with_media else PAGE_BODY_SCHEMA_WITHOUT_MEDIA,
        "releases",
    )
    release_schema = (
        f"{_RELEASE_FIELDS}, media: {MEDIA_SCHEMA}" if with_media else _RELEASE_FIELDS
    )
    return decoded.withColumns(
        {
            "catalog_size": col("document")["release-count"],
            "releases": col("document.releases").cast(
                f"array<struct<{release_schema}>>"
            ),
        }
    ).drop("document")


def drop_decoded_bodies(decoded: DataFrame) -> DataFrame:
    """Null out ``body`` on successfully decoded rows, so raw text is persisted only for malformed ones."""
    return decoded.withColumn("body", when(col("fault").isNotNull(), col("body")))


def readable(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("fault").isNull()).drop("fault", "body")


def unreadable(decoded: DataFrame, id_column: str) -> DataFrame:
    """Return malformed responses as ``id_column, reason, body``, deduplicated by ``id_column``."""
    malformed = decoded.filter(col("fault").isNotNull())
    return malformed.select(
        id_column, col("fault").alias("reason"), "body"
    ).dropDuplicates([id_column])


def explode_search_hits(searches: DataFrame) -> DataFrame:
    """Explode decoded searches into one row per ``hit``, with its position as ``hit_pos``."""
    hits = searches.select("*", posexplode("hits").alias("hit_pos", "hit")).drop("hits")
    return hits.withColumn("hit_pos", col("hit_pos").cast("bigint"))


def explode_release_pages(pages: DataFrame) -> DataFrame:
    """Explode decoded pages into one row per release, matching the stored catalog schema."""
    exploded = pages.select("*", posexplode("releases").alias("place", "release"))
    release_pos = col("page_offset").cast("bigint") + col("place")
    return exploded.select("*", release_pos.alias("release_pos"), "release.*").drop(
        "releases", "place", "release"
    )
