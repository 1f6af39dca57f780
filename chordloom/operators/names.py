"""Match search queries to artist names and detect spelling variants of catalog titles."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    min_by,
    struct,
    substring,
    xxhash64,
)

from chordloom.functions.text import fold_case_and_accents, fold
from chordloom.operators.joins import skew_join, tiled_join
from chordloom.operators.ordering import first_per_group, with_row_number
from chordloom.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 8


def _distinct_query_texts(queries: DataFrame) -> DataFrame:
    return queries.select("query_text").dropna().distinct()


def match_names(queries: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the artists whose name equals a ``query_text``, ignoring case and accents.

    ``hit_pos`` ranks exact matches first, then orders by artist id.
    """
    normalized_queries = _distinct_query_texts(queries).withColumn(
        "key", fold_case_and_accents(col("query_text"))
    )
    artists = directory.select(
        "artist_id",
        col("name").alias("artist_name"),
        fold_case_and_accents(col("name")).alias("key"),
    )
    matches = skew_join(artists, normalized_queries, ["key"]).drop("key")
    sort_keys = [col("artist_name") != col("query_text"), "artist_id"]
    return with_row_number(matches, "hit_pos", ["query_text"], sort_keys).select(
        "query_text", "hit_pos", "artist_id", "artist_name"
    )


def _compute_blocking_keys(
    texts: DataFrame, column: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Compute blocking keys by hashing each text with every pair of segments omitted.

    A name is split into ``NUM_SEGMENTS`` segments. Two edits affect at most two of them, so a text within
    the maximum edit distance matches the name on all the others. ``length_deltas`` lists how much longer
    the two omitted segments may be in the text than in the name. About three quarters of the characters
    must match, which keeps the candidate set small even for names that share a first word. The number of
    signatures does not grow with name length.
    """
    text = col(column)
    first = col("parts")[0]
    second = col("parts")[1]
    first_delta = col("growth")[0]
    total_delta = col("growth")[0] + col("growth")[1]
    name_length = length(text) - total_delta

    def segment_start(segment: Column) -> Column:
        return floor(segment * name_length / NUM_SEGMENTS).cast("int")

    head = substring(text, 1, segment_start(first))
    middle = substring(
        text,
        segment_start(first + 1) + first_delta + 1,
        segment_start(second) - segment_start(first + 1),
    )
    tail = substring(
        text,
        segment_start(second + 1) + total_delta + 1,
        name_length - segment_start(second + 1),
    )
    variants = (
        texts.select(column, explode(_int_arrays(length_deltas)).alias("growth"))
        .filter(name_length > 0)
        .withColumn(
            "parts",
            explode(
                _int_arrays(list(combinations(range(NUM_SEGMENTS), MAX_EDIT_DISTANCE)))
            ),
        )
    )
    return variants.select(
        column,
        xxhash64(name_length, first, second, head, middle, tail).alias("signature"),
    )


def _int_arrays(pairs: list[tuple[int, int]]) -> Column:
    return array(*[lit(list(pair)) for pair in pairs])


def fuzzy_join_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Return all pairs of ``text`` and ``folded`` name within two edits, with their Levenshtein ``distance``."""
    delta_range = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    length_deltas = [
        pair
        for pair in product(delta_range, repeat=2)
        if abs(pair[0]) + abs(pair[1]) <= MAX_EDIT_DISTANCE
    ]
    probes = materialize(_compute_blocking_keys(texts, "text", length_deltas))
    index = materialize(_compute_blocking_keys(names, "folded", [(0, 0)]))
    candidates = (
        tiled_join(probes, index, ["signature"]).select("text", "folded").distinct()
    )
    scored = candidates.withColumn(
        "distance", levenshtein("text", "folded", MAX_EDIT_DISTANCE)
    )
    return scored.filter(col("distance") >= 0)


def find_nearest_names(queries: DataFrame, directory: DataFrame) -> DataFrame:
    """For each ``query_text``, return the artist with the closest normalized name within two edits.

    Ties are broken by lowest id and counted in ``tied_candidates``. Artists with the same normalized
    name are deduplicated first, and only texts without an exact match go through the fuzzy join.
    """
    normalized_queries = materialize(
        _distinct_query_texts(queries).withColumn("text", fold(col("query_text")))
    )
    artist_struct = struct("artist_id", col("name").alias("artist_name"))
    names = directory.groupBy(fold(col("name")).alias("folded")).agg(
        F.min(artist_struct).alias("artist"), count("*").alias("namesakes")
    )
    names = materialize(names).filter(col("folded") != "")
    texts = normalized_queries.filter(col("text") != "").select("text").distinct()
    is_exact = col("text") == col("folded")
    exact_matches = texts.join(names, is_exact).withColumn("distance", lit(0))
    fuzzy_matches = skew_join(
        fuzzy_join_names(texts.join(names, is_exact, "left_anti"), names),
        names,
        ["folded"],
    )
    by_distance = (
        exact_matches.unionByName(fuzzy_matches)
        .groupBy("text", "distance")
        .agg(F.min("artist").alias("artist"), F.sum("namesakes").alias("tied"))
    )
    return skew_join(
        normalized_queries,
        first_per_group(by_distance, ["text"], ["distance"]),
        ["text"],
        "left",
    ).select(
        "query_text",
        "artist.*",
        col("distance").cast("bigint"),
        coalesce("tied", lit(0)).alias("tied_candidates"),
    )


def find_title_variants(catalog: DataFrame) -> DataFrame:
    """Return titles with multiple spellings in one owner's catalog, using the most frequent spelling."""
    spellings = catalog.dropna(subset="title").groupBy("owner_id", "title")
    spellings = spellings.agg(
        count_distinct("release_pos").alias("uses"), F.min("release_pos").alias("first")
    )
    groups = spellings.groupBy("owner_id", fold(col("title")).alias("folded")).agg(
        min_by("title", struct(-col("uses"), "title")).alias("title"),
        count("*").alias("spellings"),
        F.sum("uses").alias("release_count"),
        F.min("first").alias("first_release_pos"),
    )
    return groups.filter(col("spellings") > 1).drop("folded")
