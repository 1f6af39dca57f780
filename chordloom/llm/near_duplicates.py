"""Near-duplicate document clustering using MinHash LSH with star-shaped candidate edges.

Documents with identical shingle sets are deduplicated first. Each bucket member is compared only
with the bucket's centre, so the number of pairs is linear rather than quadratic in the bucket size.
Two members can be similar even if neither is similar to the centre, so buckets that still span
multiple components go through an exact prefix filter. Every edge is verified on the full sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    monotonically_increasing_id,
    struct,
)

from chordloom.graph.components import connected_components, relabel
from chordloom.graph.core import with_reverse_arcs
from chordloom.llm.blocks import Columns, map_batches, map_texts
from chordloom.llm.corpus import filter_by_ids, exclude_ids
from chordloom.llm.minhash import (
    MinHashLSH,
    sets_to_numpy,
    intersection_size,
    set_digests,
    shingle_sets,
)
from chordloom.llm.prefix_filter import find_cross_component_pairs
from chordloom.operators.joins import join_endpoints, skew_join
from chordloom.sources.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# LSH misses a pair of similarity 0.8 with probability 1e-5; a pair of similarity 0.3 collides with probability 1e-2.
BANDS, ROWS = 48, 7


def _sketch(docs: DataFrame, shingle_words: int, banding: MinHashLSH) -> DataFrame:
    def sketch_batch(texts: pa.LargeStringArray) -> Columns:
        sets = shingle_sets(texts, shingle_words)
        return sets.value_lengths(), set_digests(sets), banding.keys(sets)

    return map_texts(
        docs, sketch_batch, "n_shingles bigint, digest binary, buckets array<bigint>"
    )


def _build_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    distinct_docs = docs.select("doc_id", "text").distinct()
    sets = map_texts(
        distinct_docs,
        lambda texts: [shingle_sets(texts, shingle_words)],
        "shingles array<bigint>",
    )
    return sets.withColumn("set_id", monotonically_increasing_id())


def _build_bucket_stars(unique_sketches: DataFrame) -> DataFrame:
    """Return ``bucket, size, doc_id, centre`` for each member of a bucket with multiple members.

    The centre is the member with the most collisions across all bands. Among edited copies this is
    the least edited one, which the others are most likely to match.
    """
    entries = unique_sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    collision_count = F.sum(col("size") - 1).over(Window.partitionBy("doc_id"))
    members = materialize(
        skew_join(entries, shared_buckets, ["bucket"]).withColumn(
            "mates", collision_count
        )
    )
    centres = members.groupBy("bucket").agg(
        F.max(struct("mates", "doc_id")).alias("centre")
    )
    return skew_join(members.drop("mates"), centres, ["bucket"])


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``src, dst`` pairs whose shingle sets have a Jaccard similarity of at least ``percent`` / 100."""

    def verify_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        set_pairs = zip(
            sets_to_numpy(batch["src_shingles"]), sets_to_numpy(batch["dst_shingles"])
        )
        is_similar = np.array(
            [
                (100 + percent) * intersection_size(a, b) >= percent * (len(a) + len(b))
                for a, b in set_pairs
            ],
            bool,
        )
        yield batch["src"].filter(is_similar), batch["dst"].filter(is_similar)

    pairs_with_sets = join_endpoints(
        pairs, sets.select("doc_id", "shingles"), "doc_id", {"src": "src", "dst": "dst"}
    )
    return map_batches(pairs_with_sets, verify_batch, "src bigint, dst bigint")


def _merge_components(
    components: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Verify ``pairs``, merge the components they connect and return the updated ``doc_id, component`` table."""
    edges, count = materialize_with_count(
        relabel(confirmed_links(pairs, sets, percent), components, "src", "dst")
    )
    if not count:
        return components
    return materialize(
        relabel(components, connected_components(with_reverse_arcs(edges)), "component")
    )


def _cross_component_edges(stars: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``src, dst`` star edges that connect different components, with their ``bucket`` and its ``size``."""
    edges = stars.select(
        "bucket", "size", col("doc_id").alias("src"), col("centre.doc_id").alias("dst")
    )
    labelled_edges = join_endpoints(
        edges.filter(col("src") != col("dst")),
        components,
        "doc_id",
        {"src": "src", "dst": "dst"},
    )
    return labelled_edges.filter(col("src_component") != col("dst_component"))


def _filter_to_open_buckets(
    edges: DataFrame, stars: DataFrame, sets: DataFrame
) -> tuple[DataFrame, DataFrame] | None:
    """Filter ``stars`` and ``sets`` to the buckets that appear in ``edges``, or return None if there are none."""
    stars, count = materialize_with_count(
        skew_join(stars, edges.select("bucket").distinct(), ["bucket"], "left_semi")
    )
    return (
        (stars, filter_by_ids(sets, stars.select("doc_id").distinct()))
        if count
        else None
    )


def _find_components(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return ``doc_id, component`` for all members of shared buckets. Each pass processes only unresolved buckets."""
    components = sets.select("doc_id", col("doc_id").alias("component")).distinct()
    # Checking one edge per document, to its best centre, resolves most other edges without shuffling their sets.
    best_edges = stars.groupBy(col("doc_id").alias("src")).agg(
        F.max("centre")["doc_id"].alias("dst")
    )
    best_edges = materialize(best_edges.filter(col("src") != col("dst")))
    components = _merge_components(components, best_edges, sets, percent)

    if not (
        unresolved := _filter_to_open_buckets(
            _cross_component_edges(stars, components), stars, sets
        )
    ):
        return components
    stars, sets = unresolved
    components = _merge_components(
        components,
        _cross_component_edges(stars, components)
        .select("src", "dst")
        .subtract(best_edges),
        sets,
        percent,
    )

    if not (
        unresolved := _filter_to_open_buckets(
            _cross_component_edges(stars, components).filter(col("size") > 2),
            stars,
            sets,
        )
    ):
        return components
    sets = materialize(unresolved[1].join(components, "doc_id"))
    return _merge_components(
        components, find_cross_component_pairs(sets, percent), sets, percent
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for each row.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit
    hash. Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``min_percent`` / 100 (inclusive). Each component is labelled with its lowest id, and that
    document is kept. The default LSH parameters are tuned for similarities of 0.8 and above.

    A text shorter than one shingle counts as a single shingle. Null, empty and blank texts have no
    shingles and are never linked, nor are rows with a null id. Rows that share an id are all
    returned, in the same component. Long texts are not truncated.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(_sketch(docs, shingle_words, MinHashLSH(bands, rows)))
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    with_canonical_id = skew_join(
        valid_sketches, digest_groups.filter(col("copies") > 1), ["digest"], "left"
    )
    exact_duplicates = materialize(
        with_canonical_id.filter(col("doc_id") > col("first"))
        .select("doc_id", "first")
        .distinct()
    )

    stars = materialize(
        _build_bucket_stars(
            with_canonical_id.filter(col("doc_id") == coalesce("first", "doc_id"))
        )
    )
    sets = materialize(
        _build_shingle_sets(
            filter_by_ids(docs, stars.select("doc_id").distinct()), shingle_words
        )
    )
    edges = (
        exact_duplicates.union(_find_components(stars, sets, min_percent))
        .toDF("src", "dst")
        .filter(col("src") != col("dst"))
    )
    groups = sketches.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    groups = relabel(
        groups, connected_components(with_reverse_arcs(edges)), "component_id"
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` marks as kept, unchanged."""
    return exclude_ids(
        docs,
        near_duplicate_groups(docs, shingle_words, min_percent).filter(~col("kept")),
    )
