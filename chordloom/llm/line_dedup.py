"""Cross-document line deduplication, which removes boilerplate such as menus, footers and copied passages."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chordloom.llm.arrays import (
    counts_to_offsets,
    factorize,
    index_in,
    split_lines,
    lists_from_group_ids,
    lists_from_counts,
    counts_to_group_ids,
    run_starts,
)
from chordloom.llm.blocks import Columns, map_texts, flat_map_text_blocks
from chordloom.llm.bloom import may_be_duplicate, build_duplicate_filter
from chordloom.operators.joins import skew_join
from chordloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

MIN_KEY_CHARS = 10
MAX_FILTER_BYTES = 64 << 20

# The join key includes the text hash to distinguish different texts that share a doc_id.
_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]


class _LineKeys(NamedTuple):
    """The distinct line keys of each text in a block, with the line numbers where each key occurs."""

    owners: np.ndarray
    keys: pa.Array
    hashes: np.ndarray
    lines: pa.ListArray


def _extract_line_keys(texts: pa.LargeStringArray, min_chars: int) -> _LineKeys:
    lines, counts = split_lines(pc.ascii_lower(texts))
    keys = pc.ascii_trim_whitespace(lines)
    codes, _ = factorize(keys)
    text_indices = counts_to_group_ids(counts)
    text_key_pairs = text_indices << 32 | codes
    order = np.argsort(text_key_pairs)
    order = order[pc.utf8_length(keys).to_numpy()[order] >= min_chars]
    starts = run_starts(text_key_pairs[order])
    distinct_keys = keys.take(order[starts])
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, distinct_keys.cast(pa.large_binary()).to_pylist()
        ),
        np.uint64,
    )
    line_numbers = lists_from_counts(
        order - counts_to_offsets(counts)[text_indices[order]],
        np.diff(starts, append=len(order)),
    )
    return _LineKeys(
        text_indices[order[starts]], distinct_keys, hashes.view(np.int64), line_numbers
    )


def find_candidate_duplicate_lines(
    docs: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return materialized ``doc_id, text_hash, key, lines`` rows for keys the Bloom filters flag as possible duplicates.

    The duplicate filter is broadcast if it fits in ``max_filter_bytes``. Otherwise the line hashes
    are checked against the distributed filter and the hits are joined back to the documents.
    """

    def hash_keys(texts: pa.LargeStringArray) -> Columns:
        line_keys = _extract_line_keys(texts, min_chars)
        return [lists_from_group_ids(line_keys.hashes, line_keys.owners, len(texts))]

    docs = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    hashes_df = map_texts(
        docs, hash_keys, "hashes array<bigint>", keep=_TEXT_KEY_COLUMNS
    )
    hashes_df, metrics = materialize_with_metrics(
        hashes_df, count=F.sum(size("hashes"))
    )
    duplicate_filter = build_duplicate_filter(hashes_df, metrics["count"] or 0)
    if (folded_filter := duplicate_filter.fold(max_filter_bytes)) is not None:
        broadcast_filter, input_columns = (
            docs.sparkSession.sparkContext.broadcast(folded_filter),
            _TEXT_KEY_COLUMNS,
        )
    else:
        hits_df = duplicate_filter.suspects(
            hashes_df.select(*_TEXT_KEY_COLUMNS, explode("hashes").alias("hash"))
        )
        docs = docs.join(
            hits_df.groupBy(*_TEXT_KEY_COLUMNS).agg(
                collect_set("hash").alias("suspects")
            ),
            _TEXT_KEY_COLUMNS,
        )
        broadcast_filter, input_columns = None, [*_TEXT_KEY_COLUMNS, "suspects"]

    def probe_filter(
        texts: pa.Array,
        doc_ids: pa.Array,
        text_hashes: pa.Array,
        hits: pa.ListArray | None = None,
    ) -> Columns:
        line_keys = _extract_line_keys(texts, min_chars)
        is_candidate = (
            may_be_duplicate(broadcast_filter.value, line_keys.hashes)
            if broadcast_filter
            else index_in(line_keys.hashes, hits.flatten()) >= 0
        )
        text_indices = line_keys.owners[is_candidate]
        return (
            doc_ids.take(text_indices),
            text_hashes.take(text_indices),
            line_keys.keys.filter(is_candidate),
            line_keys.lines.filter(is_candidate),
        )

    schema = "doc_id bigint, text_hash bigint, key string, lines array<int>"
    candidates_df = materialize(
        flat_map_text_blocks(docs, probe_filter, schema, input_columns)
    )
    drop_materialized(hashes_df, duplicate_filter.table)
    return candidates_df


def find_duplicate_lines(
    docs: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return ``doc_id, text_hash, dropped``, listing the line numbers whose key also occurs in a lower ``doc_id``."""
    candidates_df = find_candidate_duplicate_lines(
        docs.filter(col("doc_id").isNotNull()), min_chars, max_filter_bytes
    )
    id_ranges_df = candidates_df.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_keys_df = id_ranges_df.filter(col("first") < col("last")).drop("last")
    duplicates_df = skew_join(candidates_df, duplicate_keys_df, ["key"]).filter(
        col("doc_id") > col("first")
    )
    dropped_df = materialize(
        duplicates_df.groupBy(*_TEXT_KEY_COLUMNS).agg(
            flatten(collect_list("lines")).alias("dropped")
        )
    )
    drop_materialized(candidates_df)
    return dropped_df


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each row as a ``document`` struct with deduplicated text, plus the original ``n_lines`` and ``n_dropped``.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines whose key has at
    least ``min_chars`` code points are kept only in the lowest ``doc_id`` containing that key.
    Keys are compared exactly, so Bloom filter false positives never affect the result.

    A null or empty text counts as one empty line and is unchanged; a text with all its lines dropped
    becomes empty. Rows that share an ID are treated as one document, and each is returned. Rows with
    a null ID are excluded from deduplication and pass through unchanged. Long texts are not truncated.
    """
    keyed_df = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("document")
    )
    joined_df = keyed_df.join(
        find_duplicate_lines(docs, min_chars, max_filter_bytes),
        _TEXT_KEY_COLUMNS,
        "left",
    )
    text = col("document.text")
    lines = col("lines")
    dropped = col("dropped")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), dropped)
    deduped_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
    return joined_df.withColumn("lines", split(coalesce(text, lit("")), "\n")).select(
        col("document")
        .withField("text", when(dropped.isNull(), text).otherwise(deduped_text))
        .alias("document"),
        size(lines).cast("bigint").alias("n_lines"),
        coalesce(array_size(dropped), lit(0)).cast("bigint").alias("n_dropped"),
    )


def drop_duplicate_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return ``docs`` with text deduplicated by ``dedup_lines``, updating ``n_chars`` (if present) on changed rows."""
    document = col("document")
    if "n_chars" in docs.columns:
        length = F.length(document["text"]).cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", when(col("n_dropped") > 0, length).otherwise(document["n_chars"])
        )
    return (
        dedup_lines(docs, min_chars)
        .select(document.alias("document"))
        .select("document.*")
    )
