"""Per-document token counts, computed by encoding each distinct pre-token in the corpus once.

Pre-token frequencies are heavily skewed, so the most frequent ones are joined map-side against a
bounded lookup table and only the long tail goes through a shuffle join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from chordloom.llm.arrays import count_pairs, factorize, index_in, lists_from_group_ids
from chordloom.llm.blocks import (
    LARGE_BLOCK_BYTES,
    Columns,
    map_batches,
    map_texts,
    flat_map_text_blocks,
)
from chordloom.llm.tokenizing import Tokenizer, load_tokenizer
from chordloom.operators.joins import skew_join
from chordloom.sources.scratch import materialize

MAX_FREQUENT_PRE_TOKENS = 500_000
_MAX_FREQUENT_PRE_TOKEN_BYTES = 64


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_frequent: int = MAX_FREQUENT_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each row.

    Counts match the tokenizer's native library with no special tokens added. Null and empty texts
    count as zero, and long texts are not truncated. Duplicate rows and rows with a null id each get
    their own result. The map-side lookup table holds at most ``max_frequent`` pre-tokens of up to 64
    bytes; this limit affects the query plan but never the counts.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    vocabulary = materialize(build_pre_token_table(docs, tokenizer))
    frequent = _top_pre_tokens(vocabulary, max_frequent)
    partial_counts = _join_frequent(docs, tokenizer, frequent).withColumn(
        "row", monotonically_increasing_id()
    )
    partial_counts = materialize(partial_counts)

    rare = skew_join(
        partial_counts.select("row", inline("rare")),
        vocabulary.drop("occurrences"),
        ["pre_token"],
    )
    rare_counts = rare.groupBy("row").agg(
        F.sum(col("frequency") * col("n_pieces")).alias("rare_tokens")
    )
    n_tokens = col("frequent_tokens") + coalesce("rare_tokens", lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def build_pre_token_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and encoded length ``n_pieces``."""

    def count_pre_tokens(texts: pa.LargeStringArray) -> Columns:
        codes, uniques = factorize(tokenizer.pre_tokens(texts).strings())
        return uniques, np.bincount(codes)

    def add_piece_counts(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield *batch.columns, tokenizer.encode(batch["pre_token"]).value_lengths()

    block_counts = flat_map_text_blocks(
        docs,
        count_pre_tokens,
        "pre_token string, occurrences bigint",
        block_bytes=LARGE_BLOCK_BYTES,
    )
    totals = block_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_batches(
        totals, add_piece_counts, "pre_token string, occurrences bigint, n_pieces int"
    )


def _top_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent pre-tokens, using a histogram cutoff to avoid a global sort."""
    bucket = floor(8 * log2("occurrences"))
    candidates = vocabulary.filter(
        octet_length("pre_token") <= _MAX_FREQUENT_PRE_TOKEN_BYTES
    ).withColumn("level", bucket)
    cutoff_bucket, total = 0, 0
    for bucket_id, count in sorted(
        candidates.groupBy("level").count().collect(), reverse=True
    ):
        if (total := total + count) > limit:
            cutoff_bucket = bucket_id
            break
    return (
        candidates.filter(col("level") > cutoff_bucket)
        .select("pre_token", "n_pieces")
        .toArrow()
    )


def _join_frequent(
    docs: DataFrame, tokenizer: Tokenizer, frequent: pa.Table
) -> DataFrame:
    """Count each row's tokens from frequent pre-tokens, and list the rest with their frequencies in ``rare``."""
    lookup_keys = frequent["pre_token"].combine_chunks().cast(pa.large_string())
    piece_counts = np.append(frequent["n_pieces"].to_numpy(), 0)

    def join_block(texts: pa.LargeStringArray) -> Columns:
        pre_tokens = tokenizer.pre_tokens(texts)
        codes, uniques = factorize(pre_tokens.strings())
        row_indices, pair_codes, frequencies = count_pairs(pre_tokens.owners(), codes)
        lookup_indices = index_in(uniques, lookup_keys)[pair_codes]
        token_counts = np.bincount(
            row_indices, frequencies * piece_counts[lookup_indices], len(texts)
        ).astype(np.int64)
        unmatched = np.flatnonzero(lookup_indices < 0)
        rare = pa.StructArray.from_arrays(
            [uniques.take(pair_codes[unmatched]), frequencies[unmatched]],
            ["pre_token", "frequency"],
        )
        return (
            pc.binary_length(texts),
            token_counts,
            lists_from_group_ids(rare, row_indices[unmatched], len(texts)),
        )

    schema = "n_bytes bigint, frequent_tokens bigint, rare array<struct<pre_token: string, frequency: bigint>>"
    return map_texts(docs, join_block, schema, block_bytes=LARGE_BLOCK_BYTES)
