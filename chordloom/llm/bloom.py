"""A pair of Bloom filters that detects which hashes may be duplicated in a table.

Each hash sets four bits of one 64-bit word, one in each 16-bit lane. Filter pairs can be merged in any
order: a bit is seen twice if either pair has seen it twice or both have seen it once. The seen-once filter
grows with the input and exists only as shards inside tasks. The seen-twice filter is materialized as a
sparse table, which can be joined against or, within a size limit, folded into an array sent to every task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftright

from chordloom.llm.arrays import run_starts
from chordloom.llm.blocks import Columns, map_batches
from chordloom.operators.joins import skew_join
from chordloom.sources.scratch import materialize_with_count

_HASHES_PER_WORD = 2
# Folding this many words into one gives a false positive rate of about 3%.
_MAX_FOLD = 8
_MAX_SHARD_WORDS = 1 << 21
_LANE_SHIFTS = range(0, 64, 16)


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return each hash's bit mask. The top 16 bits of a hash determine its mask, and the low bits its word index."""
    return np.bitwise_or.reduce(
        [1 << (shift + (hashes >> (48 + shift // 4) & 15)) for shift in _LANE_SHIFTS]
    )


def _next_power_of_two(number: int) -> int:
    return 1 << max(number - 1, 0).bit_length()


def _merge_filter_words(
    word: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sparse filter entries into one entry per word index."""
    order = np.argsort(word)
    word = word[order]
    once = once[order]
    twice = twice[order]
    starts = run_starts(word)
    bit_counts = np.add.reduceat(
        np.unpackbits(once.view(np.uint8)).reshape(-1, 64), starts, dtype=np.int32
    )
    repeated_bits = np.packbits(bit_counts > 1).view(np.int64)
    return (
        word[starts],
        np.bitwise_or.reduceat(once, starts),
        np.bitwise_or.reduceat(twice, starts) | repeated_bits,
    )


def may_be_duplicate(folded_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return True for every hash that the folded filter has seen twice, and for a few false positives."""
    masks = _bit_masks(hashes)
    return folded_filter[hashes & (len(folded_filter) - 1)] & masks == masks


class DuplicateBloomFilter(NamedTuple):
    """A sparse filter of ``size`` words, stored as a ``table`` of ``word, twice`` with ``used`` rows."""

    table: DataFrame
    used: int
    size: int

    def fold(self, max_bytes: int) -> np.ndarray | None:
        """Fold the filter into an array of at most ``max_bytes``, or return None if false positives would be too many."""
        length = min(
            _next_power_of_two(self.used), _next_power_of_two(max_bytes // 16 + 1)
        )
        if self.used > _MAX_FOLD * length:
            return None
        word, twice = (
            self.table.groupBy(col("word") % length)
            .agg(bit_or("twice"))
            .toArrow()
            .columns
        )
        folded_filter = np.zeros(length, np.int64)
        folded_filter[word.to_numpy()] = twice.to_numpy()
        return folded_filter

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``hash`` may be a duplicate, by joining against the filter table."""
        hash_col = col("hash")
        one = lit(1).cast("bigint")
        bit_positions = [
            shift + shiftright(hash_col, 48 + shift // 4).bitwiseAND(15)
            for shift in _LANE_SHIFTS
        ]
        mask = sum(
            call_function("shiftleft", one, position.cast("int"))
            for position in bit_positions
        )
        probed = skew_join(
            df.withColumn("word", hash_col.bitwiseAND(self.size - 1)),
            self.table,
            ["word"],
        )
        return probed.filter(col("twice").bitwiseAND(mask) == mask).select(*df.columns)


def build_duplicate_filter(
    hashes: DataFrame, expected_count: int
) -> DuplicateBloomFilter:
    """Build the seen-twice filter from the array column ``hashes``, sized for ``expected_count`` values in total."""
    num_words = _next_power_of_two(expected_count // _HASHES_PER_WORD)
    num_partitions = int(hashes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words_per_shard = min(
        _next_power_of_two(num_words // (8 * num_partitions)), _MAX_SHARD_WORDS
    )

    def build_partial_filter(batch: pa.RecordBatch) -> Iterator[Columns]:
        if len(values := batch["hashes"].flatten().to_numpy()):
            yield _merge_filter_words(
                values & (num_words - 1), _bit_masks(values), np.zeros_like(values)
            )

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = np.zeros((2, words_per_shard), np.int64)
        shard_offset = key[0].as_py() * words_per_shard
        for batch in batches:
            word, once, twice = _merge_filter_words(
                *[batch[name].to_numpy() for name in ("word", "once", "twice")]
            )
            seen_twice[word - shard_offset] |= (
                twice | seen_once[word - shard_offset] & once
            )
            seen_once[word - shard_offset] |= once
        # Drop words with an all-zero lane, since they cannot match any hash.
        used_words = np.flatnonzero(
            seen_twice.view(np.uint16).reshape(-1, 4).all(axis=1)
        )
        yield pa.record_batch(
            {"word": used_words + shard_offset, "twice": seen_twice[used_words]}
        )

    partial_filters = map_batches(
        hashes.select("hashes"),
        build_partial_filter,
        "word bigint, once bigint, twice bigint",
    )
    shards = partial_filters.withColumn(
        "shard", shiftright("word", words_per_shard.bit_length() - 1)
    ).groupBy("shard")
    return DuplicateBloomFilter(
        *materialize_with_count(
            shards.applyInArrow(merge_shard, "word bigint, twice bigint")
        ),
        num_words,
    )
