"""Pack tokenised documents into fixed-length training sequences.

A single plan for the whole corpus is built from the histogram of piece lengths. Each piece is then
assigned by its rank among pieces of the same length, so planning does not shuffle any tokens.
"""

import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, flatten, struct, when

from chordloom.functions.arrays import collect_in_order
from chordloom.llm.arrays import (
    counts_to_offsets,
    lists_from_counts,
    counts_to_group_ids,
)
from chordloom.llm.blocks import LARGE_BLOCK_BYTES, Columns, flat_map_text_blocks
from chordloom.llm.packing_plan import PackingPattern, plan_patterns
from chordloom.llm.tokenizing import TextEncoder, load_tokenizer
from chordloom.operators.ordering import with_row_number
from chordloom.sources.scratch import materialize

CAPACITY = 2048

_SLOT_COLUMN_NAMES = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise each row and return ``doc_id, piece, start, length, ids_crc32`` (and optionally ``ids``) per piece.

    ``eos_id`` is appended to every document, so a null or empty text yields one token. Only documents
    longer than ``capacity`` are split: the first piece holds the remainder and the rest are full.
    Duplicate rows and rows with a null id are treated as ordinary documents. The checksum is computed
    over the token ids as little-endian 32-bit integers.
    """
    encoder = TextEncoder(load_tokenizer(tokenizer_file))

    def split_block(texts: pa.LargeStringArray, doc_ids: pa.Array) -> Columns:
        encoded = encoder(texts)
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_id
        ).astype("<i4", copy=False)
        piece_counts = token_counts // capacity + 1
        doc_idx = counts_to_group_ids(piece_counts)
        piece_idx = np.arange(len(doc_idx)) - counts_to_offsets(piece_counts)[doc_idx]
        end = (token_counts % capacity + 1)[doc_idx] + piece_idx * capacity
        length = np.minimum(end, capacity)
        checksums = [
            zlib.crc32(ids[start:stop])
            for start, stop in pairwise(counts_to_offsets(length).tolist())
        ]
        columns = [doc_ids.take(doc_idx), piece_idx, end - length, length, checksums]
        return [*columns, lists_from_counts(ids, length)] if with_ids else columns

    schema = (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    return flat_map_text_blocks(
        docs, split_block, schema, by=["doc_id"], block_bytes=LARGE_BLOCK_BYTES
    )


def _slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, with the rank range of its pieces and the position of the first."""
    next_rank, next_sequence = {}, 0
    for lengths, repeats in patterns:
        offset = 0
        for length, per_sequence in sorted(lengths.items(), reverse=True):
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_sequence * repeats
            yield length, first_rank, next_rank[
                length
            ], per_sequence, next_sequence, offset
            offset += per_sequence * length
        next_sequence += repeats


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``split_into_pieces``. Both are zero-based with no gaps.

    Pieces of equal length are ordered by ``doc_id`` and ``piece``, so the result is deterministic
    regardless of how the input is partitioned.
    """
    pieces = materialize(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}."
        )
    plan = np.array(list(_slots(plan_patterns(histogram, capacity))), np.int64).reshape(
        -1, len(_SLOT_COLUMN_NAMES)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMN_NAMES, plan.T)))
    )

    ranked = with_row_number(
        pieces, "rank", ["length"], ["doc_id", "piece", "ids_crc32"]
    )
    in_slot = (col("rank") >= col("first_rank")) & (col("rank") < col("end_rank"))
    # Safe to broadcast: the plan size is bounded by the capacity, regardless of the number of pieces.
    assigned = ranked.join(broadcast(slots), "length").filter(in_slot)
    return assigned.select(
        *pieces.columns,
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Return the sequence and offset of each document piece. See ``split_into_pieces`` for edge cases."""
    return assign_pieces_to_sequences(
        split_into_pieces(docs, tokenizer_file, capacity, eos_id), capacity
    )


def build_packed_sequences(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Pack like ``pack_documents``, returning one training row per sequence: ``sequence_id, ids, doc_ids, lengths``."""
    assigned = assign_pieces_to_sequences(
        split_into_pieces(docs, tokenizer_file, capacity, eos_id, with_ids=True),
        capacity,
    )
    pieces = collect_in_order(struct("ids", "doc_id", "length"), "offset")
    return assigned.groupBy("sequence_id").agg(
        flatten(pieces["ids"]).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )
