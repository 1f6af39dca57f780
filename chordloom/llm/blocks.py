"""Helpers for applying vectorized functions to a DataFrame's texts in blocks of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chordloom.llm.arrays import (
    factorize,
    strings_to_buffers,
    chunk_by_size,
    buffers_to_strings,
)

BLOCK_BYTES = 1 << 20
# Computations that run once per distinct word benefit more from large blocks than from CPU cache locality.
LARGE_BLOCK_BYTES = 4 << 20
MEMO_BYTES = 16 << 20

Columns = Sequence[np.ndarray | pa.Array | list]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, pa.LargeStringArray]]:
    """Yield the row slice and texts of each block of about ``block_bytes``. A text is never split across blocks."""
    for row_slice in chunk_by_size(pc.binary_length(texts).to_numpy(), block_bytes):
        # Rebuild the array: some Arrow string kernels misread one whose first string is at a non-zero buffer offset.
        yield row_slice, buffers_to_strings(*strings_to_buffers(texts[row_slice]))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns, casting them to the schema's types."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_array(
        column: np.ndarray | pa.Array | list, data_type: pa.DataType
    ) -> pa.Array:
        return (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(
                    list(map(to_arrow_array, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )

    return df.mapInArrow(process_partition, schema)


def flat_map_text_blocks(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    by: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func(texts, *by)`` to each block of texts. It may return any number of rows per block."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice, texts in iter_text_blocks(batch["text"], block_bytes):
            yield func(texts, *[batch[name][row_slice] for name in by])

    return map_batches(docs.select(*by, sanitized_text()), process_batch, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.LargeStringArray], Columns],
    schema: str,
    keep: Sequence[str | Column] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per input row: the ``keep`` columns, followed by the columns computed by ``func(texts)``."""
    selected = docs.select(*keep, sanitized_text())

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        *passthrough_columns, all_texts = batch.columns
        for row_slice, texts in iter_text_blocks(all_texts, block_bytes):
            yield [*[column[row_slice] for column in passthrough_columns], *func(texts)]

    return map_batches(
        selected,
        process_batch,
        StructType(selected.schema.fields[:-1] + StructType.fromDDL(schema).fields),
    )


class WordCache:
    """Applies a vectorized function once per distinct word, caching up to ``MEMO_BYTES`` of results.

    Each task has its own copy. Frequent words tend to appear early, so a full cache never evicts entries.
    """

    def __init__(self, compute: Callable[[pa.LargeStringArray], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._values = compute(self._words)

    def __call__(self, words: pa.LargeStringArray) -> tuple[np.ndarray, pa.Array]:
        """Return ``(codes, values)``, where ``codes`` holds each word's index into ``values``."""
        cached_count = len(self._words)
        codes, vocabulary = factorize(pa.concat_arrays([self._words, words]))
        values = pa.concat_arrays(
            [self._values, self._compute(vocabulary[cached_count:])]
        )
        if vocabulary.nbytes + values.nbytes <= MEMO_BYTES:
            self._words, self._values = vocabulary, values
        return codes[cached_count:], values
