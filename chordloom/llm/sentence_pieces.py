"""SentencePiece encoding and decoding for DataFrames. Neither operation requires a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from chordloom.llm.arrays import chunk_by_size
from chordloom.llm.blocks import (
    BLOCK_BYTES,
    LARGE_BLOCK_BYTES,
    Columns,
    map_batches,
    map_texts,
)
from chordloom.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from chordloom.llm.transducer import compile_model


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each text by shortest-path search over the compiled model.

    Returns ``doc_id, ids, n_tokens, round_trip``. The ids match the SentencePiece library's, without
    BOS or EOS ids. ``round_trip`` is true if they decode to exactly the input text, and false when
    the normaliser rewrites something, such as a literal U+2581. Without byte fallback, consecutive
    unknown characters collapse into one unknown piece. Null and empty texts produce no ids, and long
    texts are not truncated. Rows are processed independently, so duplicate rows and rows with a null
    id each get their own result.
    """
    transducer = compile_model(resolve_tokenizer_path(model_file))
    encoder = TextEncoder(transducer)

    def encode_block(texts: pa.LargeStringArray) -> Columns:
        ids = encoder(texts)
        return (
            ids,
            ids.value_lengths(),
            pc.equal(transducer.decode(ids), texts.cast(pa.large_binary())),
        )

    return map_texts(
        docs,
        encode_block,
        "ids array<int>, n_tokens bigint, round_trip boolean",
        block_bytes=LARGE_BLOCK_BYTES,
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each ``doc_id, ids`` row into ``doc_id, text``.

    Null and empty lists decode to an empty string, and control ids produce no output. Null and
    out-of-vocabulary ids decode as the unknown piece. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    transducer = compile_model(resolve_tokenizer_path(model_file))

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for rows in chunk_by_size(
            batch["ids"].value_lengths().fill_null(0).to_numpy(), BLOCK_BYTES
        ):
            yield batch["doc_id"][rows], transducer.decode(batch["ids"][rows])

    decoded = map_batches(
        encoded.select("doc_id", "ids"), decode_batch, "doc_id bigint, text binary"
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))
