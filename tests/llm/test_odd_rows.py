"""Tests that every operator handles nulls, duplicate rows, very long texts, column name conflicts and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, nullif, unhex, when

from chordloom.llm.fingerprints import fingerprint_documents
from chordloom.llm.jobs import BYTE_TOKENIZER, PIECE_MODEL, WORD_TOKENIZER
from chordloom.llm.language_id import identify_languages, train_language_model
from chordloom.llm.licenses import scan_licenses
from chordloom.llm.line_dedup import dedup_lines
from chordloom.llm.near_duplicates import near_duplicate_groups
from chordloom.llm.packing import pack_documents
from chordloom.llm.quality import judge_quality
from chordloom.llm.sentence_pieces import encode_pieces
from chordloom.llm.token_counts import count_tokens
from chordloom.llm.toxicity import score_toxicity, train_toxicity_model
from tests.compare import to_tuples
from tests.llm.corpora import create_corpus_df, generate_prose

IDS = [None, -(2**63), 1, 2, 2, 3, 4, 2**63 - 1]
CONFLICTING_COLUMNS = "score kept n_words ids length row key lines document text_hash bucket count toxic _key_hash a.b".split()

OPERATORS = {
    "sentence_pieces": lambda docs: encode_pieces(docs, PIECE_MODEL).drop("ids"),
    "line_dedup": lambda docs: dedup_lines(docs).select(
        "document.doc_id", "n_lines", "n_dropped"
    ),
    "token_counts": lambda docs: count_tokens(docs, WORD_TOKENIZER),
    "packing": lambda docs: pack_documents(docs, BYTE_TOKENIZER).filter("piece = 0"),
    "licenses": scan_licenses,
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, docs.selectExpr("doc_id", "doc_id % 2 toxic"))
    ),
    "fingerprints": fingerprint_documents,
    "quality": judge_quality,
    "near_duplicates": near_duplicate_groups,
    "language_id": lambda docs: identify_languages(
        docs, train_language_model(docs, PIECE_MODEL)
    ).drop("score"),
}


def create_edge_case_documents(spark) -> DataFrame:
    """Create synthetic edge-case documents. The text of document 4 deliberately ends in an invalid UTF-8 byte."""
    short_text = generate_prose(Random(0), 5)
    long_text = generate_prose(Random(1), 20_000, "\n")
    texts = [
        short_text,
        None,
        "",
        short_text,
        short_text,
        long_text,
        "broken",
        short_text,
    ]
    docs = create_corpus_df(
        spark, texts, 2, doc_id=IDS, lang=[None, "en"] * 4, source=["web", None] * 4
    )
    text_with_invalid_utf8 = when(
        col("doc_id") == 4, unhex(lit("61FF")).cast("string")
    ).otherwise(col("text"))
    return docs.withColumns(
        {"text": text_with_invalid_utf8, "n_chars": nullif("n_chars", lit(0))}
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *[create_map(lit(name), lit(1)).alias(name) for name in CONFLICTING_COLUMNS],
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_and_ignores_extra_columns(spark, name):
    docs = create_edge_case_documents(spark)
    with ThreadPoolExecutor() as pool:
        input_dfs = [docs, with_conflicting_columns(docs), create_corpus_df(spark, [])]
        baseline, with_conflicts, empty = pool.map(
            lambda df: OPERATORS[name](df).toArrow(), input_dfs
        )
    assert Counter(baseline["doc_id"].to_pylist()) == Counter(IDS)
    assert sorted(map(repr, to_tuples(with_conflicts))) == sorted(
        map(repr, to_tuples(baseline))
    )
    assert (empty.num_rows, empty.schema.names, empty.schema.types) == (
        0,
        baseline.schema.names,
        baseline.schema.types,
    )
