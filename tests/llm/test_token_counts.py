"""Tests that token counts computed from distinct pre-tokens match each reference library's encoding length."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from chordloom.llm.jobs import BYTE_TOKENIZER, PIECE_MODEL, WORD_TOKENIZER, token_counts
from chordloom.llm.token_counts import count_tokens
from chordloom.llm.tokenizing import load_tokenizer, resolve_tokenizer_path
from tests.compare import index_by_key
from tests.llm.corpora import (
    generate_edge_case_texts,
    create_corpus_df,
    read_sample_column,
)


def reference_token_counts(tokenizer_file: str, texts: list[str]) -> list[int]:
    if tokenizer_file.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(
                    model_file=resolve_tokenizer_path(tokenizer_file)
                ).encode(texts),
            )
        )
    return list(
        map(
            len,
            Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file)).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    )


@pytest.mark.parametrize(
    "file, max_frequent",
    [
        (WORD_TOKENIZER, 0),
        (WORD_TOKENIZER, 10**6),
        (BYTE_TOKENIZER, 50),
        (PIECE_MODEL, 50),
    ],
)
def test_edge_case_counts_match_reference_for_any_frequent_pre_token_limit(
    spark, file, max_frequent
):
    texts = [text or "" for text in generate_edge_case_texts(2000)]
    counts_df = count_tokens(
        create_corpus_df(spark, generate_edge_case_texts(2000)), file, max_frequent
    )
    expected = zip(
        [len(text.encode()) for text in texts], reference_token_counts(file, texts)
    )
    assert index_by_key(counts_df, "doc_id", "n_bytes", "n_tokens") == dict(
        enumerate(expected)
    )


def test_sample_documents_match_reference(spark, sample_dir):
    texts = read_sample_column(sample_dir, "text")
    expected = [
        (count, count > 2048)
        for count in reference_token_counts(WORD_TOKENIZER, list(texts.values()))
    ]
    assert index_by_key(
        token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    ) == dict(zip(texts, expected))


def test_rejects_context_dependent_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="depend on text beyond"):
        load_tokenizer(str(tmp_path / "prefixed.json"))
