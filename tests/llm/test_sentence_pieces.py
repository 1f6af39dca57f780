"""Tests that the transducer's token IDs and decoded texts match the SentencePiece library."""

import struct
import unicodedata
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from chordloom.llm import blocks, lattice
from chordloom.llm.jobs import PIECE_MODEL, sentence_pieces
from chordloom.llm.sentence_pieces import decode_pieces, encode_pieces
from chordloom.llm.token_counts import count_tokens
from chordloom.llm.tokenizing import TextEncoder, load_tokenizer, resolve_tokenizer_path
from tests.compare import index_by_key
from tests.llm.corpora import (
    generate_edge_case_texts,
    create_corpus_df,
    read_sample_column,
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def encode(model_file: str, texts: list[str]) -> list[list[int]]:
    return TextEncoder(load_tokenizer(model_file))(
        pa.array(texts, pa.large_string())
    ).to_pylist()


def write_model(
    path, scores: dict[str, float], model_type: int, byte_fallback: bool = True
) -> str:
    """Write a model file with the given pieces and the default normaliser, which collapses spaces."""

    def encode_proto_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [("<unk>", 0, 2), *[(piece, score, 1) for piece, score in scores.items()]]
    entries += [(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)]
    pieces = [
        encode_proto_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in entries
    ]
    trainer_spec = bytes([0x18, model_type, 0x98, 0x02, byte_fallback])
    path.write_bytes(
        b"".join(encode_proto_field(1, piece) for piece in pieces)
        + encode_proto_field(2, trainer_spec)
    )
    return str(path)


def write_model_with_normaliser(
    model_file: str,
    path: Path,
    rule: str,
    add_prefix: bool = True,
    collapse_whitespace: bool = True,
) -> str:
    """Copy a model and append a built-in SentencePiece normaliser; later protobuf fields override earlier ones."""
    normaliser = SentencePieceNormalizer(
        rule_name=rule,
        add_dummy_prefix=add_prefix,
        escape_whitespaces=True,
        remove_extra_whitespaces=collapse_whitespace,
    )
    path.write_bytes(
        Path(model_file).read_bytes() + normaliser.serialized_model_proto()
    )
    return str(path)


def generate_unnormalised_texts() -> list[str]:
    """Return random mixes of ligatures, width variants, combining marks, whitespace and control characters, plus the full BMP."""
    rng = Random(0)
    chars = [
        *"aeEo  ▁ﬁ①Ａｶﾞ¨㍿\u0301\u0302\u0323\u00a0\u200b\x01\x00\t\n",
        *unicodedata.normalize("NFD", "한"),
    ]
    random_texts = [
        "".join(rng.choices(chars, k=rng.randrange(9))) for _ in range(2000)
    ]
    return [*random_texts, "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))]


def test_edge_case_encoding_and_decoding_match_reference(spark, library):
    texts = generate_edge_case_texts()
    expected = library.encode([text or "" for text in texts])
    encoded_df = encode_pieces(create_corpus_df(spark, texts), PIECE_MODEL)
    assert index_by_key(encoded_df, "doc_id", "ids", "n_tokens", "round_trip") == {
        doc_id: (ids, len(ids), "▁" not in (texts[doc_id] or ""))
        for doc_id, ids in enumerate(expected)
    }
    assert index_by_key(
        decode_pieces(encoded_df, PIECE_MODEL), "doc_id", "text"
    ) == dict(enumerate(library.decode(expected)))


def test_sample_documents_match_reference(spark, sample_dir, library):
    expected = {
        doc_id: (library.encode(text), True)
        for doc_id, text in read_sample_column(sample_dir, "text").items()
    }
    assert (
        index_by_key(sentence_pieces(spark, sample_dir), "doc_id", "ids", "round_trip")
        == expected
    )


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.text() | st.text("ab -=*\n", max_size=80), min_size=1, max_size=20
    )
)
def test_arbitrary_text_and_tied_merges_match_reference(library, texts):
    assert encode(PIECE_MODEL, texts) == library.encode(texts)


def test_text_without_split_points_is_encoded_in_windows(library, monkeypatch):
    monkeypatch.setattr(lattice, "WINDOW_BYTES", 1001)
    texts = [
        "a" * 9000 + " the end",
        "short",
        " " * 5000,
        "на" * 3000,
        "".join(Random(0).choices("acgt", k=9000)),
    ]
    assert encode(PIECE_MODEL, texts) == library.encode(texts)


def test_full_cache_does_not_affect_encoding(library, monkeypatch):
    monkeypatch.setattr(blocks, "MEMO_BYTES", 400)
    encoder = TextEncoder(load_tokenizer(PIECE_MODEL))
    for text in generate_edge_case_texts(60)[7:]:
        assert encoder(pa.array([text], pa.large_string())).to_pylist() == [
            library.encode(text)
        ]


@pytest.mark.parametrize("byte_fallback", [True, False], ids=["bytes", "unknown"])
@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_models_with_random_scores_match_reference(tmp_path, model_type, byte_fallback):
    rng = Random(model_type)
    vocab = [
        *"▁abc",
        *["".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(60)],
        "▁a",
    ]
    scores = {piece: -rng.uniform(1, 9) for piece in vocab}
    path = write_model(tmp_path / "small.model", scores, model_type, byte_fallback)
    texts = ["".join(rng.choices("aabbcc  é", k=rng.randrange(14))) for _ in range(500)]
    reference = SentencePieceProcessor(model_file=path)
    for actual, expected in zip(encode(path, texts), reference.encode(texts)):
        # In a unigram model, permutations of the same pieces tie for the shortest path.
        assert actual == expected or (
            model_type == 1 and sorted(actual) == sorted(expected)
        )
        assert reference.decode(actual) == reference.decode(expected)


@pytest.mark.parametrize(
    ("rule", "prefix", "collapse"),
    [
        ("nmt_nfkc", True, True),
        ("nmt_nfkc_cf", True, False),
        ("nfkc", False, True),
        ("identity", True, True),
    ],
)
def test_normalisers_match_reference(tmp_path, rule, prefix, collapse):
    path = write_model_with_normaliser(
        resolve_tokenizer_path(PIECE_MODEL),
        tmp_path / "normalising.model",
        rule,
        prefix,
        collapse,
    )
    reference = SentencePieceProcessor(model_file=path)
    texts = generate_unnormalised_texts()
    expected = reference.encode(texts)
    assert encode(path, texts) == expected
    decoded = load_tokenizer(path).decode(pa.array(expected, pa.list_(pa.int32())))
    assert decoded.cast(pa.large_string()).to_pylist() == reference.decode(expected)


def test_dataframe_operators_with_normaliser_and_no_byte_fallback(spark, tmp_path):
    scores = {"▁": -2.0, "a": -3.0, "f": -4.0, "i": -4.1, "fi": -4.3, "▁a": -3.7}
    base_model_path = write_model(
        tmp_path / "plain.model", scores, 1, byte_fallback=False
    )
    path = write_model_with_normaliser(
        base_model_path, tmp_path / "normalising.model", "nmt_nfkc"
    )
    reference = SentencePieceProcessor(model_file=path)
    texts = generate_edge_case_texts() + generate_unnormalised_texts()
    docs = create_corpus_df(spark, texts)
    expected = reference.encode([text or "" for text in texts])
    encoded_df = encode_pieces(docs, path)
    assert index_by_key(encoded_df, "doc_id", "ids") == dict(enumerate(expected))
    assert index_by_key(decode_pieces(encoded_df, path), "doc_id", "text") == dict(
        enumerate(reference.decode(expected))
    )
    assert index_by_key(count_tokens(docs, path), "doc_id", "n_tokens") == dict(
        enumerate(map(len, expected))
    )


@pytest.mark.parametrize(
    ("model_type", "reason"),
    [(3, "a type other than"), (2, "only within longer pieces")],
)
def test_rejects_unsupported_model(tmp_path, model_type, reason):
    with pytest.raises(ValueError, match=reason):
        load_tokenizer(
            write_model(tmp_path / "odd.model", {"a": -1.0, "ab": -2.0}, model_type)
        )


def test_decode_handles_null_special_and_invalid_token_ids(spark, library):
    hello_ids = library.encode("Hello")
    partial_utf8_id = library.piece_to_id("<0xC3>")
    rows = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -1, 32000],
        [partial_utf8_id],
        [1],
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, ids array<int>"),
        PIECE_MODEL,
    )
    assert index_by_key(decoded_df, "doc_id", "text") == dict(
        enumerate(["", "", "Hello", "Hello" + " ⁇ " * 3, "�", ""])
    )
