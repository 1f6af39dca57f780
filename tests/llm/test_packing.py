"""Tests that every token is packed exactly once, into a near-optimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chordloom.llm.jobs import BYTE_TOKENIZER, best_fit_packing
from chordloom.llm.packing import pack_documents, build_packed_sequences
from chordloom.llm.packing_plan import (
    best_fit_decreasing,
    plan_patterns,
    sequence_count,
)
from chordloom.llm.tokenizing import resolve_tokenizer_path
from tests.compare import index_by_key, to_tuples
from tests.llm.corpora import (
    generate_edge_case_texts,
    create_corpus_df,
    read_sample_column,
)


def assert_packed(result, texts: dict, capacity: int) -> dict[int, list[int]]:
    """Validate the document chunks and their offsets, and return the token IDs of each sequence."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    tokens_by_doc = {
        doc_id: [*encoding.ids, 0] for doc_id, encoding in zip(texts, encodings)
    }
    sequences = defaultdict(list)
    chunks_by_doc = defaultdict(list)
    sorted_rows = sorted(to_tuples(result), key=lambda row: row[-2:])
    for (
        doc_id,
        chunk_index,
        start,
        length,
        checksum,
        sequence_id,
        offset,
    ) in sorted_rows:
        token_ids = tokens_by_doc[doc_id][start : start + length]
        assert checksum == zlib.crc32(np.array(token_ids, "<u4")) and offset == len(
            sequences[sequence_id]
        )
        sequences[sequence_id] += token_ids
        chunks_by_doc[doc_id].append((chunk_index, start, length))
    for doc_id, token_ids in tokens_by_doc.items():
        ends = range(len(token_ids), 0, -capacity)[::-1]
        assert sorted(chunks_by_doc[doc_id]) == [
            (i, max(end - capacity, 0), min(end, capacity))
            for i, end in enumerate(ends)
        ]
    assert max(map(len, sequences.values())) <= capacity
    return sequences


def test_sample_documents_pack_near_optimally(spark, sample_dir):
    sequences = assert_packed(
        best_fit_packing(spark, sample_dir),
        read_sample_column(sample_dir, "text"),
        2048,
    )
    assert len(sequences) <= 1.003 * math.ceil(sum(map(len, sequences.values())) / 2048)


def test_edge_case_texts_and_boundary_lengths_pack_independently_of_partitioning(spark):
    texts = generate_edge_case_texts(1000) + [
        " a" * count for count in (30, 31, 32, 63, 64)
    ]
    sequences = assert_packed(
        pack_documents(create_corpus_df(spark, texts), BYTE_TOKENIZER, 32),
        dict(enumerate(texts)),
        32,
    )
    assert (
        index_by_key(
            build_packed_sequences(
                create_corpus_df(spark, texts, 1), BYTE_TOKENIZER, 32
            ),
            "sequence_id",
            "ids",
        )
        == sequences
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    histogram=st.dictionaries(
        st.integers(1, 40), st.integers(1, 6) | st.integers(1, 10**12)
    )
)
def test_plan_uses_each_chunk_once_and_respects_capacity(histogram):
    packed_counts = Counter()
    for lengths, repeats in plan_patterns(histogram, 40):
        assert repeats > 0 and sum(lengths.elements()) <= 40
        packed_counts.update(
            {length: count * repeats for length, count in lengths.items()}
        )
    assert packed_counts == histogram


@pytest.mark.parametrize(
    "histogram", [{44: 600, 28: 1200}, {34: 600, 22: 1800}], ids=["pair", "triple"]
)
def test_exact_fit_patterns_outperform_best_fit_decreasing(histogram):
    assert (
        sequence_count(plan_patterns(histogram, 100))
        == 600
        < sequence_count(best_fit_decreasing(histogram, 100))
    )
