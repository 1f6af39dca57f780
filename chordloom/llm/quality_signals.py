"""Exact text statistics used by the quality rules, computed in a single pass."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from chordloom.llm.arrays import (
    WHITE_SPACE,
    byte_class,
    count_pairs,
    factorize,
    byte_class_mask,
    split_lines,
    counts_to_group_ids,
    sorted_unique,
    find_word_spans,
    strings_to_padded_buffers,
)
from chordloom.llm.blocks import Columns, map_texts

WINDOW_WORDS = 8

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_capitals": "characters from A to Z",
    "n_non_letters": "ASCII digits and punctuation",
    "n_lines": "lines with a word",
    "n_dup_lines": "those of them that equal an earlier line",
    "n_stutters": "words that equal the word before",
    "n_repeat_words": f"words within a run of {WINDOW_WORDS} that the text has more than once",
}

_BYTE_CLASSES = {
    "word_chars": byte_class(
        set(range(256)) - set(WHITE_SPACE) - set(range(0x80, 0xC0))
    ),
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_non_letters": byte_class((string.digits + string.punctuation).encode()),
}


def _find_repeated_window_positions(
    word_codes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the positions of words covered by a ``WINDOW_WORDS``-gram that repeats within its text.

    Prefix doubling gives n-grams collision-free ids: a 2n-gram is keyed by the ids of its two halves.
    An n-gram can repeat only if both halves do, so each step prunes most of the candidates.
    """
    starts = np.arange(len(word_codes))
    keys = text_indices << 32 | word_codes
    ngram_size = 1
    while True:
        ngram_ids, _ = factorize(pa.array(keys))
        repeated = np.flatnonzero(np.bincount(ngram_ids).take(ngram_ids) > 1)
        starts = starts.take(repeated)
        ngram_ids = ngram_ids.take(repeated)
        if ngram_size == WINDOW_WORDS:
            return sorted_unique((starts[:, None] + np.arange(ngram_size)).ravel())
        id_by_position = np.full(len(word_codes) + ngram_size, -1)
        id_by_position[starts] = ngram_ids
        starts = starts[id_by_position.take(starts + ngram_size) >= 0]
        starts = starts[
            text_indices.take(starts) == text_indices.take(starts + ngram_size)
        ]
        keys = id_by_position.take(starts) << 32 | id_by_position.take(
            starts + ngram_size
        )
        ngram_size = 2 * ngram_size


def _count_signals(texts: pa.LargeStringArray) -> Columns:
    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    data, offsets = strings_to_padded_buffers(texts, after=b"\n")
    counts = {
        name: np.add.reduceat(
            byte_class_mask(data, table), offsets[:-1], dtype=np.int32
        )
        for name, table in _BYTE_CLASSES.items()
    }

    lines, lines_per_text = split_lines(texts)
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    line_text_indices = counts_to_group_ids(lines_per_text)[has_word]
    counts["n_lines"] = count_per_text(line_text_indices)
    counts["n_dup_lines"] = counts["n_lines"] - count_per_text(
        count_pairs(line_text_indices, factorize(lines)[0][has_word])[0]
    )

    words = find_word_spans(texts)
    word_codes = factorize(words.strings())[0]
    text_indices = words.owners()
    counts["n_words"] = words.counts()
    counts["n_stutters"] = count_per_text(
        text_indices[1:][
            (word_codes[1:] == word_codes[:-1])
            & (text_indices[1:] == text_indices[:-1])
        ]
    )
    counts["n_repeat_words"] = count_per_text(
        text_indices[_find_repeated_window_positions(word_codes, text_indices)]
    )
    return [counts[name] for name in COUNTS]


def compute_quality_signals(
    docs: DataFrame, keep_columns: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_columns`` and all ``COUNTS`` for each row. Counts are zero for null and empty texts."""
    return map_texts(
        docs,
        _count_signals,
        ", ".join(f"{name} bigint" for name in COUNTS),
        keep_columns,
    )
