"""A common interface to public tokenizer files for splitting texts into pre-tokens and encoding them.

A pre-token is a span of text whose boundaries the tokenizer never merges across, so its ids do not
depend on context. Tokenizer files are loaded on the driver and serialised with the tasks.
"""

import json
import os
import unicodedata
from functools import lru_cache
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from chordloom.llm.arrays import (
    WHITE_SPACE,
    Spans,
    byte_class,
    split_at_positions,
    byte_class_mask,
    lists_from_counts,
    map_conditionally,
    strings_to_buffers,
    chunk_by_size,
    strings_to_padded_buffers,
)
from chordloom.llm.blocks import WordCache
from chordloom.llm.transducer import compile_model

_PUNCTUATION = b".,;:!?"
_IS_SPLIT_CANDIDATE = byte_class(WHITE_SPACE + _PUNCTUATION)
_IS_PUNCTUATION = byte_class(_PUNCTUATION)
_LIBRARY_BATCH_BYTES = 1 << 16
_PROBE_TEXT = "It's 3.14, isn't it?  Yes...\n\n\tcafé. A1; x  y : 'll, 42! \n"


class Tokenizer(Protocol):
    def pre_tokens(self, texts: pa.LargeStringArray) -> Spans:
        """Split texts into pre-tokens whose concatenated ids equal the ids of the full text."""

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the 32-bit token ids of each pre-token."""


class JsonTokenizer:
    """Wraps a ``tokenizers`` JSON file, without truncation, padding or added special tokens.

    Texts are split at the start of each whitespace run, and before punctuation that follows a letter
    or digit. Everything else, including normalisation and special tokens, is delegated to the
    library. Raises ValueError if the tokenizer merges across these boundaries.
    """

    def __init__(self, hf_tokenizer: tokenizers.Tokenizer):
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        self._spec = hf_tokenizer.to_str()
        self._library = None
        # Lookup tables that classify a text's final character, indexed by the text's last two bytes.
        self._ends_in_space, self._ends_in_letter = np.zeros((2, 256, 256), bool)
        normalize = (
            hf_tokenizer.normalizer.normalize_str if hf_tokenizer.normalizer else str
        )
        for character in map(chr, range(0x3001)):
            *leading_bytes, last_byte = character.encode()
            suffix_index = (
                leading_bytes[-1] if leading_bytes else slice(None),
                last_byte,
            )
            self._ends_in_space[suffix_index] |= (
                character.isspace() or character == "\N{MONGOLIAN VOWEL SEPARATOR}"
            )
            if len(leading_bytes) < 2 and (normalized := normalize(character)):
                self._ends_in_letter[suffix_index] = (
                    unicodedata.ucd_3_2_0.category(normalized[-1])[0] in "LN"
                )

        probe = _PROBE_TEXT + "".join(
            f"a {token.content} b"
            for token in hf_tokenizer.get_added_tokens_decoder().values()
        )
        parts = (
            self.pre_tokens(pa.array([probe], pa.large_string())).strings().to_pylist()
        )
        expected_ids, *part_ids = (
            hf_tokenizer.encode(text, add_special_tokens=False).ids
            for text in [probe, *parts]
        )
        if expected_ids != list(chain.from_iterable(part_ids)):
            raise ValueError(
                "This tokenizer's pieces depend on text beyond white space or punctuation."
            )

    def pre_tokens(self, texts: pa.LargeStringArray) -> Spans:
        data, offsets = strings_to_buffers(texts)
        split_positions = (
            np.flatnonzero(byte_class_mask(data[1:], _IS_SPLIT_CANDIDATE)) + 1
        )
        suffix_index = (
            data[np.maximum(split_positions - 2, 0)].astype(np.intp) << 8
            | data[split_positions - 1]
        )
        is_punctuation = byte_class_mask(data[split_positions], _IS_PUNCTUATION)
        is_safe_split = np.where(
            is_punctuation,
            self._ends_in_letter.take(suffix_index),
            ~self._ends_in_space.take(suffix_index),
        )
        return split_at_positions(data, offsets, split_positions[is_safe_split])

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        if len(pre_tokens) and self._library is None:
            # Disable the library's parallelism by default, since Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = tokenizers.Tokenizer.from_str(self._spec)
        ids = []
        for rows in chunk_by_size(
            pc.binary_length(pre_tokens).to_numpy(), _LIBRARY_BATCH_BYTES
        ):
            encodings = self._library.encode_batch_fast(
                pre_tokens[rows].to_pylist(), add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return pa.array(ids, pa.list_(pa.int32()))


class ByteLevelTokenizer(JsonTokenizer):
    """Plain byte-level BPE with ids in merge order, using ``tiktoken`` to produce the same ids faster."""

    # The built-in split pattern of byte-level pre-tokenizers.
    _PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    # Pre-tokenization always splits inside this string, so no pre-token can contain it.
    _SEPARATOR = "\x00 \x01"
    # Long pre-tokens overflow tiktoken's regex stack, and its Unicode tables may differ for rare scripts.
    _LONGEST_FAST = 1024
    _RARE_SCRIPT = r"[^\x00-\x{7FF}\x{1E00}-\x{206F}\x{3000}-\x{30FF}\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}]"

    @staticmethod
    def suits(spec: dict) -> bool:
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer["use_regex"]
        ):
            return False
        unsupported_options = [spec["normalizer"], pre_tokenizer["add_prefix_space"]]
        unsupported_options += [
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ]
        unsupported_options += [
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ]
        merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
        return not any(unsupported_options) and merged_ids == sorted(set(merged_ids))

    def __init__(self, hf_tokenizer: tokenizers.Tokenizer):
        super().__init__(hf_tokenizer)
        # Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        to_latin1 = dict(
            enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
        )
        added_tokens = {
            token.content: token_id
            for token_id, token in hf_tokenizer.get_added_tokens_decoder().items()
        }
        ranks = {
            token_text.translate(to_latin1).encode("latin-1"): token_id
            for token_text, token_id in hf_tokenizer.get_vocab().items()
            if token_text not in added_tokens
        }
        self._separator_id = max(hf_tokenizer.get_vocab().values()) + 1
        special_tokens = {**added_tokens, self._SEPARATOR: self._separator_id}
        self._fast = tiktoken.Encoding(
            "file",
            pat_str=self._PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        too_long = pc.greater(pc.binary_length(pre_tokens), self._LONGEST_FAST)
        needs_fallback = pc.or_(
            too_long, pc.match_substring_regex(pre_tokens, self._RARE_SCRIPT)
        )
        return map_conditionally(
            pre_tokens, needs_fallback, self._encode_fast, super().encode
        )

    def _encode_fast(self, pre_tokens: pa.Array) -> pa.ListArray:
        joined, _ = strings_to_padded_buffers(
            pre_tokens, after=self._SEPARATOR.encode()
        )
        ids = self._fast.encode_to_numpy(
            joined.tobytes().decode(), allowed_special="all"
        ).astype(np.int32)
        is_separator = ids == self._separator_id
        return lists_from_counts(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )


class TextEncoder:
    """Encodes full texts, caching results so each distinct pre-token is encoded roughly once per task."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._memo = WordCache(tokenizer.encode)

    def __call__(self, texts: pa.LargeStringArray) -> pa.ListArray:
        pre_tokens = self._tokenizer.pre_tokens(texts)
        codes, cached_ids = self._memo(pre_tokens.strings())
        ids = cached_ids.take(codes)
        return pa.ListArray.from_arrays(ids.offsets.take(pre_tokens.bounds), ids.values)


def resolve_tokenizer_path(file: str) -> str:
    """Return ``file`` as is if it includes a directory, otherwise resolve it against ``$TOKENIZER_DIR``."""
    if os.path.dirname(file):
        return str(file)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a path to {file}, or set TOKENIZER_DIR to the folder that holds it."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def load_tokenizer(file: str) -> Tokenizer:
    """Load a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file."""
    path = resolve_tokenizer_path(file)
    return (
        compile_model(path) if path.endswith(".model") else _load_json_tokenizer(path)
    )


@lru_cache(maxsize=4)
def _load_json_tokenizer(path: str) -> JsonTokenizer:
    hf_tokenizer = tokenizers.Tokenizer.from_file(path)
    is_byte_level = ByteLevelTokenizer.suits(json.loads(hf_tokenizer.to_str()))
    return (
        ByteLevelTokenizer(hf_tokenizer)
        if is_byte_level
        else JsonTokenizer(hf_tokenizer)
    )
