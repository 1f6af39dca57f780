"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language has its own probability distribution over pieces. A text's likelihood is marginalized
over all segmentations, so no language is penalized by a tokenization that favors another.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from chordloom.functions.draws import uniform
from chordloom.llm.arrays import (
    Spans,
    count_pairs,
    split_at_positions,
    factorize,
    index_in,
    strings_to_padded_buffers,
)
from chordloom.llm.blocks import (
    LARGE_BLOCK_BYTES,
    Columns,
    WordCache,
    map_batches,
    map_texts,
    flat_map_text_blocks,
)
from chordloom.llm.corpus import filter_by_ids
from chordloom.llm.lattice import LATTICE_BYTES, Lattice, PieceTrie
from chordloom.llm.piece_model import read_piece_model
from chordloom.llm.tokenizing import resolve_tokenizer_path
from chordloom.operators.ordering import top_n_per_group
from chordloom.sources.scratch import drop_materialized, materialize

UNDETERMINED = "und"
MAX_EXAMPLES = 1000
MAX_LANGUAGES = 500
ITERATIONS = 3

# Smoothing: the total pseudo-count per language, spread uniformly over the vocabulary, and the
# interpolation weight of the mean distribution across all languages.
_UNIFORM_PRIOR, _BORROWED = 10.0, 0.01
_MAX_WORD_LENGTH = 256


class LanguageModel(NamedTuple):
    """Per-language unigram models. ``log_probabilities`` has shape (pieces, languages)."""

    lexicon: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


@lru_cache(maxsize=4)
def _vocabulary(path: str) -> tuple[PieceTrie, int]:
    model = read_piece_model(path)
    return PieceTrie(model.pieces, model.byte_ids or [model.unknown_id] * 256), len(
        model.scores
    )


def _words(lexicon: PieceTrie, texts: pa.LargeStringArray) -> Spans:
    """Split texts into words that no piece can cross. Long words are also split every ``_MAX_WORD_LENGTH`` bytes."""
    data, bounds = strings_to_padded_buffers(pc.utf8_lower(texts), before=b" ")
    words = lexicon.words(data, bounds)
    if not len(
        long_words := np.flatnonzero(words.ends - words.starts > _MAX_WORD_LENGTH)
    ):
        return words
    splits = np.concatenate(
        [
            np.arange(words.starts[i], words.ends[i], _MAX_WORD_LENGTH)
            for i in long_words
        ]
    )
    while (is_continuation_byte := data[splits] & 0xC0 == 0x80).any():
        splits -= is_continuation_byte
    return split_at_positions(data, bounds, np.concatenate([words.starts, splits]))


def _log_add_exp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(a, b) + np.log(1 + np.exp(np.maximum(-np.abs(a - b), -30)))


def forward_log_probabilities(
    lattice: Lattice, log_probabilities: np.ndarray, backwards: bool = False
) -> np.ndarray:
    """Run the forward algorithm, returning each node's total log probability over all paths from its word's start.

    If ``backwards`` is set, sum over the paths from each node to its word's end instead.
    """
    log_sums = np.full(
        (lattice.node_count, *log_probabilities.shape[1:]),
        -1e30,
        log_probabilities.dtype,
    )
    log_sums[lattice.last if backwards else lattice.first] = 0
    for source, target, piece in lattice.layers(backwards):
        if backwards:
            np.logaddexp.at(
                log_sums, source, log_sums[target] + log_probabilities[piece]
            )
        else:
            incoming = log_sums.take(source, axis=0) + log_probabilities.take(
                piece, axis=0
            )
            log_sums[target] = _log_add_exp(log_sums.take(target, axis=0), incoming)
    return log_sums


def _expected_counts(word_counts_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece in each language's words under the current model (the E-step)."""
    languages = pa.array(model.languages)
    vocab_size = len(model.log_probabilities)

    def compute_batch_counts(batch: pa.RecordBatch) -> Iterator[Columns]:
        lang_ids = index_in(batch["lang"], languages)
        for lang_id in np.unique(lang_ids):
            lang_batch = batch.filter(lang_ids == lang_id)
            weights = model.log_probabilities[:, lang_id].astype(np.float64)
            occurrences = lang_batch["occurrences"].to_numpy()
            counts = np.zeros(vocab_size)
            for rows, lattice in model.lexicon.lattices(lang_batch["word"]):
                alpha = forward_log_probabilities(lattice, weights)
                beta = forward_log_probabilities(lattice, weights, backwards=True)
                alpha += np.repeat(
                    np.log(occurrences[rows]) - alpha[lattice.last],
                    lattice.last + 1 - lattice.first,
                )
                arc_counts = np.exp(
                    alpha[lattice.source]
                    + weights[lattice.piece]
                    + beta[lattice.target]
                )
                counts += np.bincount(lattice.piece, arc_counts, vocab_size)
            used_pieces = np.flatnonzero(counts)
            yield used_pieces, np.full(len(used_pieces), lang_id), counts[used_pieces]

    partial_df = map_batches(
        word_counts_df, compute_batch_counts, "piece int, language int, uses double"
    )
    piece_ids, lang_ids, totals = (
        partial_df.groupBy("piece", "language").agg(F.sum("uses")).toArrow().columns
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts[piece_ids.to_numpy(), lang_ids.to_numpy()] = totals.to_numpy()
    return counts


def _sample_examples(
    labeled_df: DataFrame, doc_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample the ``sample_size`` documents with the lowest hash-based draws in each language.

    Rows are pre-filtered so that a common language does not skew the ranking onto one task.
    """
    count_map = create_map(
        *[lit(entry) for pair in doc_counts.items() for entry in pair]
    ).cast("map<string, bigint>")
    draws_df = labeled_df.select("doc_id", "lang", uniform("doc_id").alias("draw"))
    candidates_df = draws_df.filter(
        col("draw") * count_map[col("lang")] <= 1.2 * sample_size + 50
    )
    return top_n_per_group(
        candidates_df, "rank", ["lang"], ["draw", "doc_id"], sample_size
    )


def train_language_model(
    docs: DataFrame,
    vocabulary_file: str,
    max_examples: int = MAX_EXAMPLES,
    iterations: int = ITERATIONS,
) -> LanguageModel:
    """Fit piece probabilities for each ``lang`` value by expectation-maximization, keeping the vocabulary fixed.

    Each language is trained on at most ``max_examples`` whole documents, sampled by hash; its prior
    comes from its total document count. Rows with a null ID or language are ignored, as are languages
    whose examples contain no letters. To bound the model size, raises ValueError if there are more
    than ``MAX_LANGUAGES`` languages.
    """
    lexicon, vocab_size = _vocabulary(resolve_tokenizer_path(vocabulary_file))
    labeled_df = docs.select("doc_id", col("lang").cast("string"), "text").dropna(
        subset=["doc_id", "lang"]
    )
    doc_counts = dict(labeled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")

    def count_words(texts: pa.LargeStringArray, langs: pa.Array) -> Columns:
        words = _words(lexicon, texts)
        (word_codes, distinct_words), (lang_codes, distinct_langs) = factorize(
            words.strings()
        ), factorize(langs)
        lang_ids, word_ids, occurrences = count_pairs(
            np.repeat(lang_codes, words.counts()), word_codes
        )
        return distinct_langs.take(lang_ids), distinct_words.take(word_ids), occurrences

    sample_df = _sample_examples(labeled_df, doc_counts, max_examples)
    schema = "lang string, word string, occurrences bigint"
    partial_df = flat_map_text_blocks(
        filter_by_ids(labeled_df, sample_df),
        count_words,
        schema,
        ["lang"],
        LARGE_BLOCK_BYTES,
    )
    word_counts_df = materialize(
        partial_df.groupBy("lang", "word").agg(
            F.sum("occurrences").alias("occurrences")
        )
    )
    languages = sorted(
        lang
        for (lang,) in word_counts_df.filter(col("word").rlike(r"\p{L}"))
        .select("lang")
        .distinct()
        .collect()
    )
    initial_log_probs = np.full(
        (vocab_size, len(languages)), -np.log(vocab_size), np.float32
    )
    model = LanguageModel(
        lexicon,
        languages,
        np.log([doc_counts[lang] for lang in languages]),
        initial_log_probs,
    )
    for _ in range(iterations if languages else 0):
        counts = _expected_counts(word_counts_df, model) + _UNIFORM_PRIOR / vocab_size
        probs = counts / counts.sum(axis=0)
        smoothed_probs = (1 - _BORROWED) * probs + _BORROWED * probs.mean(
            axis=1, keepdims=True
        )
        model = model._replace(
            log_probabilities=np.log(smoothed_probs).astype(np.float32)
        )
    drop_materialized(word_counts_df)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``) and its posterior probability (``score``).

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first. Long texts are not truncated.
    Duplicate rows and rows with a null ID each produce their own output row.
    """
    if not (num_languages := len(model.languages)):
        return docs.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    labels = pa.array([*model.languages, UNDETERMINED])
    size_divisor = max(num_languages // 16, 1)

    def score_words(words: pa.LargeStringArray) -> pa.FixedSizeListArray:
        scores = np.empty((len(words), num_languages), np.float32)
        for rows, lattice in model.lexicon.lattices(
            words, LATTICE_BYTES // size_divisor
        ):
            scores[rows] = forward_log_probabilities(lattice, model.log_probabilities)[
                lattice.last
            ]
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), num_languages)

    score_cache = WordCache(score_words)

    def predict(texts: pa.LargeStringArray) -> Columns:
        words = _words(model.lexicon, texts)
        codes, word_scores = score_cache(words.strings())
        scores_by_lang = (
            word_scores.flatten()
            .to_numpy()
            .reshape(-1, num_languages)
            .T.astype(np.float64, order="C")
        )
        totals = np.stack(
            [
                np.add.reduceat(row.take(codes), words.bounds[:-1])
                for row in scores_by_lang
            ],
            axis=1,
        )
        totals += model.log_priors
        posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return (
            labels.take(np.where(has_letter, totals.argmax(axis=1), num_languages)),
            posterior * has_letter,
        )

    return map_texts(
        docs,
        predict,
        "lang_pred string, score double",
        block_bytes=LARGE_BLOCK_BYTES // size_divisor,
    )
