"""Document- and sentence-level toxicity scoring, trained on document-level labels.

A document is toxic if any of its sentences is (noisy-OR), so a score can be attributed to specific
sentences. Features are words and their byte prefixes, which approximate stems.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    xxhash64,
)

from chordloom.llm.arrays import (
    ALPHANUMERIC,
    WHITE_SPACE,
    Spans,
    byte_class,
    count_pairs,
    split_at_positions,
    factorize,
    byte_class_mask,
    index_in,
    lists_from_group_ids,
    strings_to_buffers,
    find_word_spans,
)
from chordloom.llm.blocks import (
    LARGE_BLOCK_BYTES,
    Columns,
    map_texts,
    flat_map_text_blocks,
    iter_text_blocks,
    sanitized_text,
)
from chordloom.llm.hashing import hash_spans, read_leading_bytes
from chordloom.llm.noisy_or import (
    Bags,
    base_logits,
    fit_noisy_or,
    softplus,
    probability,
)
from chordloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
MAX_FEATURES = 20_000
MAX_ENTRIES = 3_000_000

_STEM_BYTES = range(3, 9)
_IS_SENTENCE_END = byte_class(b".!?\n")
_IS_SPACE = byte_class(WHITE_SPACE)
# Feature selection thresholds: minimum lift (rate in toxic vs. clean documents) and minimum G statistic.
_MIN_LIFT, _MIN_EVIDENCE = 3.0, 6.0
# The G statistic at which a feature's ridge penalty is one. The penalty scales with its inverse cube.
_REFERENCE_EVIDENCE = 13.0


class ToxicityModel(NamedTuple):
    """Per-feature weights and a bias, which approximates the logit of a document with no features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class _ParsedBlock(NamedTuple):
    """A text block's sentences, its dictionary-encoded words, and the features of each distinct word."""

    sentences: Spans
    sentence_of_word: np.ndarray
    word_codes: np.ndarray
    word_count: int
    feature_words: np.ndarray
    features: np.ndarray

    def occurrences(
        self, group_of_word: np.ndarray, feature_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (group, feature id) pairs, where a group is a sentence or document. Skips feature id -1."""
        is_selected = feature_ids >= 0
        ids_per_word = lists_from_group_ids(
            feature_ids[is_selected], self.feature_words[is_selected], self.word_count
        ).take(self.word_codes)
        return count_pairs(
            np.repeat(group_of_word, ids_per_word.value_lengths().to_numpy()),
            ids_per_word.flatten().to_numpy(),
        )[:2]

    def hazards(self, model: ToxicityModel) -> np.ndarray:
        weights = np.append(model.weights, 0)[
            index_in(self.features, pa.array(model.features))
        ]
        word_weights = np.bincount(self.feature_words, weights, self.word_count).take(
            self.word_codes
        )
        intercepts = np.repeat(
            base_logits(model.bias, self.sentences.counts()), self.sentences.counts()
        )
        return softplus(
            intercepts
            + np.bincount(self.sentence_of_word, word_weights, len(intercepts))
        )

    def scores(self, hazards: np.ndarray) -> np.ndarray:
        return probability(
            np.bincount(
                self.sentences.owners(), hazards, len(self.sentences.bounds) - 1
            )
        )


def _parse_block(texts: pa.LargeStringArray) -> _ParsedBlock:
    """Split texts into sentences and words, and extract word features.

    A sentence ends after a newline, or after ``.``, ``!`` or ``?`` followed by whitespace.
    """
    data, offsets = strings_to_buffers(texts)
    ends = np.flatnonzero(byte_class_mask(data[:-1], _IS_SENTENCE_END))
    sentences = split_at_positions(
        data,
        offsets,
        ends[(data[ends] == ord("\n")) | byte_class_mask(data[ends + 1], _IS_SPACE)]
        + 1,
    )
    words = find_word_spans(pc.utf8_lower(sentences.strings()), ALPHANUMERIC)
    codes, unique_words = factorize(words.strings())

    data, offsets = strings_to_buffers(unique_words)
    word_hashes = hash_spans(Spans(data, offsets[:-1], offsets[1:], offsets[[0, -1]]))
    features = np.stack(
        [
            word_hashes,
            *[read_leading_bytes(data, offsets[:-1], size) for size in _STEM_BYTES],
        ],
        axis=1,
    )
    word_indices, feature_types = np.nonzero(
        np.diff(offsets)[:, None] >= [0, *_STEM_BYTES]
    )
    return _ParsedBlock(
        sentences,
        words.owners(),
        codes,
        len(unique_words),
        word_indices,
        features[word_indices, feature_types].view(np.int64),
    )


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> pa.Table:
    """Select the top ``limit`` features associated with toxic documents, ranked by G statistic (``evidence``)."""

    def count_by_class(texts: pa.LargeStringArray, labels: pa.Array) -> Columns:
        parsed = _parse_block(texts)
        codes, features = factorize(pa.array(parsed.features))
        doc_indices, feature_ids = parsed.occurrences(
            parsed.sentences.owners()[parsed.sentence_of_word], codes
        )
        is_toxic = labels.to_numpy(zero_copy_only=False)[doc_indices]
        return features, *[
            np.bincount(feature_ids[mask], minlength=len(features))
            for mask in (is_toxic, ~is_toxic)
        ]

    def entropy(*counts: Column) -> Column:
        return sum(
            count * log(greatest(sum(counts), lit(1)) / greatest(count, lit(1)))
            for count in counts
        )

    block_counts = flat_map_text_blocks(
        examples,
        count_by_class,
        "feature bigint, toxic int, clean int",
        ["toxic"],
        LARGE_BLOCK_BYTES,
    )
    totals = block_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_freq = col("toxic")
    clean_freq = col("clean")
    conditional_entropy = entropy(toxic_freq, clean_freq) + entropy(
        n_toxic - toxic_freq, n_clean - clean_freq
    )
    information_gain = entropy(lit(n_toxic), lit(n_clean)) - conditional_entropy
    candidates = totals.filter(
        toxic_freq * n_clean >= _MIN_LIFT * clean_freq * n_toxic
    ).withColumn("evidence", 2 * information_gain)
    top_features = (
        candidates.filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "feature")
        .limit(limit)
    )
    return top_features.toArrow()


def _build_bags(examples: DataFrame, features: pa.Array, max_entries: int) -> Bags:
    """Collect per-sentence features as training bags, from as many complete examples as fit in ``max_entries``."""

    def encode_block(texts: pa.LargeStringArray) -> Columns:
        parsed = _parse_block(texts)
        sentence_ids, feature_ids = parsed.occurrences(
            parsed.sentence_of_word, index_in(parsed.features, features)
        )
        matched_sentences, instance_ids = np.unique(sentence_ids, return_inverse=True)
        instances = lists_from_group_ids(
            feature_ids, instance_ids, len(matched_sentences)
        )
        doc_indices = parsed.sentences.owners()
        entry_counts = np.bincount(doc_indices[sentence_ids], minlength=len(texts))
        return (
            parsed.sentences.counts(),
            entry_counts,
            lists_from_group_ids(instances, doc_indices[matched_sentences], len(texts)),
        )

    schema = "n_sentences int, n_entries bigint, instances array<array<int>>"
    encoded = map_texts(examples, encode_block, schema, keep=["toxic", "text_hash"])
    encoded = materialize(encoded.filter(col("n_entries") <= max_entries))
    # An unpartitioned window is safe here: it reads only two numbers per example of a bounded sample.
    running_total = F.sum("n_entries").over(Window.orderBy("text_hash"))
    within_limit = encoded.select("text_hash", running_total.alias("so_far")).filter(
        col("so_far") <= max_entries
    )
    selected = encoded.filter(
        col("text_hash") <= within_limit.agg(F.max("text_hash")).scalar()
    )
    table = selected.toArrow().sort_by(
        [("text_hash", "ascending"), ("toxic", "ascending")]
    )
    drop_materialized(encoded)

    instances_per_bag = table["instances"].combine_chunks()
    instances = instances_per_bag.flatten()
    return Bags(
        labels=table["toxic"].to_numpy(),
        sizes=table["n_sentences"].to_numpy(),
        bag_of_instance=instances_per_bag.value_parent_indices().to_numpy(),
        instance_of_entry=instances.value_parent_indices().to_numpy(),
        feature_of_entry=instances.flatten().to_numpy(),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts as ``text_hash, toxic, text``.

    Texts are deduplicated. Otherwise a heavily duplicated text would dominate the sample, and its
    harmless words would appear as predictive as its offensive ones.
    """
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    labelled = texts.drop("text").distinct().join(doc_labels, "doc_id")
    deduplicated = labelled.groupBy("text_hash", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    # Materialize first so the corpus scan does not count towards the broadcast timeout.
    sample = materialize(deduplicated.orderBy("text_hash", "toxic").limit(max_examples))
    return (
        texts.join(broadcast(sample), ["doc_id", "text_hash"]).drop("doc_id").distinct()
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Train a sentence-level model from ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Training uses a hash-based sample of up to ``max_examples`` distinct labelled texts. Spark selects
    up to ``max_features`` features from it, and at most ``max_entries`` feature occurrences are passed
    to the optimiser. Labels with nulls or no matching document are ignored, and a document with
    conflicting labels is treated as toxic. If either class is missing, the model flags nothing as toxic.
    """
    metrics = {"toxic": count_if("toxic"), "clean": count_if(~col("toxic"))}
    examples, class_counts = materialize_with_metrics(
        _sample_examples(docs, labels, max_examples), **metrics
    )
    candidates = _select_features(
        examples, class_counts["toxic"], class_counts["clean"], max_features
    )
    features = candidates["feature"].to_numpy()
    g_statistics = candidates["evidence"].to_numpy()
    bags = (
        _build_bags(examples, pa.array(features), max_entries)
        if len(features) and all(class_counts.values())
        else None
    )
    drop_materialized(examples)
    if bags is None:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
    weights, bias = fit_noisy_or(bags, (_REFERENCE_EVIDENCE / g_statistics) ** 3)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability (``score``) and ``offending`` sentences.

    ``offending`` lists the sentences scoring at least ``sentence_threshold``, each with its ``score``,
    ``start`` byte offset and ``sentence`` text. Null and empty texts score 0, and long texts are not
    truncated. Duplicate rows and rows with a null id each get their own result.
    """

    def score_block(texts: pa.LargeStringArray) -> Columns:
        parsed = _parse_block(texts)
        sentences = parsed.sentences
        hazards = parsed.hazards(model)
        flagged = np.flatnonzero(probability(hazards) >= sentence_threshold)
        doc_indices = sentences.owners()[flagged]
        starts = (
            sentences.starts[flagged] - sentences.starts[sentences.bounds[doc_indices]]
        )
        fields = [
            probability(hazards[flagged]),
            starts,
            sentences.strings().take(flagged),
        ]
        offending = pa.StructArray.from_arrays(fields, ["score", "start", "sentence"])
        return parsed.scores(hazards), lists_from_group_ids(
            offending, doc_indices, len(texts)
        )

    schema = "score double, offending array<struct<score: double, start: bigint, sentence: string>>"
    return map_texts(docs, score_block, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged. Null and empty texts are kept."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        blocks = (_parse_block(block) for _, block in iter_text_blocks(texts))
        return pa.array(
            np.concatenate(
                [[], *[parsed.scores(parsed.hazards(model)) for parsed in blocks]]
            )
        )

    return docs.filter(score(sanitized_text()) < threshold)
