"""Jobs that run each corpus operator on an input directory's ``documents`` table and report per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    sha2,
    size,
    sort_array,
)

from chordloom.llm import language_id, packing, toxicity
from chordloom.llm.corpus import in_fold, read_documents, read_labels
from chordloom.llm.fingerprints import fingerprint_documents, to_hex
from chordloom.llm.license_templates import TEMPLATES, Template
from chordloom.llm.licenses import scan_licenses
from chordloom.llm.line_dedup import MIN_KEY_CHARS, dedup_lines
from chordloom.llm.near_duplicates import MIN_PERCENT, near_duplicate_groups
from chordloom.llm.quality import judge_quality
from chordloom.llm.sentence_pieces import encode_pieces
from chordloom.llm.token_counts import count_tokens

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# (held-out fold, number of folds) for each model.
TOXICITY_HOLD_OUT = (1, 3)
LANGUAGE_HOLD_OUT = (2, 4)

# Phrases whose match counts and positions are included in the license report.
BASE_PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)


def sentence_pieces(
    spark: SparkSession, input_dir: str, model_file: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document as SentencePiece IDs and report whether they round-trip to the original text."""
    return encode_pieces(read_documents(spark, input_dir), model_file)


def line_dedup(
    spark: SparkSession, input_dir: str, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Deduplicate lines across documents and report each one's dropped line count and remaining text's SHA-256."""
    kept_sha256 = sha2(coalesce("document.text", lit("")), 256).alias("kept_sha256")
    deduped_df = dedup_lines(
        read_documents(spark, input_dir).select("doc_id", "text"), min_chars
    )
    return deduped_df.select("document.doc_id", "n_lines", "n_dropped", kept_sha256)


def token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer_file: str = WORD_TOKENIZER,
    limit: int = packing.CAPACITY,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the context length ``limit``."""
    counts_df = count_tokens(read_documents(spark, input_dir), tokenizer_file)
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def best_fit_packing(
    spark: SparkSession,
    input_dir: str,
    tokenizer_file: str = BYTE_TOKENIZER,
    capacity: int = packing.CAPACITY,
) -> DataFrame:
    """Assign each document chunk a sequence and offset, using best-fit packing to reduce the sequence count."""
    return packing.pack_documents(
        read_documents(spark, input_dir), tokenizer_file, capacity
    )


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, along with the positions of ``BASE_PHRASES``.

    ``score`` is the highest coverage of any matched template, or 0 if nothing matches.
    """
    scanned_df = scan_licenses(
        read_documents(spark, input_dir), BASE_PHRASES + TEMPLATES
    )
    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["template"] < len(BASE_PHRASES))

    def format_labels(matched_spans: Column) -> Column:
        return array_join(sort_array(array_distinct(matched_spans["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["first_word"]).alias("first_word"),
        array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["coverage"]), lit(0.0)).alias("score"),
    )


def toxicity_scores(
    spark: SparkSession,
    input_dir: str,
    threshold: float = toxicity.THRESHOLD,
    max_examples: int = toxicity.MAX_EXAMPLES,
) -> DataFrame:
    """Report each document's toxicity score and most toxic sentence, holding out a third of the labels for testing."""
    docs = read_documents(spark, input_dir)
    is_held_out = in_fold(*TOXICITY_HOLD_OUT)
    model = toxicity.train_toxicity_model(
        docs, read_labels(spark, input_dir).filter(~is_held_out), max_examples
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        size("offending").alias("n_offending"),
        array_max("offending")["sentence"].alias("worst_sentence"),
    )


def fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    fingerprints_df = fingerprint_documents(read_documents(spark, input_dir))
    return fingerprints_df.withColumn("fingerprint", to_hex(col("fingerprint")))


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether they are typical for its language and source."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = judge_quality(read_documents(spark, input_dir))
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_rules"
    )


def near_duplicates(
    spark: SparkSession,
    input_dir: str,
    shingle_words: int = 2,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return near_duplicate_groups(
        read_documents(spark, input_dir), shingle_words, min_percent
    )


def languages(
    spark: SparkSession,
    input_dir: str,
    vocabulary_file: str = PIECE_MODEL,
    max_examples: int = language_id.MAX_EXAMPLES,
) -> DataFrame:
    """Predict each document's language from its text alone, holding out a quarter of the documents for testing."""
    docs = read_documents(spark, input_dir)
    is_held_out = in_fold(*LANGUAGE_HOLD_OUT)
    model = language_id.train_language_model(
        docs.filter(~is_held_out), vocabulary_file, max_examples
    )
    predictions_df = language_id.identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
