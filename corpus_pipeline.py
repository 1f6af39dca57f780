"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes the session, the previous stage's output and the input directory. All stages except
the last preserve their input columns. See each operator for how it handles edge cases.

    python corpus_pipeline.py run --input FOLDER --output FOLDER
"""

from pyspark.sql import DataFrame, SparkSession

from chordloom.cli import run_command
from chordloom.llm.corpus import in_fold, read_documents, read_labels
from chordloom.llm.jobs import BYTE_TOKENIZER, TOXICITY_HOLD_OUT
from chordloom.llm.line_dedup import drop_duplicate_lines
from chordloom.llm.near_duplicates import drop_near_duplicates
from chordloom.llm.packing import pack_documents
from chordloom.llm.quality import drop_low_quality
from chordloom.llm.toxicity import drop_toxic, train_toxicity_model
from chordloom.sources.scratch import drop_materialized, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, very short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are kept.

    The model is trained on the labelled documents in the input directory, including those dropped by earlier stages.
    """
    labels = read_labels(spark, sf_dir).filter(~in_fold(*TOXICITY_HOLD_OUT))
    return drop_toxic(docs, train_toxicity_model(read_documents(spark, sf_dir), labels))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a duplicated line only in the first document containing it. Rows are kept even if their text ends up empty."""
    return drop_duplicate_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. A null or empty text counts as one token."""
    return pack_documents(docs, BYTE_TOKENIZER)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        drop_materialized(docs)
        docs = result
    return docs


if __name__ == "__main__":
    run_command("corpus_pipeline.py", {"run": run})
