"""Corpus readers, and document filters that avoid shuffling the text where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32

from chordloom.sources.files import get_file_status
from chordloom.sources.scratch import materialize_with_count
from chordloom.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

MAX_BROADCAST_IDS = 2_000_000
_REPARTITION_BYTES = 1 << 20
_MAX_REPARTITION_BYTES = 128 << 20


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table. A single small Parquet file may not be splittable, so it is repartitioned."""
    path = table_path(input_dir, "documents")
    docs = spark.read.schema(DOCUMENTS_SCHEMA).parquet(path)
    status = get_file_status(spark, path)
    if status and 2 * _REPARTITION_BYTES <= status.size <= _MAX_REPARTITION_BYTES:
        return docs.repartition(
            min(
                spark.sparkContext.defaultParallelism, status.size // _REPARTITION_BYTES
            ),
            "doc_id",
        )
    return docs


def read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(input_dir, "labels"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the decimal ``doc_id`` modulo ``num_folds`` is ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` is in ``ids``."""
    return _join_on_keys(docs, docs["doc_id"], ids.select("doc_id"), "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` is null or not in ``ids``."""
    return exclude_keys(docs, docs["doc_id"], ids.select("doc_id"))


def exclude_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose fixed-width ``key`` is null or not in the single-column ``keys``."""
    return _join_on_keys(docs, key, keys, "left_anti")


def _join_on_keys(docs: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """Join to ``keys``, broadcasting them if there are at most ``MAX_BROADCAST_IDS``; otherwise shuffle both sides."""
    keys, key_count = materialize_with_count(keys.toDF("key"))
    return docs.join(
        broadcast(keys) if key_count <= MAX_BROADCAST_IDS else keys,
        key == keys["key"],
        how,
    )
