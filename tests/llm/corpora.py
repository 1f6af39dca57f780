"""Small test corpora. All texts, labels and insults here are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "sa",
    "tu",
    "ve",
    "on",
    "ar",
    "is",
    "del",
    "po",
    "en",
    "ut",
    "bri",
    "o",
]
_EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    " " * 9,
    "\n",
    "\r\n",
    "\t",
    "\v",
    "\xa0",
    "\x85",
    "　",
    "\x00",
    "\x1c",
    "a",
    "B",
    "the",
]
_EDGE_CASE_FRAGMENTS += [
    "ing",
    "'s",
    "é",
    "é",
    "İ",
    "Σ",
    "漢",
    "\U0001f600",
    "▁",
    "1",
    ".",
    ",",
    "!",
    "-----",
    "==",
    "#|",
]
_EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<s>"]


def generate_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: Random, num_sentences: int, separator: str = " ") -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(6, 12))) for _ in range(num_sentences)
    )
    return separator.join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_edge_case_texts(count: int = 300) -> list[str | None]:
    """Return null, empty and long texts, plus random strings of characters that text processing often mishandles."""
    rng = Random(0)
    random_texts = [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randint(1, 30)))
        for _ in range(count)
    ]
    return [
        None,
        "",
        " ",
        "\n",
        "a" * 3000,
        " " * 3000 + "x",
        generate_prose(rng, 2000, "\n"),
        *random_texts,
        random_texts[0],
    ]


def create_corpus_df(
    spark: SparkSession, texts: list, num_partitions: int = 3, **columns: list
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless ``doc_id`` is given."""
    num_rows = len(texts)
    values = {
        "doc_id": range(num_rows),
        "text": texts,
        "lang": ["en"] * num_rows,
        "source": ["web"] * num_rows,
    } | columns
    arrays = {
        name: pa.array(column, pa.int64() if name == "doc_id" else pa.string())
        for name, column in values.items()
    }
    lengths = pa.array([len(text or "") for text in texts], pa.int64())
    return spark.createDataFrame(pa.table(arrays | {"n_chars": lengths})).coalesce(
        num_partitions
    )


def read_sample_column(
    sample_dir: str, column: str, table_name: str = "documents"
) -> dict:
    table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))
