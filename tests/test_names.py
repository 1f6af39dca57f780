"""Check text normalization against Python's unicodedata, and the fuzzy join against an all-pairs comparison."""

import unicodedata
from itertools import product
from random import Random

from pyspark.sql.functions import col

from chordloom.functions.text import fold_case_and_accents, fold
from chordloom.operators.names import fuzzy_join_names
from tests.compare import index_by_key, to_tuples


def normalize_name(text: str) -> str:
    base_chars = (
        char
        for char in unicodedata.normalize("NFD", text)
        if not unicodedata.category(char).startswith("M")
    )
    return " ".join("".join(base_chars).lower().split())


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def test_fold_matches_unicode_normalization(spark):
    composed = "".join(
        c for c in map(chr, range(0x30000)) if not unicodedata.is_normalized("NFD", c)
    )
    texts = [composed[start : start + 40] for start in range(0, len(composed), 40)]
    texts += [
        "  Inés\t MARÍN\n",
        "İstanbul",
        "ΟΔΌΣ",
        "Straße ø ﬁ",
        "한글 é 🎺",
        "́",
        "",
    ]
    folded_df = spark.createDataFrame(texts, "string").withColumn(
        "folded", fold(col("value"))
    )
    assert index_by_key(folded_df, "value", "folded") == {
        text: normalize_name(text) for text in texts
    }


def test_fold_case_and_accents_preserves_whitespace_and_punctuation(spark):
    texts = ["Ñu, Sí", "nu, sí", "Nu,  Si", "Nu Si", "ΟΔΌΣ", "οδοσ"]
    keys = index_by_key(
        spark.createDataFrame(texts, "string").withColumn(
            "key", fold_case_and_accents(col("value"))
        ),
        "value",
        "key",
    )
    assert [keys[text] for text in texts] == [
        "nu, si",
        "nu, si",
        "nu,  si",
        "nu si",
        "οδοσ",
        "οδοσ",
    ]


def test_fuzzy_join_finds_all_names_within_two_edits(spark):
    rng, alphabet = Random(3), "ab🎺"
    names = {
        "".join(word)
        for length in (1, 2, 3)
        for word in product(alphabet, repeat=length)
    }
    names |= {
        "".join(rng.choices(alphabet, k=length))
        for length in range(4, 26)
        for _ in range(3)
    }

    def apply_random_edits(text: str, num_edits: int) -> str:
        for _ in range(num_edits):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    texts = {
        apply_random_edits(name, num_edits)
        for name in sorted(names)
        for num_edits in (1, 2, 2, 2, 3, 3, 4)
    } - {""}
    pairs = [
        (t, n, edit_distance(t, n))
        for t, n in product(texts, names)
        if abs(len(t) - len(n)) <= 2
    ]
    matches_df = fuzzy_join_names(
        spark.createDataFrame(sorted(texts), "string").toDF("text"),
        spark.createDataFrame(sorted(names), "string").toDF("folded"),
    )
    assert sorted(to_tuples(matches_df)) == sorted(
        pair for pair in pairs if pair[2] <= 2
    )
