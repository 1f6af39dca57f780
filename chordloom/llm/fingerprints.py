"""A homomorphic multiset hash of a text's paragraphs, using only built-in Spark expressions.

Each paragraph hashes to a vector, and a fingerprint is the sum of those vectors modulo 2^32. Paragraph
order therefore does not matter, and a paragraph can be added or removed without reading the others.
Vector entries are signed 16-bit integers, so sums rarely overflow and the distance between two
fingerprints also estimates how many paragraphs differ. Accidental collisions between different
multisets have negligible probability, but the hash is not cryptographically secure.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    right,
    sha2,
    shiftleft,
    shiftright,
    split,
    transform,
    try_divide,
    unhex,
    xxhash64,
    zip_with,
)

LANES = 64


def _wrap_int32(total: Column) -> Column:
    """Wrap a value modulo 2^32 into the signed 32-bit range."""
    return shiftright(shiftleft(total.cast("bigint"), 32), 32)


def _update_fingerprint(fingerprint: Column, text: Column, sign: int) -> Column:
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_digest(totals: Column, digest: Column) -> Column:
        return transform(
            totals,
            lambda total, lane: total + sign * shiftright(xxhash64(lane, digest), 48),
        )

    return aggregate(
        digests, fingerprint, add_digest, lambda totals: transform(totals, _wrap_int32)
    )


def insert_paragraphs(fingerprint: Column, text: Column) -> Column:
    """Return the fingerprint with the paragraphs of ``text`` added."""
    return _update_fingerprint(fingerprint, text, 1)


def delete_paragraphs(fingerprint: Column, text: Column) -> Column:
    """Return the fingerprint with the paragraphs of ``text`` removed."""
    return _update_fingerprint(fingerprint, text, -1)


def compute_fingerprint(text: Column) -> Column:
    """Hash ``text`` to ``LANES`` integers. Paragraphs are the non-empty lines, so null or empty text gives zeros."""
    return insert_paragraphs(array_repeat(lit(0).cast("bigint"), LANES), text)


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate the Dice coefficient of the paragraph multisets, to within about 0.12. Equal fingerprints give 1."""

    def squared_norm(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x.cast("double") * x)

    squared_distance = squared_norm(zip_with(first, second, lambda a, b: a - b))
    return greatest(
        1
        - coalesce(
            try_divide(squared_distance, squared_norm(first) + squared_norm(second)),
            lit(0.0),
        ),
        lit(0.0),
    )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as eight lower-case hexadecimal digits per lane."""
    return lower(
        array_join(
            transform(fingerprint, lambda lane: right(F.hex(lane + (2 << 32)), lit(8))),
            "",
        )
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, without a shuffle.

    Null and empty texts have the zero fingerprint, long texts are not truncated, and every occurrence of
    a paragraph counts. Duplicate rows and rows with a null id each produce their own output row.
    """
    return docs.select("doc_id", compute_fingerprint(col("text")).alias("fingerprint"))


def fingerprint_groups(docs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute one ``fingerprint`` over all paragraphs of each group, to check whether two copies of a corpus match.

    Null keys form their own group. Map-side partial aggregation keeps large groups from causing skew.
    """
    fingerprints = docs.select(
        *by, compute_fingerprint(col("text")).alias("fingerprint")
    )
    lane_sums = [
        _wrap_int32(coalesce(F.sum(col("fingerprint")[lane]), lit(0)))
        for lane in range(LANES)
    ]
    return fingerprints.groupBy(*by).agg(array(*lane_sums).alias("fingerprint"))
