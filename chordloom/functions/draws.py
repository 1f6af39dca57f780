"""Hash-based pseudorandom values, which stay deterministic across task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import log, shiftrightunsigned, xxhash64


def uniform(*keys: Column | str) -> Column:
    """Return a uniform pseudorandom value in (0, 1], derived from ``keys``."""
    return (shiftrightunsigned(xxhash64(*keys), 11) + 1) / 2.0**53


def lot(weight: Column, *keys: Column | str) -> Column:
    """Return a weighted sampling key: a row has the minimum with probability proportional to ``weight``."""
    return -log(uniform(*keys)) / weight
