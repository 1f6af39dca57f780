"""Truncation of ``timestamp_ntz`` values.

``date_trunc`` would convert them through the session time zone, where some local times do not exist.
"""

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval


def truncate_to_day(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    return truncate_to_day(timestamp) + make_dt_interval(lit(0), hour(timestamp))
