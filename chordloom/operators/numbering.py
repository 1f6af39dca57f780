"""Integer surrogate keys for long ids, for steps that shuffle each id many times."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from chordloom.operators.joins import skew_join
from chordloom.sources.scratch import materialize


@dataclass(frozen=True)
class IdMapping:
    """A materialized lookup ``table`` of ``id, number``. Numbers preserve id order, so ties break the same way."""

    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        ids = df.select(col(column).alias("id")).distinct().orderBy("id")
        return cls(materialize(ids.withColumn("number", monotonically_increasing_id())))

    def to_numbers(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the ids in ``columns`` with their surrogate keys; rows with an unknown id are dropped."""
        return _map_columns(df, self.table, columns)

    def to_ids(self, df: DataFrame, *columns: str) -> DataFrame:
        return _map_columns(df, self.table.select("number", "id"), columns)


def _map_columns(
    df: DataFrame, mapping: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    for column in columns:
        mapped = skew_join(df, mapping.toDF(column, "_new"), [column])
        df = mapped.withColumn(column, col("_new")).select(*df.columns)
    return df
