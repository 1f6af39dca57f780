"""Output directory for a job's tables, quarantined records and reports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from chordloom.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as JSON Lines, keeping null fields, and read it back."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return df.sparkSession.read.schema(df.schema).option("mode", "FAILFAST").json(path)


class JobOutput:
    """Writes named outputs under one directory, which defaults to a new scratch directory.

    Each write overwrites only the output with the same name, so jobs can share a directory
    and an interrupted job is safe to rerun.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/") if output_dir else new_scratch_path(spark)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def set_aside(self, name: str, df: DataFrame) -> DataFrame:
        """Quarantine rejected input records, with their rejection reason, under ``set_aside/``."""
        return self.table(f"set_aside/{name}", df)

    def report(self, name: str, metrics: DataFrame) -> None:
        """Write a one-row summary as JSON under ``reports/`` and log it."""
        report_df = write_json_lines(metrics, self.path(f"reports/{name}"))
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %s", name, report_df.first().asDict())
