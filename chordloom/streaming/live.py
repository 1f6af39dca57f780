"""Shared helpers for reading tables as streams and running streaming jobs.

No job sets a watermark, because responses can arrive days late and must still be counted. State
therefore never expires, so ``build_session`` configures the RocksDB state store.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from chordloom.sources.files import exists, is_write_complete, get_file_status
from chordloom.sources.output import JobOutput
from chordloom.sources.scratch import scratch_scope
from chordloom.sources.tables import SCHEMAS, read_table, table_path

BATCH_BYTES = 1 << 30

_NUM_REPLAY_BATCHES = 3
_LANDED_FILE_BYTES = 256 << 10


def stream_table(
    output: JobOutput, input_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream an input table in micro-batches of at most roughly ``batch_bytes``, regardless of backlog.

    A directory is streamed in place, and new files are picked up as they arrive. A single file
    cannot be split across micro-batches, so its rows are first repartitioned, unchanged, into
    several batches' worth of files under ``landing/``.
    """
    spark = output.spark
    source_path = table_path(input_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if not (file_status := get_file_status(spark, source_path)):
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(source_path)
    num_batches = max(_NUM_REPLAY_BATCHES, math.ceil(file_status.size / batch_bytes))
    files_per_batch = min(
        math.ceil(file_status.size / num_batches / _LANDED_FILE_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    landing_path = output.path(
        f"landing/{name}/{file_status.modified_ms}-{file_status.size}"
    )
    if not is_write_complete(spark, landing_path):
        read_table(spark, input_dir, name).repartition(
            num_batches * files_per_batch
        ).write.mode("overwrite").parquet(landing_path)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        output.path(f"landing/{name}/*")
    )


@dataclass(frozen=True)
class LiveTable:
    """A streaming job and the table it maintains.

    Use ``catch_up`` for scheduled runs. To run continuously, set a trigger on ``writer`` and start it.
    ``read`` returns the table's current rows at any time.
    """

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, then stop and return the table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def create_batch_writer(
    stream_df: DataFrame,
    output: JobOutput,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Create a checkpointed writer that passes each micro-batch's new or updated rows to ``process_batch``.

    After a restart, Spark replays the unfinished batch with the same batch ID. ``process_batch`` keys its
    writes on that ID, so the replay overwrites the first attempt and every row takes effect exactly once.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(output.spark):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_in_scratch_scope
    )
    return writer.option("checkpointLocation", output.path(f"checkpoints/{name}"))


def read_batches(output: JobOutput, name: str, schema: StructType) -> DataFrame:
    """Read all ``<name>/batch=<batch_id>`` partitions, including the ``batch`` partition column."""
    schema_with_batch = StructType([*schema, StructField("batch", LongType())])
    if not exists(output.spark, output.path(name)):
        return output.spark.createDataFrame([], schema_with_batch).limit(0)
    return output.spark.read.schema(schema_with_batch).parquet(output.path(name))


def quarantine_new_rejects(
    output: JobOutput, name: str, rejects: DataFrame, key: str, batch_id: int
) -> None:
    """Quarantine a batch's rejected rows, deduplicated by ``key`` within the batch and against earlier batches."""
    quarantined = read_batches(output, f"set_aside/{name}", rejects.schema).filter(
        col("batch") < batch_id
    )
    output.set_aside(
        f"{name}/batch={batch_id}",
        rejects.dropDuplicates([key]).join(quarantined, key, "left_anti"),
    )
