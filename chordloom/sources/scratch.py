"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet instead of calling ``checkpoint()``. Both survive the loss of
executors, but a written table also gives the planner its true size. A checkpoint inherits the
estimate of the plan it replaces, and in a loop of joins that estimate multiplies without bound.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from chordloom.sources.files import resolve_hadoop_path

_SCRATCH_SCOPE = ContextVar("scratch_scope", default=uuid.uuid4().hex)
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_run_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="chordloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/chordloom-{_SCRATCH_SCOPE.get()}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path inside the current run's scratch directory."""
    return f"{_get_run_folder(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back with ``read_session`` (default: its own session)."""
    spark = read_session or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows, or only those matching ``condition`` if given."""
    result_df, metrics = materialize_with_metrics(
        df, count=count("*") if condition is None else count_if(condition)
    )
    return result_df, metrics["count"]


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory for the block and delete it on exit. Save results before leaving the block."""
    token = _SCRATCH_SCOPE.set(uuid.uuid4().hex)
    fs, scratch_dir = resolve_hadoop_path(spark, _get_run_folder(spark))
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        fs.delete(scratch_dir, True)
