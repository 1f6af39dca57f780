"""File listing helpers for any Hadoop-compatible file system available to the session."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    size: int
    modified_ms: int


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a URI qualified with the session's default scheme and working directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_status(spark: SparkSession, path: str) -> FileEntry | None:
    """Return the file's size and modification time, or None if ``path`` is a directory or does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return FileEntry(status.getLen(), status.getModificationTime())


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in ``directory`` non-recursively; return an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")
