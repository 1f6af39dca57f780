"""Publish each network document as a separate file at a predictable path that a web page can request.

Spark's writers generate their own file names, so the tasks write these files directly using
PyArrow file systems (local or mounted directories, HDFS, S3, GCS).
"""

import hashlib
import posixpath
import sys
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from chordloom.sources.files import to_qualified_uri
from chordloom.sources.network_writer import FRAGMENT_ORDER, build_document_fragments
from chordloom.sources.output import write_json_lines

FILE_NAME = "network.json"

# Quotes within strings are escaped, so this byte sequence occurs exactly once per node.
_NODE_START = b'{"id": '
_CHUNK_BYTES = 1 << 20

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _read_document_metadata(filesystem: fs.FileSystem, path: str) -> dict:
    """Read a document file in chunks and return its node count, size in bytes and SHA-256 checksum."""
    digest = hashlib.sha256()
    node_count = 0
    byte_count = 0
    overlap = b""
    with filesystem.open_input_stream(path) as file:
        while chunk := file.read(_CHUNK_BYTES):
            digest.update(chunk)
            byte_count, chunk = byte_count + len(chunk), overlap + chunk
            node_count, overlap = (
                node_count + chunk.count(_NODE_START),
                chunk[1 - len(_NODE_START) :],
            )
    return {
        "node_count": node_count,
        "byte_count": byte_count,
        "sha256": digest.hexdigest(),
    }


def publish_documents(
    nodes: DataFrame, catalog: DataFrame, output_dir: str, key: str
) -> DataFrame:
    """Overwrite ``output_dir`` with a JSON Lines index of the networks and one ``<key>/network.json`` per network.

    The documents are written lazily when the result is evaluated, so materialize it once. The result
    has one row per file, computed by reading the file back: ``key, path, node_count, byte_count, sha256``.
    Each file is written to a temporary path and renamed when complete, and task retries are idempotent.
    """
    path = concat(col(key).cast("string"), lit(f"/{FILE_NAME}")).alias("path")
    write_json_lines(nodes.filter(col("idx") == 0).select(key, path), output_dir)
    uri = to_qualified_uri(nodes.sparkSession, output_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for (key_value, relative_path), fragments in groupby(
            rows, itemgetter(key, "path")
        ):
            target_path = posixpath.join(root, relative_path)
            temp_path = posixpath.join(
                posixpath.dirname(target_path), f".{uuid.uuid4().hex}"
            )
            filesystem.create_dir(posixpath.dirname(target_path))
            with filesystem.open_output_stream(
                temp_path, buffer_size=_CHUNK_BYTES
            ) as file:
                file.writelines(
                    fragment["text"].encode("ascii") for fragment in fragments
                )
            filesystem.move(temp_path, target_path)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        key: key_value,
                        "path": relative_path,
                        **_read_document_metadata(filesystem, target_path),
                    }
                ]
            )

    sorted_fragments = (
        build_document_fragments(nodes, catalog, [key])
        .repartition(key)
        .sortWithinPartitions(key, *FRAGMENT_ORDER)
    )
    schema = f"{key} bigint, path string, node_count bigint, byte_count bigint, sha256 string"
    return sorted_fragments.select(key, path, "text").mapInArrow(write_files, schema)
