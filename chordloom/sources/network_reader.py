"""Reader for network files in any of the supported JSON layouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
)

from chordloom.sources.documents import NODE_FIELDS, NODE_STRUCT
from chordloom.sources.output import JobOutput
from chordloom.sources.responses import decode_body, drop_decoded_bodies
from chordloom.sources.scratch import materialize_with_count

DEFAULT_NETWORK_ID = "all"

_SPARSE_ROW_COLUMNS = ["partner_idxs", "partner_weights"]
_LINE_SCHEMA = ", ".join(
    [
        f"artists: array<{NODE_STRUCT}>, lineup_id: bigint, save_id: bigint, idx: bigint, path: string",
        *[f"{name}: array<bigint>" for name in _SPARSE_ROW_COLUMNS],
        *[f"{name}: {dtype}" for name, dtype in NODE_FIELDS.items()],
    ]
)


def _decode(raw_df: DataFrame) -> tuple[DataFrame, int]:
    """Parse bodies as documents, nodes or publish index entries; return the materialized rows and malformed count."""
    decoded = drop_decoded_bodies(
        decode_body(raw_df, _LINE_SCHEMA, "artists", "idx", "path")
    )
    return materialize_with_count(decoded, col("fault").isNotNull())


def read_network_files(
    spark: SparkSession, paths: str | list[str], output: JobOutput | None = None
) -> DataFrame:
    """Read all nodes under ``paths`` as ``network, idx``, the node fields and any sparse row columns.

    A file may contain one document per line, one node per line, or a single multiline document.
    ``network`` is the lineup or save ID, falling back to a name derived from the file path for
    documents and to ``DEFAULT_NETWORK_ID`` for nodes. Malformed content is quarantined in
    ``output``, or raises ValueError if no ``output`` is given.
    """
    lines = (
        spark.read.option("recursiveFileLookup", True)
        .text(paths)
        .select(
            col("_metadata.file_path").alias("file"),
            struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
                "place"
            ),
            col("value").alias("body"),
        )
    )
    is_malformed = col("fault").isNotNull()
    decoded, malformed_count = _decode(lines.filter(col("body").rlike(r"\S")))
    if malformed_count:
        sorted_lines = sort_array(collect_list(struct("place", "body")))["body"]
        multiline_docs = (
            decoded.filter(is_malformed)
            .groupBy("file")
            .agg(array_join(sorted_lines, "\n").alias("body"))
        )
        multiline_docs, malformed_count = _decode(multiline_docs)
        decoded = (
            decoded.filter(~is_malformed).drop("place").unionByName(multiline_docs)
        )
    malformed = decoded.filter(is_malformed).select(
        "file", col("fault").alias("reason"), "body"
    )
    if output:
        output.set_aside("unreadable_network_files", malformed)
    elif malformed_count:
        raise ValueError(
            f"{malformed_count} files hold text that is no network, such as {malformed.first()['file']}."
        )

    records = decoded.filter(~is_malformed).select("file", "document.*")
    network_id = coalesce("lineup_id", "save_id").cast("string")
    id_from_path = regexp_replace("file", r"^.*/(-?\d+)/network\.json$", "$1")
    nested_nodes = records.select(
        coalesce(network_id, id_from_path).alias("network"),
        posexplode("artists").alias("idx", "node"),
    )
    flat_nodes = records.dropna(subset="idx").withColumn(
        "network", coalesce(network_id, lit(DEFAULT_NETWORK_ID))
    )
    return (
        flat_nodes.select("network", "idx", *NODE_FIELDS, *_SPARSE_ROW_COLUMNS)
        .unionByName(
            nested_nodes.select("network", "idx", "node.*"), allowMissingColumns=True
        )
        .withColumnRenamed("id", "artist_id")
    )
