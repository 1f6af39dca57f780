"""JSON writers for networks: one document per network, or one line per node.

Documents and artists' title lists are unbounded in size, so the writers never hold either in a single row.
The JSON is built as *fragments*, one per node and block of titles, which are sorted and streamed
to the output files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from chordloom.functions.json_text import to_json_text
from chordloom.operators.joins import skew_join
from chordloom.operators.ordering import get_block_id, collect_list_blocks
from chordloom.sources.documents import NODE_FIELDS, NODE_STRUCT, explode_nodes

FRAGMENT_ORDER = ["idx", "block"]

_CATALOG_COLUMNS = ["record_list", "number_releases"]
# The lower 33 bits of monotonically_increasing_id hold the row number within a partition.
_ROW_IDS_PER_PARTITION = 1 << 33


def _json_object_prefix(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` as an unclosed JSON object, with a comma after each member."""
    return (
        regexp_replace(to_json_text(struct(*columns)), "}$", ", ")
        if columns
        else lit("{")
    )


def _encode_title_blocks(catalog: DataFrame) -> DataFrame:
    """Encode each owner's titles as blocks of JSON text, once per owner rather than once per network."""
    blocks = collect_list_blocks(
        catalog.withColumnRenamed("owner_id", "id"),
        ["id"],
        "release_pos",
        titles=col("title"),
    )
    owner_stats = catalog.groupBy(col("owner_id").alias("id")).agg(
        F.min(get_block_id("release_pos")).alias("first_block"),
        F.max(get_block_id("release_pos")).alias("last_block"),
        count_distinct("release_pos").alias("number_releases"),
    )
    return skew_join(
        blocks.withColumn("titles", btrim(to_json_text(col("titles")), lit("[]"))),
        owner_stats,
        ["id"],
    )


def _build_node_fragments(
    nodes: DataFrame,
    fields: Sequence[str],
    catalog: DataFrame,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Serialize each node's ``fields``, titles and release count as ``block, opens, closes, text`` fragments."""
    prefixes = nodes.select(
        *passthrough_cols, "idx", "id", _json_object_prefix(fields).alias("head")
    )
    is_first, is_last = (
        col("block").eqNullSafe(col(bound)) for bound in ("first_block", "last_block")
    )
    release_count = coalesce("number_releases", lit(0)).cast("string")
    text = concat_ws(
        "",
        when(is_first, concat("head", lit('"record_list": ['))).otherwise(", "),
        "titles",
        when(is_last, concat(lit('], "number_releases": '), release_count, lit("}"))),
    )
    joined = skew_join(prefixes, _encode_title_blocks(catalog), ["id"], "left")
    return joined.select(
        *passthrough_cols,
        *FRAGMENT_ORDER,
        is_first.alias("opens"),
        is_last.alias("closes"),
        text.alias("text"),
    )


def build_document_fragments(
    nodes: DataFrame, catalog: DataFrame, by: Sequence[str], labelled: bool = False
) -> DataFrame:
    """Build fragments whose ``text``, concatenated in ``FRAGMENT_ORDER``, forms each network's document.

    ``nodes`` must have ``idx``, the profile columns and ``colaborations``. If ``labelled`` is true,
    each document starts with its ``by`` columns.
    """
    nodes_with_size = nodes.withColumnRenamed("artist_id", "id").withColumn(
        "n", size("colaborations")
    )
    fields = [name for name in NODE_FIELDS if name not in _CATALOG_COLUMNS]
    is_first = col("opens") & (col("idx") == 0)
    is_last = col("closes") & (col("idx") == col("n") - 1)
    prefix = concat(_json_object_prefix(by if labelled else ()), lit('"artists": ['))
    text = concat_ws(
        "", when(is_first, prefix).when(col("opens"), ", "), "text", when(is_last, "]}")
    )
    fragments = _build_node_fragments(nodes_with_size, fields, catalog, [*by, "n"])
    return fragments.select(
        *by, *FRAGMENT_ORDER, is_first.alias("opens"), text.alias("text")
    )


def assemble_documents(
    nodes: DataFrame, catalog: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each network's full document as a single ``body`` string. To save documents, use a writer instead."""
    sorted_fragments = sort_array(collect_list(struct(*FRAGMENT_ORDER, "text")))["text"]
    return (
        build_document_fragments(nodes, catalog, by)
        .groupBy(*by)
        .agg(array_join(sorted_fragments, "").alias("body"))
    )


def _write_fragment_lines(
    fragments: DataFrame, line_keys: Sequence[str], path: str, schema: str
) -> DataFrame:
    """Overwrite ``path`` with one line per distinct ``line_keys`` value and read the lines back.

    Spark writes a separator after every row, so it is set to a space, which JSON ignores.
    """
    sorted_fragments = fragments.repartition(*line_keys).sortWithinPartitions(
        *dict.fromkeys([*line_keys, *FRAGMENT_ORDER])
    )
    numbered = sorted_fragments.withColumn("row", monotonically_increasing_id())
    line_break = when(col("opens") & (col("row") % _ROW_IDS_PER_PARTITION > 0), "\n")
    writer = numbered.select(concat_ws("", line_break, "text")).write.mode("overwrite")
    writer.option("maxRecordsPerFile", 0).text(path, lineSep=" ")
    return (
        fragments.sparkSession.read.schema(schema).option("mode", "FAILFAST").json(path)
    )


def write_documents(
    nodes: DataFrame, catalog: DataFrame, path: str, by: Sequence[str]
) -> DataFrame:
    """Write one single-line JSON document per network and return the nodes read back from ``path``."""
    schema = f"{nodes.select(*by).schema.toDDL()}, artists array<{NODE_STRUCT}>"
    return explode_nodes(
        _write_fragment_lines(
            build_document_fragments(nodes, catalog, by, labelled=True),
            by,
            path,
            schema,
        )
    )


def write_network(
    nodes: DataFrame, catalog: DataFrame, path: str, by: Sequence[str] = ()
) -> DataFrame:
    """Write one JSON line per node, with all its columns and titles, and return the nodes read back from ``path``."""
    nodes = nodes.withColumnRenamed("artist_id", "id")
    schema = ", ".join(
        [
            nodes.schema.toDDL(),
            *[f"{name} {NODE_FIELDS[name]}" for name in _CATALOG_COLUMNS],
        ]
    )
    lines = _write_fragment_lines(
        _build_node_fragments(nodes, nodes.columns, catalog, by),
        [*by, "idx"],
        path,
        schema,
    )
    return lines.withColumnRenamed("id", "artist_id")
