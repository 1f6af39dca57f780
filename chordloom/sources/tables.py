"""Schemas and readers for the input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    timestamp_add,
    unix_micros,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from chordloom.sources.files import exists, get_file_status

# Tables of JSON bodies with fewer on-disk bytes per core than this are repartitioned before parsing.
_REPARTITION_BYTES_PER_CORE = 8 << 20

MEDIA_SCHEMA = """array<struct<tracks: array<struct<
    recording: map<string, string>,
    artist_credit: array<struct<artist: struct<id: string>>>>>>>"""

SCHEMAS = {
    "artists": """artist_id string, artist_name string, artist_type string, gender string,
        area struct<name: string>, begin_area struct<name: string>""",
    "releases": f"""owner_id string, release_pos bigint, release_id string, title string,
        release_date string, fetched_at timestamp_ntz, media {MEDIA_SCHEMA}""",
    "search_responses": """search_id bigint, lineup_id bigint, list_pos bigint, query_text string,
        fetched_at timestamp_ntz, body string""",
    "release_pages": """page_id bigint, owner_id string, page_offset bigint,
        fetched_at timestamp_ntz, body string""",
    "hit_reviews": "search_id bigint, artist_id string",
    "charts": """chart_id bigint, padding double, node_names array<string>, genders array<string>,
        cities array<string>, countries array<string>, release_counts array<bigint>""",
    "matrix_rows": "chart_id bigint, row_idx bigint, weights array<bigint>",
    "saved_networks": "save_id bigint, chart_id bigint, saved_at timestamp_ntz, body string",
    "focus_requests": "request_id bigint, chart_id bigint, node_idx bigint, asked_at timestamp_ntz",
    "display_labels": "label_id bigint, field_name string, stored_value string, display_value string",
    "supplier": "s_suppkey bigint, s_name string",
    "lineitem": "l_orderkey bigint, l_suppkey bigint, l_linenumber bigint",
    "duplicate_reviews": "review_id bigint, a_id string, b_id string, same_artist boolean, reviewed_at timestamp_ntz",
}
SCHEMAS |= {f"imported_{name}": SCHEMAS[name] for name in ("artists", "releases")}

# Maps each table of JSON bodies to its (ID column, timestamp column).
BODY_TABLES = {
    "search_responses": ("search_id", "fetched_at"),
    "release_pages": ("page_id", "fetched_at"),
    "saved_networks": ("save_id", "saved_at"),
}


def table_path(input_dir: str, name: str) -> str:
    return f"{str(input_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet``, which may be a single file or a directory.

    If that path is missing, tables of JSON bodies fall back to the landing directory ``<input_dir>/<name>``.
    """
    path = table_path(input_dir, name)
    landing_dir = path.removesuffix(".parquet")
    if name in BODY_TABLES and not exists(spark, path) and exists(spark, landing_dir):
        return read_landed_files(spark, landing_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_landed_files(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read raw JSON files, single-line or multiline, as one row per file of the table ``name``.

    The other columns are parsed from URL-encoded partition paths such as ``owner_id=.../page_offset=100``.
    If absent from the path, the ID defaults to a hash of the path and the timestamp to the file's
    modification time.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    id_column, time_column = BODY_TABLES[name]
    defaults = {
        id_column: xxhash64("path"),
        time_column: timestamp_add(
            "MICROSECOND", unix_micros("modificationTime"), epoch
        ),
        "page_offset": lit(0),
        "body": col("content").cast("string"),
    }

    def build_column(field: StructField) -> Column:
        path_value = url_decode(
            nullif(regexp_extract("path", f"/{field.name}=([^/]*)/", 1), lit(""))
        )
        return coalesce(
            path_value.cast(field.dataType), defaults.get(field.name, lit(None))
        ).alias(field.name)

    return files_df.select(*map(build_column, StructType.fromDDL(SCHEMAS[name])))


def read_json_bodies(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table of JSON bodies with enough partitions to parse it on all cores.

    JSON compresses well and Parquet cannot be split within a row group, so one small file can become
    a long-running task. Only a small single file is repartitioned; large tables already have enough splits.
    """
    df = read_table(spark, input_dir, name)
    cores = spark.sparkContext.defaultParallelism
    file_status = get_file_status(spark, table_path(input_dir, name))
    return (
        df.repartition(cores)
        if file_status and file_status.size < cores * _REPARTITION_BYTES_PER_CORE
        else df
    )


def read_artist_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the artists table, flattened to ``artist_id, name, country, gender, type, city``."""
    return read_table(spark, input_dir, "artists").select(
        "artist_id",
        col("artist_name").alias("name"),
        col("area.name").alias("country"),
        "gender",
        col("artist_type").alias("type"),
        col("begin_area.name").alias("city"),
    )


def read_releases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the releases table. Rows with the same owner and position are exact duplicates."""
    return read_table(spark, input_dir, "releases")
