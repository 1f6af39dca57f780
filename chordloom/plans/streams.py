"""Streaming jobs. Each processes all available input in size-bounded micro-batches and returns its table.

A later run with the same output directory resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chordloom.functions.releases import track_count
from chordloom.sources.output import JobOutput
from chordloom.sources.tables import read_artist_directory, read_table
from chordloom.streaming import charts, releases, responses
from chordloom.streaming.live import BATCH_BYTES, stream_table


def _read_response_streams(
    output: JobOutput, input_dir: str, batch_bytes: int
) -> list[DataFrame]:
    return [
        stream_table(output, input_dir, name, batch_bytes)
        for name in ("search_responses", "release_pages")
    ]


def stream_catalog_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain a table of the latest catalogs as release pages arrive."""
    output = JobOutput(spark, output_dir)
    pages = stream_table(output, input_dir, "release_pages", batch_bytes)
    catalog = responses.live_catalog(pages, output).catch_up()
    track_count_col = track_count(col("media")).alias("track_count")
    return catalog.select(
        "owner_id",
        "release_pos",
        "release_id",
        "title",
        track_count_col,
        "page_id",
        "fetched_at",
    )


def stream_best_hits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the current resolution of each searched name as searches and retries arrive."""
    output = JobOutput(spark, output_dir)
    searches = stream_table(output, input_dir, "search_responses", batch_bytes)
    return responses.live_best_hits(searches, output).catch_up()


def stream_fetch_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count failed and empty responses per hour for both response feeds."""
    output = JobOutput(spark, output_dir)
    return responses.live_fetch_health(
        *_read_response_streams(output, input_dir, batch_bytes), output
    ).catch_up()


def stream_search_followup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Join each successful search to the catalog fetch it triggered, as data arrives on both streams."""
    output = JobOutput(spark, output_dir)
    return responses.live_search_followups(
        *_read_response_streams(output, input_dir, batch_bytes), output
    ).catch_up()


def stream_collaboration_edges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Incrementally update the weighted edge table as releases arrive."""
    output = JobOutput(spark, output_dir)
    release_stream = stream_table(output, input_dir, "releases", batch_bytes)
    return releases.live_edges(
        read_artist_directory(spark, input_dir), release_stream, output
    ).catch_up()


def stream_trending_guests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the top ten guests by number of fetched catalogs crediting them, per 7-day sliding window."""
    output = JobOutput(spark, output_dir)
    release_stream = stream_table(output, input_dir, "releases", batch_bytes)
    return releases.live_trending_guests(
        read_artist_directory(spark, input_dir), release_stream, output
    ).catch_up()


def stream_chart_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Recompute a chart's node layout whenever a newer renderable document is saved for it."""
    output = JobOutput(spark, output_dir)
    saves = stream_table(output, input_dir, "saved_networks", batch_bytes)
    nodes = charts.live_chart_nodes(saves, output).catch_up()
    return nodes.select(
        "chart_id", "idx", "save_id", "name", "strength", "start_angle", "end_angle"
    )


def stream_focus_answers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Respond to each streamed focus request with the node's detail card, exactly once."""
    output = JobOutput(spark, output_dir)
    requests = stream_table(output, input_dir, "focus_requests", batch_bytes)
    return charts.live_focus_answers(
        requests, read_table(spark, input_dir, "charts"), output
    ).catch_up()
