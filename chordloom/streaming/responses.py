"""Live tables built from the two response feeds: name searches and catalog pages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    struct,
    when,
)

from chordloom.functions.arrays import array_length
from chordloom.functions.times import hour_start
from chordloom.operators.catalog import PAGE_KEY_COLUMNS, latest_page_ordering
from chordloom.operators.keyed_table import KeyedTable
from chordloom.operators.ordering import first_per_group
from chordloom.operators.roster import SLOT_KEY
from chordloom.sources.output import JobOutput
from chordloom.sources.responses import (
    decode_pages,
    decode_searches,
    drop_decoded_bodies,
    readable,
    explode_release_pages,
    unreadable,
)
from chordloom.sources.scratch import materialize
from chordloom.streaming.live import (
    LiveTable,
    create_batch_writer,
    quarantine_new_rejects,
)

_HOUR = timedelta(hours=1)
_FOLLOW_UP_SCHEMA = """search_id bigint, artist_id string, searched_at timestamp_ntz,
    page_id bigint, page_fetched_at timestamp_ntz"""


def live_best_hits(responses: DataFrame, output: JobOutput) -> LiveTable:
    """Maintain each slot's latest resolution, with counts of attempted and failed searches."""
    top_hit = get("hits", 0)
    answer = col("answer")
    answer_struct = struct(
        "fetched_at",
        "search_id",
        top_hit["id"].alias("artist_id"),
        top_hit["name"].alias("name"),
    )
    status = when(answer.isNull(), "failed").when(
        answer["artist_id"].isNull(), "unresolved"
    )
    slots = (
        decode_searches(responses)
        .select(
            *SLOT_KEY,
            "search_id",
            when(col("fault").isNull(), answer_struct).alias("answer"),
        )
        .dropDuplicates(["search_id"])
        .groupBy(*SLOT_KEY)
        .agg(
            F.max(answer).alias("answer"),
            count("*").alias("attempts"),
            count(answer).alias("answers"),
        )
        .select(
            *SLOT_KEY,
            status.otherwise("resolved").alias("status"),
            "answer.search_id",
            "answer.artist_id",
            when(answer["artist_id"].isNotNull(), answer["name"]).alias("name"),
            "attempts",
            (col("attempts") - col("answers")).alias("failures"),
        )
    )
    table = KeyedTable(output, "live_best_hits", slots.schema, SLOT_KEY)
    return LiveTable(
        create_batch_writer(slots, output, table.name, table.upsert), table.read
    )


def live_catalog(responses: DataFrame, output: JobOutput) -> LiveTable:
    """Maintain the releases on each owner's latest pages, including nested media.

    The table keeps only the latest version of each page as one row, so the stream is stateless and
    a shorter page fully replaces a longer one. Malformed pages are quarantined.
    """
    pages = drop_decoded_bodies(decode_pages(responses))
    table = KeyedTable(
        output,
        "live_catalog",
        readable(pages).schema,
        PAGE_KEY_COLUMNS,
        latest_page_ordering(),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, output.spark)
        quarantine_new_rejects(
            output, table.name, unreadable(batch_df, "page_id"), "page_id", batch_id
        )
        table.upsert(
            first_per_group(
                readable(batch_df), PAGE_KEY_COLUMNS, latest_page_ordering()
            ),
            batch_id,
        )

    return LiveTable(
        create_batch_writer(pages, output, table.name, process_batch),
        lambda: explode_release_pages(table.read()),
    )


def live_fetch_health(
    searches: DataFrame, pages: DataFrame, output: JobOutput
) -> LiveTable:
    """Maintain hourly counts of responses, failures, empty responses and results for each feed."""

    def select_outcomes(
        decoded_df: DataFrame, feed: str, results_column: str
    ) -> DataFrame:
        return decoded_df.select(
            lit(feed).alias("feed"),
            col(f"{feed}_id").alias("response_id"),
            hour_start(col("fetched_at")).alias("hour_start"),
            when(col("fault").isNull(), array_length(results_column)).alias("results"),
        )

    hourly_stats = (
        select_outcomes(decode_searches(searches), "search", "hits")
        .union(
            select_outcomes(decode_pages(pages, with_media=False), "page", "releases")
        )
        .dropDuplicates(["feed", "response_id"])
        .groupBy("feed", "hour_start")
        .agg(
            count("*").alias("responses"),
            count_if(col("results").isNull()).alias("unreadable"),
            count_if(col("results") == 0).alias("empty_answers"),
            coalesce(F.sum("results"), lit(0)).alias("result_count"),
        )
    )
    table = KeyedTable(
        output, "live_fetch_health", hourly_stats.schema, ["feed", "hour_start"]
    )
    return LiveTable(
        create_batch_writer(hourly_stats, output, table.name, table.upsert), table.read
    )


def _build_event_timeline(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Union successful searches and first-page fetches, bucketed by artist and ``hour``.

    Each page is emitted for its own hour and the previous one, since it can match a search in either.
    """
    hour = hour_start(col("fetched_at"))
    search_events = decode_searches(searches).select(
        "search_id",
        get("hits", 0)["id"].alias("artist_id"),
        "fetched_at",
        hour.alias("hour"),
    )
    page_events = readable(
        decode_pages(pages.filter(col("page_offset") == 0), with_media=False)
    ).select(
        "page_id",
        col("owner_id").alias("artist_id"),
        "fetched_at",
        explode(array(hour, hour - lit(_HOUR))).alias("hour"),
    )
    return search_events.dropna(subset="artist_id").unionByName(
        page_events, allowMissingColumns=True
    )


def _match_follow_up_pages(timeline: DataFrame) -> DataFrame:
    """Match each search to the next page fetched within an hour, using a descending window instead of a range join."""
    lookahead_window = Window.partitionBy("artist_id", "hour").orderBy(
        desc("fetched_at")
    )
    page = when(
        col("page_id").isNotNull(),
        struct(col("fetched_at").alias("page_fetched_at"), "page_id"),
    )
    is_within_hour = col("next.page_fetched_at") <= col("fetched_at") + lit(_HOUR)
    return (
        timeline.withColumn("next", F.min(page).over(lookahead_window))
        .dropna(subset="search_id")
        .withColumn("next", when(is_within_hour, col("next")))
        .select(
            "search_id", "artist_id", col("fetched_at").alias("searched_at"), "next.*"
        )
    )


def live_search_followups(
    searches: DataFrame, pages: DataFrame, output: JobOutput
) -> LiveTable:
    """Match each successful search to the catalog fetch that followed it within an hour, if any.

    A stream-stream outer join would require a watermark, drop late rows and delay the most recent
    searches. Instead, both feeds go to an event log and each batch recomputes the affected
    (artist, hour) buckets.
    """
    events = _build_event_timeline(searches, pages)
    bucket_key = ["artist_id", "hour"]
    event_log = KeyedTable(
        output,
        "live_timeline",
        events.schema,
        [*bucket_key, "search_id", "page_id"],
        time_column="hour",
    )
    table = KeyedTable(
        output, "live_search_followups", _FOLLOW_UP_SCHEMA, ["search_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_buckets = (
            event_log.upsert(batch_df, batch_id).select(*bucket_key).distinct()
        )
        table.upsert(
            _match_follow_up_pages(event_log.look_up(affected_buckets, batch_id)),
            batch_id,
        )

    return LiveTable(
        create_batch_writer(events, output, table.name, process_batch), table.read
    )
