"""Live tables built from a stream of releases and a static roster."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    lit,
    sequence,
)

from chordloom.functions.times import truncate_to_day
from chordloom.operators.credits import listed_guests, with_guest_list
from chordloom.operators.joins import union_all
from chordloom.operators.keyed_table import KeyedTable
from chordloom.operators.ordering import top_n_per_group
from chordloom.operators.ties import (
    ARC,
    PAIR,
    host_guest_columns,
    unordered_pair_columns,
    filter_to_roster,
)
from chordloom.sources.output import JobOutput
from chordloom.sources.scratch import materialize
from chordloom.streaming.live import LiveTable, create_batch_writer


def live_edges(roster: DataFrame, releases: DataFrame, output: JobOutput) -> LiveTable:
    """Maintain weighted edges, with the time each was first seen and the time its weight last increased.

    A late-arriving release can move an evidence row's timestamp earlier, and ``last_grown_at`` with it.
    Evidence rows are therefore stored, and the pairs affected by each batch are re-aggregated.
    """
    guest_credits = listed_guests(
        with_guest_list(releases.dropna(subset="title"))
    ).select(
        *unordered_pair_columns("owner_id", "credited_id"),
        "owner_id",
        "title",
        "fetched_at"
    )
    key = [*PAIR, "owner_id", "title"]

    def aggregate_edges(df: DataFrame) -> DataFrame:
        return df.groupBy(*PAIR).agg(
            count("*").alias("weight"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_grown_at"),
        )

    evidence = KeyedTable(
        output,
        "live_evidence",
        guest_credits.schema,
        key,
        [asc("fetched_at")],
        cluster_by=PAIR,
    )
    edges = KeyedTable(
        output, "live_edges", aggregate_edges(guest_credits).schema, PAIR
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest = materialize(
            batch_df.groupBy(*key).agg(F.min("fetched_at").alias("fetched_at")),
            output.spark,
        )
        affected_pairs = (
            evidence.upsert(filter_to_roster(earliest, roster, PAIR), batch_id)
            .select(*PAIR)
            .distinct()
        )
        edges.upsert(
            aggregate_edges(evidence.look_up(affected_pairs, batch_id)), batch_id
        )

    return LiveTable(
        create_batch_writer(guest_credits, output, edges.name, process_batch),
        edges.read,
    )


def _compute_window_spans(visits: DataFrame, days: int) -> DataFrame:
    """Count the ``hosts`` each guest gains in the windows starting between ``first_start`` and ``last_start``.

    A visit (host, guest, day) counts only in windows that start after the pair's previous visit, so
    summing the spans that cover a window gives its distinct host count. Even a very popular guest has
    at most ``days`` spans per day.
    """
    day = col("day")
    previous_day = lag(day).over(Window.partitionBy(*ARC).orderBy(day))
    first_start = greatest(previous_day, day - lit(timedelta(days=days))) + lit(
        timedelta(days=1)
    )
    spans = visits.select(
        col("dst_id").alias("guest_id"),
        first_start.alias("first_start"),
        day.alias("last_start"),
    )
    return (
        spans.filter("first_start <= last_start")
        .groupBy(*spans.columns)
        .agg(count("*").alias("hosts"))
    )


def _count_hosts_per_window(spans: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """Count ``hosts`` per window and guest as the greater of its span total and its previous ``leaderboard`` count."""
    start = col("window_start")
    previous = leaderboard.withColumns(
        {"first_start": start, "last_start": start}
    ).withColumnRenamed("hosts", "earlier")
    # Set the partition count explicitly, or AQE would coalesce partitions based on their size before the explode.
    num_partitions = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        union_all([spans, previous])
        .repartition(num_partitions, "guest_id")
        .withColumn("window_start", explode(sequence("first_start", "last_start")))
        .groupBy("window_start", "guest_id")
        .agg(greatest(F.sum("hosts"), F.max("earlier")).alias("hosts"))
    )


def live_trending_guests(
    roster: DataFrame,
    releases: DataFrame,
    output: JobOutput,
    days: int = 7,
    top_n: int = 10,
) -> LiveTable:
    """Maintain the ``top_n`` guests by distinct hosts in sliding windows of ``days``, starting every midnight.

    Visits are stored once per day and exploded into windows only when counted. Counts never decrease,
    so only a window's previous top guests and the guests affected by the batch need to be ranked.
    """
    guests = listed_guests(with_guest_list(releases))
    visit_stream = guests.select(
        *host_guest_columns(), truncate_to_day(col("fetched_at")).alias("day")
    )
    visits = KeyedTable(
        output,
        "live_visits",
        visit_stream.schema,
        visit_stream.columns,
        time_column="day",
    )
    schema = (
        "window_start timestamp_ntz, guest_rank bigint, guest_id string, hosts bigint"
    )
    leaderboard = KeyedTable(
        output, "live_trending_guests", schema, ["window_start", "guest_rank"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_visits = visits.upsert(
            filter_to_roster(
                materialize(batch_df.distinct(), output.spark), roster, ARC
            ),
            batch_id,
        )
        nearby_visits = visits.look_up(
            new_visits.select("dst_id", "day"),
            batch_id - 1,
            reach=timedelta(days=days - 1),
        )
        host_counts = _count_hosts_per_window(
            _compute_window_spans(new_visits.unionByName(nearby_visits), days),
            leaderboard.read(as_of=batch_id - 1),
        )
        order = [desc("hosts"), "guest_id"]
        leaderboard.upsert(
            top_n_per_group(host_counts, "guest_rank", ["window_start"], order, top_n),
            batch_id,
        )

    return LiveTable(
        create_batch_writer(visit_stream, output, leaderboard.name, process_batch),
        leaderboard.read,
    )
