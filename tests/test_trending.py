"""Tests for the trending guests stream: shuffles and counts across window and micro-batch boundaries."""

from collections import Counter

from chordloom.plans.streams import stream_trending_guests
from tests.compare import assert_same_rows, to_tuples, settings
from tests.tables import artist, at, append_file, release, track, write_tables

HOSTS = ["a", "b", "c"]
GUESTS = [f"guest{n:02}" for n in range(12)]


def make_guest_release(host, guest, day: int) -> dict:
    position = 100 * day + (GUESTS.index(guest) if guest in GUESTS else len(GUESTS))
    return release(host, position, None, track(guest), hours=24 * day)


def run_trending_stream(spark, input_dir, batches: list[list[dict]]) -> list[tuple]:
    write_tables(
        input_dir,
        artists=[artist(artist_id) for artist_id in HOSTS + GUESTS],
        releases=None,
    )
    for batch in batches:
        append_file(input_dir, "releases", batch)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return to_tuples(stream_trending_guests(spark, str(input_dir), batch_bytes=1))


def test_guest_appearances_are_not_shuffled_per_window(spark, tmp_path, exchanges):
    assert (
        len(
            run_trending_stream(
                spark,
                tmp_path,
                [[make_guest_release("a", "b", 0)], [make_guest_release("c", "b", 1)]],
            )
        )
        == 8
    )
    window_schemas = [
        schema for schema in exchanges["Shuffle"] if "window_start" in schema
    ]
    assert window_schemas and not any("src_id" in schema for schema in window_schemas)
    assert not exchanges["Broadcast"]


def test_counts_distinct_hosts_per_window_with_late_duplicate_and_null_rows(
    spark, tmp_path
):
    last_guest = GUESTS[-1]
    early_events = [("a", last_guest, day) for day in (0, 1, 13, 28)] + [
        ("b", guest, 19) for guest in GUESTS
    ]
    late_events = [("a", last_guest, day) for day in (1, 7, 20)] + [
        ("c", last_guest, 34),
        ("c", GUESTS[-2], 13),
    ]
    ignored_releases = [
        make_guest_release(None, last_guest, 2),
        make_guest_release("b", None, 2),
        make_guest_release("c", "c", 2),
        make_guest_release("a", "unlisted", 2),
    ]
    ignored_releases += [
        make_guest_release("unlisted", last_guest, 2),
        make_guest_release("b", last_guest, 2) | {"fetched_at": None},
    ]
    batches = [
        [make_guest_release(*row) for row in early_events] * 2,
        [],
        [make_guest_release(*row) for row in late_events] + ignored_releases,
    ]
    windowed_events = {
        (day - offset, guest, host)
        for host, guest, day in early_events + late_events
        for offset in range(7)
    }
    expected = []
    for start in {start for start, _, _ in windowed_events}:
        host_counts = Counter(
            guest for window, guest, _ in windowed_events if window == start
        )
        top_guests = sorted(
            host_counts.items(), key=lambda entry: (-entry[1], entry[0])
        )[:10]
        expected += [
            (at(24 * start), rank, *entry) for rank, entry in enumerate(top_guests, 1)
        ]
    assert_same_rows(run_trending_stream(spark, tmp_path, batches), expected)
