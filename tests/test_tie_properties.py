"""Property-based tests for edge weights over generated catalogs."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from chordloom.operators.catalog import release_count
from chordloom.operators.credits import guest_credits, listed_guests, with_guest_list
from chordloom.operators.ties import build_weighted_edges
from chordloom.sources.tables import SCHEMAS
from tests.compare import index_by_key, to_tuples
from tests.tables import release, track

TRACKS = st.tuples(
    st.lists(st.sampled_from([*"ABCD", None]), max_size=3),
    st.sampled_from(["song", None]),
)
RELEASES = st.tuples(
    st.sampled_from("ABC"),
    st.sampled_from(["Duo", "duo", "", None]),
    st.lists(TRACKS, max_size=3),
)


def compute_edge_weights(credits_df) -> dict:
    return {
        (a, b): weight
        for a, b, weight in to_tuples(
            build_weighted_edges(credits_df), "a_id", "b_id", "weight"
        )
    }


@settings(max_examples=5, deadline=None, derandomize=True)
@given(drawn=st.lists(RELEASES, min_size=10, max_size=30))
def test_weights_count_distinct_titles_and_reissues_only_increase_release_counts(
    session, drawn
):
    def create_catalog_df(release_specs):
        rows = [
            release(
                owner,
                pos,
                title,
                *[
                    track(*credited_artists, song=song)
                    for credited_artists, song in tracks
                ]
            )
            for pos, (owner, title, tracks) in enumerate(release_specs)
        ]
        return session.createDataFrame(rows, SCHEMAS["releases"])

    distinct_credits = {
        (owner, guest, title)
        for owner, title, tracks in drawn
        for credited_artists, song in tracks
        for guest in credited_artists
        if song and title is not None and guest not in (owner, None)
    }
    expected = Counter(
        (min(owner, guest), max(owner, guest)) for owner, guest, _ in distinct_credits
    )
    reissued_df = create_catalog_df(drawn + drawn).repartition(3)
    assert compute_edge_weights(guest_credits(create_catalog_df(drawn))) == expected
    assert compute_edge_weights(listed_guests(with_guest_list(reissued_df))) == expected
    assert index_by_key(
        release_count(reissued_df), "owner_id", "number_releases"
    ) == Counter(row[0] for row in drawn * 2)
