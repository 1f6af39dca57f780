"""Resolve name searches into an indexed roster of artist profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, get, lit, when

from chordloom.functions.arrays import array_length
from chordloom.operators.ordering import get_block_id, first_per_group, with_row_number

SLOT_KEY = ["lineup_id", "list_pos"]
PROFILE_COLUMNS = ["name", "country", "gender", "type", "city"]
NOT_APPLICABLE = "NA"


def select_best_hits(searches: DataFrame) -> DataFrame:
    """Select the first ``hit`` of each slot's latest readable search, regardless of score.

    There is no fallback to later hits or older searches. Unresolved slots have a ``reason``:
    ``no_readable_search``, ``no_hits`` or ``no_id``.
    """
    hit = get("hits", 0)
    reason = (
        when(col("fault").isNotNull(), "no_readable_search")
        .when(array_length("hits") == 0, "no_hits")
        .when(hit["id"].isNull(), "no_id")
    )
    candidates = searches.select(
        *SLOT_KEY,
        "search_id",
        "query_text",
        "fetched_at",
        "fault",
        hit.alias("hit"),
        reason.alias("reason")
    )
    latest_readable_order = [
        col("fault").isNotNull(),
        desc("fetched_at"),
        desc("search_id"),
    ]
    return first_per_group(candidates, SLOT_KEY, latest_readable_order).drop(
        "fault", "fetched_at"
    )


def project_profile(hits: DataFrame) -> DataFrame:
    """Flatten the nested ``hit`` into ``artist_id``, the profile columns and ``score``."""
    hit = col("hit")
    profile_columns = {
        "artist_id": hit["id"],
        "name": hit["name"],
        "country": hit["area"]["name"],
        "gender": hit["gender"],
        "type": hit["type"],
        "city": hit["begin-area"]["name"],
        "score": hit["score"],
    }
    return hits.withColumns(profile_columns).drop("hit")


def classify_entity(profiles: DataFrame) -> DataFrame:
    """Relabel type ``Person`` as ``author``, and set ``gender`` to ``NOT_APPLICABLE`` for all other types."""
    is_person = col("type") == "Person"
    return profiles.withColumns(
        {
            "gender": when(is_person, col("gender")).otherwise(NOT_APPLICABLE),
            "type": when(is_person, "author").otherwise(col("type")),
        }
    )


def get_resolved_profiles(slots: DataFrame) -> DataFrame:
    """Return the classified profile of every slot resolved by ``select_best_hits``."""
    profiles = classify_entity(project_profile(slots.filter(col("reason").isNull())))
    return profiles.select(*SLOT_KEY, "artist_id", *PROFILE_COLUMNS)


def index_roster(
    profiles: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Number each roster's artists from 0 as ``idx``, keeping only the first occurrence of each artist."""
    deduplicated = first_per_group(profiles, [*by, "artist_id"], order_by)
    return with_row_number(deduplicated, "idx", by, order_by, block)


def build_lineup_rosters(slots: DataFrame) -> DataFrame:
    """Build one roster per lineup, in slot order."""
    return index_roster(
        get_resolved_profiles(slots),
        ["lineup_id"],
        ["list_pos"],
        get_block_id("list_pos"),
    )


def find_dropped_slots(slots: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the slots missing from ``roster``, with the reason each was dropped."""
    dropped = slots.join(roster, SLOT_KEY, "left_anti")
    return dropped.select(
        *SLOT_KEY,
        "query_text",
        coalesce("reason", lit("repeated_artist")).alias("reason")
    )
