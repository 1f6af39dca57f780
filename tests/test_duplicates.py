"""Entity resolution tests: duplicate artist records are merged, but distinct artists with the same name are not."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from chordloom.models.clue_pairs import score_pairs
from chordloom.plans.predictions import duplicate_artists
from tests.compare import index_by_key, to_tuples
from tests.tables import artist, hit, release, search, track, write_tables


def test_each_match_signal_and_exclusion_rule(spark, tmp_path):
    artists = [
        artist("a1", "Inés Marín", gender="female", country="Spain", city="Ávila"),
        artist("a2", "INES  MARIN", gender="female", country="Spain", city="Ávila"),
        artist("a3", "Ines Marin"),
        artist("a4", "Ines Marin", gender="female", country="Peru"),
        artist("a5", "Ines Marin", "Group", country="Spain", city="Ávila"),
        artist("b1", "Ciro", country="Chile", city="Arica"),
        artist("b2", "Ciro", country="Chile", city="Arica"),
        artist("c1", "Los Faros", "Group", country="Spain", city="Vigo"),
        artist("c2", "Faros, Los", "Group"),
        artist("d1", None),
        artist("d2", None),
    ]
    releases = [
        release("a1", 0, "Debut", track("d1", song="one")),
        release("a2", 0, "Duo", track("d1", song="two"), release_id="joint"),
        release("a3", 0, "Duo", track("d1", song="two"), release_id="joint"),
        release("a5", 0, "Debut"),
        release("b1", 0, "Father and son", track("b1", "b2", song="three")),
    ]
    searches = [
        search(
            1,
            1,
            0,
            "faros",
            hit("c2", "Los Faros", "Group", country="Spain", city="Vigo"),
        )
    ]
    input_dir = write_tables(
        tmp_path / "in",
        artists=artists,
        releases=releases * 2,
        search_responses=searches,
    )
    result_df = duplicate_artists(spark, input_dir, tmp_path / "out")
    assert index_by_key(
        result_df, "artist_id", "canonical_id", "verdict", "evidence"
    ) == {
        "a1": ("a1", "duplicate", "home,partner"),
        "a2": ("a1", "duplicate", "partner,release,title"),
        "a3": ("a1", "duplicate", "partner,release,title"),
        "a4": ("a4", "namesake", None),
        "a5": ("a5", "doubtful", "home,title"),
        "b1": ("b1", "namesake", None),
        "b2": ("b2", "namesake", None),
        "c1": ("c1", "doubtful", "home"),
        "c2": ("c2", "doubtful", "home"),
        "d1": ("d1", "unique", None),
        "d2": ("d2", "unique", None),
    }
    merged_edges_df = spark.read.parquet(str(tmp_path / "out" / "merged_edges"))
    assert sorted(to_tuples(merged_edges_df, "a_id", "b_id", "weight")) == [
        ("a1", "d1", 2),
        ("b1", "b2", 1),
    ]


def test_precision_and_recall_on_injected_duplicates(spark, sample_dir, tmp_path):
    artists, releases = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("artists", "releases")
    )
    release_counts = Counter(row["owner_id"] for row in releases)
    originals = {
        row["artist_id"]: row
        for row in artists[::2]
        if row["artist_name"] and release_counts[row["artist_id"]] >= 8
    }
    for original_id, row in originals.items():
        artists.append(
            row
            | {
                "artist_id": f"{original_id}-again",
                "artist_name": row["artist_name"].upper(),
            }
        )
    for row in releases:
        if row["owner_id"] in originals and row["release_pos"] % 2:
            row["owner_id"] += "-again"
    result_df = duplicate_artists(
        spark, write_tables(tmp_path, artists=artists, releases=releases)
    )
    merged_pairs = set(
        to_tuples(
            result_df.filter("artist_id <> canonical_id"), "canonical_id", "artist_id"
        )
    )
    true_positives = merged_pairs & {
        (original_id, f"{original_id}-again") for original_id in originals
    }
    assert len(true_positives) >= 0.8 * len(originals) and len(
        true_positives
    ) >= 0.95 * len(merged_pairs)


def test_same_name_artist_with_lower_id_does_not_prevent_merge(spark, tmp_path):
    artists = [
        artist(artist_id, "Ana Ruiz", country="Spain", city="Vigo")
        for artist_id in "abc"
    ]
    input_dir = write_tables(
        tmp_path,
        artists=artists,
        releases=[release("b", 0, "Debut"), release("c", 0, "Debut")],
    )
    verdicts = index_by_key(
        duplicate_artists(spark, input_dir), "artist_id", "canonical_id", "verdict"
    )
    assert verdicts == {
        "a": ("a", "doubtful"),
        "b": ("b", "duplicate"),
        "c": ("b", "duplicate"),
    }


def test_verdicts_match_brute_force_pairwise_scoring(spark, tmp_path):
    rng = Random(3)
    features = {}
    artists = []
    releases = []
    for artist_id in (f"id{n:03}" for n in range(240)):
        name = rng.choice("ABCDEF")
        artist_type = rng.choice(["Group", "Choir", None])
        city = rng.choice("uvwxyz0123456789")
        titles = {
            f"Title {int(rng.paretovariate(0.3))}" for _ in range(rng.randrange(6))
        }
        catalog = [
            release(artist_id, *pos_and_title, release_id=f"r{rng.randrange(900)}")
            for pos_and_title in enumerate(sorted(titles))
        ]
        features[artist_id] = (
            name,
            artist_type,
            city,
            titles,
            {row["release_id"] for row in catalog},
        )
        artists.append(artist(artist_id, name, artist_type, country="Peru", city=city))
        releases += catalog

    clusters, best_scores = {
        artist_id: {artist_id} for artist_id in features
    }, Counter()
    for a, b in combinations(features, 2):
        names, artist_types, cities, titles, release_ids = zip(features[a], features[b])
        if names[0] == names[1]:
            score = (
                2 * (cities[0] == cities[1])
                + len(titles[0] & titles[1])
                + 3 * len(release_ids[0] & release_ids[1])
            )
            best_scores |= {a: score, b: score}
            if score >= 3 and len(set(artist_types) - {None}) < 2:
                clusters |= dict.fromkeys(
                    clusters[a] | clusters[b], clusters[a] | clusters[b]
                )
    expected = {
        artist_id: (
            min(cluster),
            (
                "duplicate"
                if len(cluster) > 1
                else "doubtful" if best_scores[artist_id] >= 2 else "namesake"
            ),
        )
        for artist_id, cluster in clusters.items()
    }
    assert min(Counter(verdict for _, verdict in expected.values()).values()) >= 5
    result_df = duplicate_artists(
        spark, write_tables(tmp_path, artists=artists, releases=releases)
    )
    assert index_by_key(result_df, "artist_id", "canonical_id", "verdict") == expected


@pytest.mark.parametrize(
    "common", ["('home', 2.0D)", "('home', 2.0D), ('title', 1.0D)"]
)
def test_pair_count_stays_linear_when_many_artists_share_signals(spark, common):
    signals_expr = (
        f"inline(array({common}, (string(id div 2), 0.5D))) AS (mark, points)"
    )
    signals_df = spark.range(3000).selectExpr(
        "id AS artist_id", "array(id % 2) AS kind", "'any' AS clue", signals_expr
    )
    assert 2999 <= score_pairs(signals_df, 3, 2).count() < 3 * 3000
