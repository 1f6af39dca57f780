"""End-to-end build tests, from raw searches and pages to the output document, with hand-computed expected values."""

import json
from urllib.parse import quote

import pytest

from chordloom.operators import credits, ties
from chordloom.operators.catalog import filter_catalog_by_roster, cap_catalog
from chordloom.plans.builds import lineup_chords, network_documents, network_table
from chordloom.sources.documents import NODE_FIELDS
from chordloom.sources.tables import read_artist_directory, read_releases
from tests.compare import index_by_key, to_tuples
from tests.tables import artist, hit, page, release, search, track, write_tables

RELEASES = [
    release("A", 0, "Duo", track("A", "B"), track("A", "B")),
    release("A", 1, "Duo", track("A", "B")),
    release("A", 2, "duo", track("A", "B")),
    release("A", 3, '"Split"', track("A"), track("C", "X")),
    release("A", 4, "Silent", track("A", "C", song=None)),
    release("A", 5, "1999") | {"media": None},
    release("B", 0, "Duo", track("A", "B"), track("A", "B")),
    release("C", 0, "Solo", track("C")),
]
FAROS_HIT = hit("B", "Los Faros", "Group", None, "Spain", "Vigo")
SEARCHES = [
    search(
        0,
        7,
        0,
        "ines marin",
        hit("A", "Inés Marín", "Person", "female", "Spain", "Ávila"),
        hit("X", "Ines Marin"),
    ),
    search(1, 7, 1, "los faros", FAROS_HIT),
    search(2, 7, 2, "nobody"),
    search(3, 7, 3, "ciro", hit("C", "Ciro", country="Chile")),
    search(4, 7, 4, "dorian", hit("D", "Dorián", "Character", "male", "Spain", "León")),
    search(5, 7, 5, "LOS FAROS", FAROS_HIT),
    # Deliberately truncated response body.
    search(6, 7, 6, "cut off") | {"body": '{"artists": [{"id": "E"}, '},
]
NODES = [
    (
        "A",
        "Inés Marín",
        "Spain",
        "female",
        "author",
        "Ávila",
        [0, 3, 1, 0],
        [row["title"] for row in RELEASES[:6]],
        6,
    ),
    ("B", "Los Faros", "Spain", "NA", "Group", "Vigo", [3, 0, 0, 0], ["Duo"], 1),
    ("C", "Ciro", "Chile", None, "author", None, [1, 0, 0, 0], ["Solo"], 1),
    ("D", "Dorián", "Spain", "NA", "Character", "León", [0, 0, 0, 0], [], 0),
]
PAGES = [
    page(n, owner, *[row for row in RELEASES if row["owner_id"] == owner])
    for n, owner in enumerate("ABCD")
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = dict(
        releases=RELEASES, search_responses=SEARCHES * 2, release_pages=PAGES * 2
    )
    return write_tables(
        tmp_path_factory.mktemp("build"),
        artists=[artist(artist_id) for artist_id in "ABCD"],
        **tables,
    )


def read_json_lines(path) -> list[dict]:
    return [
        json.loads(line)
        for part in path.glob("part-*")
        for line in part.read_text().splitlines()
    ]


def test_credit_filters_and_edge_weights_at_each_stage(spark, folder):
    roster_df = read_artist_directory(spark, folder)
    flat_df = credits.flatten_credits(
        filter_catalog_by_roster(roster_df, read_releases(spark, folder))
    )
    recorded_df = credits.require_recording(flat_df)
    guests_df = credits.drop_self_credits(recorded_df)
    roster_credits_df = credits.keep_roster_credits(guests_df, roster_df)
    assert [
        df.count() for df in (flat_df, recorded_df, guests_df, roster_credits_df)
    ] == [18, 16, 8, 7]
    assert sorted(to_tuples(ties.count_evidence_mentions(roster_credits_df))) == [
        ("A", "B", "Duo", 3, 2),
        ("A", "B", "duo", 1, 1),
        ("A", "C", '"Split"', 1, 1),
        ("B", "A", "Duo", 2, 1),
    ]
    directed_df = ties.compute_directed_weights(
        ties.get_distinct_evidence(roster_credits_df)
    )
    assert sorted(to_tuples(directed_df)) == [
        ("A", "B", 2),
        ("A", "C", 1),
        ("B", "A", 1),
    ]
    assert sorted(to_tuples(ties.symmetrize(directed_df))) == [
        ("A", "B", 2, 1, 3),
        ("A", "C", 1, 0, 1),
    ]


@pytest.mark.parametrize(
    "limit, expected", [(2, [("A", "B", 2)]), (5000, [("A", "B", 3), ("A", "C", 1)])]
)
def test_page_limit_is_applied_before_aggregation(spark, folder, limit, expected):
    edges_df = ties.build_roster_edges(
        read_artist_directory(spark, folder),
        cap_catalog(read_releases(spark, folder), limit),
    )
    assert sorted(to_tuples(edges_df, "a_id", "b_id", "weight")) == expected


def test_document_preserves_field_order_and_nulls_and_overwrites_output(
    spark, folder, odd_dir, tmp_path
):
    network_documents(spark, odd_dir, tmp_path)
    nodes_df = network_documents(spark, folder, tmp_path)
    (document,) = read_json_lines(tmp_path / "network_documents")
    assert [list(node.items()) for node in document["artists"]] == [
        list(zip(NODE_FIELDS, node)) for node in NODES
    ]
    rejects_dir = tmp_path / "set_aside"
    reject_reasons = index_by_key(
        spark.read.parquet(str(rejects_dir / "lineup_slots")), "list_pos", "reason"
    )
    assert reject_reasons == {
        2: "no_hits",
        5: "repeated_artist",
        6: "no_readable_search",
    }
    assert to_tuples(spark.read.parquet(str(rejects_dir / "unreadable_searches"))) == [
        (6, "not_json", SEARCHES[6]["body"])
    ]
    assert sorted(to_tuples(nodes_df)) == [
        (7, idx, *node) for idx, node in enumerate(NODES)
    ]


def test_node_records_have_sparse_weights_and_include_titles(spark, folder, tmp_path):
    network_table(spark, folder, tmp_path)
    records = sorted(
        read_json_lines(tmp_path / "network_nodes"), key=lambda record: record["idx"]
    )
    assert [
        (record["partner_idxs"], record["partner_weights"]) for record in records
    ] == [
        ([1, 2], [3, 1]),
        ([0], [3]),
        ([0], [1]),
        ([], []),
    ]
    assert [
        (record["id"], record["city"], record["record_list"]) for record in records
    ] == [(n[0], n[5], n[7]) for n in NODES]


def test_lineup_too_large_for_padding_is_rejected(spark, folder, tmp_path):
    assert lineup_chords(spark, folder, tmp_path, padding=1.6).isEmpty()
    rejected_df = spark.read.parquet(str(tmp_path / "set_aside" / "oversized_lineups"))
    assert index_by_key(rejected_df, "lineup_id", "n", "reason") == {
        7: (4, "bad_padding")
    }


def test_build_reads_raw_json_files_and_applies_page_limit(spark, tmp_path):
    bodies_by_dir = {
        f"release_pages/owner_id={row['owner_id']}": row["body"].replace(", ", ",\n")
        for row in PAGES
    }
    for row in SEARCHES:
        partition_path = f"lineup_id=7/list_pos={row['list_pos']}/query_text={quote(row['query_text'])}"
        bodies_by_dir[f"search_responses/{partition_path}"] = row["body"]
    for subdir, body in bodies_by_dir.items():
        (tmp_path / subdir).mkdir(parents=True)
        (tmp_path / subdir / "response.json").write_text(body)
    nodes_df = network_documents(spark, str(tmp_path), tmp_path / "out", limit=2)
    assert index_by_key(nodes_df, "artist_id", "colaborations", "record_list")["A"] == (
        [0, 2, 0, 0],
        ["Duo", "Duo"],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out/set_aside/lineup_slots"))
    assert index_by_key(rejected_df, "list_pos", "query_text") == {
        2: "nobody",
        5: "LOS FAROS",
        6: "cut off",
    }


def test_large_lineup_produces_one_document_with_square_matrix(spark, tmp_path):
    size = 2050
    searches = [search(n, 1, n, "name", hit(f"id{n}")) for n in range(size)]
    pages = [page(1, "id0", release("id0", 0, "Duo", track(f"id{size - 1}")))]
    network_documents(
        spark,
        write_tables(tmp_path / "in", search_responses=searches, release_pages=pages),
        tmp_path,
    )
    (document,) = read_json_lines(tmp_path / "network_documents")
    matrix = [node["colaborations"] for node in document["artists"]]
    assert list(map(len, matrix)) == [size] * size
    assert matrix[0][-1] == matrix[-1][0] == 1 and sum(map(sum, matrix)) == 2
