"""Tests for publishing network files and building charts from them. The corrupt files are synthetic."""

import hashlib
import json

import pytest
from pyspark.sql.functions import col

from chordloom.cli import main
from chordloom.functions.json_text import to_json_text
from chordloom.plans.builds import (
    lineup_chords,
    publish_network_files,
    written_network_chords,
)
from chordloom.plans.files import chart_network_files
from chordloom.sources.documents import NODE_FIELDS
from chordloom.sources.network_reader import read_network_files
from tests.compare import assert_same_rows, index_by_key, to_tuples
from tests.tables import write_tables
from tests.test_build import NODES, PAGES, SEARCHES

DOCUMENT = {"artists": [dict(zip(NODE_FIELDS, node)) for node in NODES]}


def test_to_json_text_matches_json_dumps(spark):
    texts = [
        None,
        "",
        "[a,b:c]",
        "".join(map(chr, range(300))),
        "\\uABCD \\\\É\\",
        "\U0001f3ba\u2028AB",
        '"{"id": ',
    ]
    df = spark.createDataFrame(
        [(n, texts[:n] if n < 9 else None) for n in range(10)],
        "n int, texts array<string>",
    )
    serialized_df = df.withColumn("text", to_json_text(col("texts")))
    assert all(text == json.dumps(value) for _, value, text in to_tuples(serialized_df))


def test_publish_writes_one_file_per_lineup_and_removes_stale_files(
    spark, odd_dir, tmp_path
):
    output_dir = tmp_path / "web site"
    assert publish_network_files(spark, odd_dir, output_dir).count() > 1
    single_lineup_dir = write_tables(
        tmp_path, search_responses=SEARCHES, release_pages=PAGES
    )
    manifest_df = publish_network_files(spark, single_lineup_dir, output_dir)
    content = json.dumps(DOCUMENT).encode("ascii")
    published_dir = output_dir / "published"
    assert {path: path.read_bytes() for path in published_dir.glob("*/*")} == {
        published_dir / "7/network.json": content
    }
    assert to_tuples(manifest_df) == [
        (7, "7/network.json", 4, len(content), hashlib.sha256(content).hexdigest())
    ]

    main(
        [
            "chart_network_files",
            "--input",
            str(published_dir),
            "--output",
            str(tmp_path / "charts"),
        ]
    )
    chords_df = spark.read.parquet(str(tmp_path / "charts/written_network_chords"))
    assert index_by_key(chords_df, "chord_rank", "network", "target_id", "weight") == {
        1: ("7", "B", 3),
        2: ("7", "C", 1),
    }


def test_chords_from_written_documents_match_chords_from_responses(
    spark, odd_dir, tmp_path
):
    round_trip_df = written_network_chords(spark, odd_dir, tmp_path)
    direct_df = lineup_chords(spark, odd_dir)
    lineup_chords_df = round_trip_df.filter("network <> 'all'").withColumn(
        "lineup_id", col("network").cast("bigint")
    )
    assert_same_rows(
        to_tuples(lineup_chords_df, *direct_df.columns), to_tuples(direct_df)
    )
    rosters_df = spark.read.parquet(str(tmp_path / "rosters"))
    assert (
        read_network_files(spark, str(tmp_path / "network_documents")).count()
        == rosters_df.count()
        > 0
    )
    nodes_df = read_network_files(spark, str(tmp_path / "network_nodes"))
    assert sorted(to_tuples(nodes_df, "artist_id")) == sorted(
        set(to_tuples(rosters_df, "artist_id"))
    )


def test_reads_multiline_json_document(spark, tmp_path):
    (tmp_path / "lineup.json").write_text(
        json.dumps(DOCUMENT, indent="\t", ensure_ascii=False), encoding="utf-8"
    )
    nodes_df = read_network_files(spark, str(tmp_path)).drop(
        "network", "partner_idxs", "partner_weights"
    )
    assert sorted(to_tuples(nodes_df)) == [
        (idx, *node) for idx, node in enumerate(NODES)
    ]


def test_unreadable_files_and_invalid_networks_are_quarantined(spark, tmp_path):
    def make_document(lineup_id: int, matrix: list) -> str:
        return json.dumps(
            {
                "lineup_id": lineup_id,
                "artists": [{"colaborations": row} for row in matrix],
            }
        )

    matrices = [[[0, 2], [2, 0]], [[0, 1], [1]], [[0, -1], [-1, 0]], [[1] * 42] * 42]
    files = {
        "documents": "\n".join(
            [make_document(n, matrix) for n, matrix in enumerate(matrices)] * 2
            + ['{"artists": [']
        ),
        "nodes": json.dumps({"idx": 1, "partner_idxs": [0], "partner_weights": [1]}),
        "cut": json.dumps(DOCUMENT, indent=1)[:-9],
        "error": '{"error": "busy"}',
    }
    (input_dir := tmp_path / "in").mkdir()
    for name, text in files.items():
        (input_dir / name).write_text(text)
    assert index_by_key(
        chart_network_files(spark, str(input_dir), tmp_path), "network", "weight"
    ) == {"0": 2}
    unreadable = index_by_key(
        spark.read.parquet(str(tmp_path / "set_aside/unreadable_network_files")),
        "file",
        "reason",
    )
    reasons = {file.rsplit("/")[-1]: reason for file, reason in unreadable.items()}
    assert reasons == {"documents": "not_json", "cut": "not_json", "error": "no_array"}
    skipped = index_by_key(
        spark.read.parquet(str(tmp_path / "set_aside/skipped_networks")),
        "network",
        "reason",
    )
    assert skipped == {
        "1": "not_square",
        "2": "bad_weight",
        "3": "bad_padding",
        "all": "misnumbered_nodes",
    }
    with pytest.raises(ValueError, match="3 files"):
        read_network_files(spark, str(input_dir))
