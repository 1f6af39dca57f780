"""Tests that each pipeline stage is applied and that clean documents are retained."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

import corpus_pipeline
from chordloom.llm.__main__ import main
from tests.compare import index_by_key
from tests.llm.brute_force import deduplicate_lines, near_duplicate_components, words
from tests.llm.corpora import create_corpus_df, read_sample_column
from tests.llm.test_odd_rows import (
    CONFLICTING_COLUMNS,
    IDS,
    create_edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_packed

EXPECTED_IDS_BY_STAGE = {
    "quality_rules": {None, 2, 3, 2**63 - 1},
    "toxicity": set(IDS),
    "line_dedup": set(IDS),
    "near_dedup": set(IDS) - {2**63 - 1},
    "packing": set(IDS),
}


def test_each_stage_consumes_previous_stage_output(spark, data_dir, monkeypatch):
    input_dir = str(data_dir / "sf0.01")
    stage_inputs = []

    def spy_on(stage):
        def wrapper(session, docs, sf_dir):
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            stage_inputs.append(index_by_key(docs, "doc_id", "text"))
            return stage(session, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, input_dir)
    raw, high_quality, non_toxic, line_deduped, near_deduped = stage_inputs
    quality_labels, toxic_labels = (
        read_sample_column(input_dir, column, "labels")
        for column in ("quality", "toxic")
    )
    assert (
        raw == read_sample_column(input_dir, "text")
        and non_toxic.items() < high_quality.items() < raw.items()
    )
    assert (
        np.mean(
            [
                (doc_id in high_quality) == label
                for doc_id, label in quality_labels.items()
                if len(words(raw[doc_id])) >= 20
            ]
        )
        >= 0.95
    )
    assert (
        np.mean(
            [
                (doc_id in non_toxic) != label
                for doc_id, label in toxic_labels.items()
                if doc_id in high_quality
            ]
        )
        >= 0.97
    )
    assert line_deduped == {
        doc_id: "\n".join(lines)
        for doc_id, lines in deduplicate_lines(non_toxic).items()
    }
    assert near_deduped == {
        doc_id: line_deduped[doc_id]
        for doc_id in near_duplicate_components(line_deduped, 5).values()
    }
    assert_packed(packed_df, near_deduped, 2048)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_extra_columns_and_empty_input(
    spark, sample_dir, name, stage
):
    docs = with_conflicting_columns(create_edge_case_documents(spark))
    with ThreadPoolExecutor() as pool:
        result, empty = pool.map(
            lambda df: stage(spark, df, sample_dir).toArrow(),
            [docs, create_corpus_df(spark, [])],
        )
    assert (
        set(result["doc_id"].to_pylist()) == EXPECTED_IDS_BY_STAGE[name]
        and empty.num_rows == 0
    )
    if name != "packing":
        assert result.column_names == docs.columns
        assert all(
            result[column][0].as_py() == [(column, 1)] for column in CONFLICTING_COLUMNS
        )


def test_cli_runs_job(spark, data_dir, tmp_path):
    main(
        [
            "token_counts",
            "--input",
            str(data_dir / "sf0.001"),
            "--output",
            str(tmp_path),
            "--limit",
            "0",
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "results/token_counts"))
        .filter("over_limit")
        .count()
        == 200
    )
