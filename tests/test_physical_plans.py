"""Check the main jobs' physical plans: few shuffles, pruned scans, a single JSON parse and no Cartesian products."""

import re

import pytest

from chordloom.operators.credits import distinct_credits
from chordloom.operators.ties import label_edges
from chordloom.plans import catalogs, stages, ties
from chordloom.plans.inputs import load_catalog_edges, load_valid_charts
from chordloom.sources.tables import read_artist_directory, read_releases
from tests.compare import get_final_plan


def test_edges_use_two_shuffles_with_column_pruning_and_filter_pushdown(spark, odd_dir):
    edges_df = label_edges(
        load_catalog_edges(spark, odd_dir), read_artist_directory(spark, odd_dir)
    )
    plan = get_final_plan(edges_df)
    assert plan.count("Exchange hashpartitioning") == 2
    assert re.search(r"FileScan parquet \[owner_id#\d+,title#\d+,media#\d+\]", plan)
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(title\)", plan)


def test_small_chart_layout_uses_one_shuffle(spark, odd_dir):
    assert (
        get_final_plan(load_valid_charts(spark, odd_dir).chords()).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_catalog_limit_is_applied_before_shuffle_by_owner(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .*100, Partial",
        get_final_plan(catalogs.cap_catalog(spark, odd_dir)),
    )


def test_json_body_is_parsed_once(spark, odd_dir):
    assert get_final_plan(stages.record_list(spark, odd_dir)).count("from_json") == 1


@pytest.mark.parametrize("job", [stages.complete_pairs, catalogs.title_variants])
def test_dense_matrices_and_text_folding_avoid_cross_joins_and_python_udfs(
    spark, odd_dir, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_final_plan(job(spark, odd_dir))
    )


def test_flat_credits_are_shuffled_by_item_and_by_pair_only(spark, odd_dir):
    plan = get_final_plan(ties.supplier_collaboration_edges(spark, odd_dir))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert sorted(key.count("#") for key in shuffle_keys) == [1, 2]


def test_releases_are_deduplicated_without_sorting_or_shuffling_recordings(
    spark, odd_dir
):
    plan = get_final_plan(distinct_credits(read_releases(spark, odd_dir), "title"))
    post_shuffle_plan, _ = plan.split("Exchange hashpartitioning")
    assert "SortAggregate" not in plan and not re.search(
        r"\brecording\b", post_shuffle_plan
    )
