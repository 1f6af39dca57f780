"""Skew handling: with broadcast joins off and a third of the rows on one key, results match and the key is split."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id, when

from chordloom.cli import get_all_jobs
from chordloom.graph.core import Adjacency
from chordloom.operators import credits, joins, network, ordering, ties
from tests.compare import (
    assert_matches_sql,
    get_final_plan,
    index_by_key,
    to_tuples,
    settings,
    get_reference_sql,
)

NUM_ROWS = 6000
SPLIT_JOBS = [
    "network_chords",
    "network_documents",
    "network_table",
    "publish_network_files",
    "profile_history",
]
SPLIT_JOBS += ["union_fetches", "shared_track_edges", "supplier_collaboration_edges"]


@pytest.fixture(autouse=True)
def as_on_large_data(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 3)
    monkeypatch.setattr(joins, "TILE_ROWS", 2)
    monkeypatch.setattr(credits, "SMALL_ITEM", 5)
    monkeypatch.setattr(ties, "SMALL_CAST", 2)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, conf_overrides):
        yield


def skewed_key(row_id: int) -> int:
    return row_id % 100 if row_id % 3 else -1


@pytest.fixture
def skewed(spark):
    return spark.range(0, NUM_ROWS, 1, 8).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 100).otherwise(-1)
    )


@pytest.fixture
def groups() -> dict:
    return {
        key: [row_id for row_id in range(NUM_ROWS) if skewed_key(row_id) == key]
        for key in range(-1, 100)
    }


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        partition_id for (partition_id,) in to_tuples(df.select(spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("by_ranges", [True, False])
def test_running_totals_span_block_boundaries(skewed, groups, by_ranges):
    block_id = None if by_ranges else ordering.get_block_id("id")
    totals_df = ordering.with_running_total(
        skewed, "before", col("id"), ["key"], ["id"], block_id, total="all"
    )
    expected = {
        n: (cumsum - n, sum(group))
        for group in groups.values()
        for n, cumsum in zip(group, accumulate(group))
    }
    assert index_by_key(totals_df, "id", "before", "all") == expected


def test_global_row_numbers_are_consecutive(skewed):
    numbered_df = ordering.with_row_number(skewed, "place", (), [desc("id")], start=1)
    assert index_by_key(numbered_df, "id", "place") == {
        row_id: NUM_ROWS - row_id for row_id in range(NUM_ROWS)
    }


def test_collected_lists_preserve_order_across_blocks(skewed, groups):
    assert (
        index_by_key(
            ordering.collect_ordered_lists(skewed, ["key"], "id", ids=col("id")),
            "key",
            "ids",
        )
        == groups
    )


def test_skew_join_with_own_aggregate_splits_skewed_partitions(skewed):
    joined_df = joins.skew_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key", "id").agg(F.sum("count"))
    )


def test_skew_join_rejects_mismatched_key_types(skewed):
    with pytest.raises(TypeError, match="key"):
        joins.skew_join(skewed, skewed.select(col("key").cast("int")), ["key"])


def test_tiled_join_spreads_many_to_many_key_across_partitions(skewed):
    left_df = skewed.filter("id < 300")
    joined_df = joins.tiled_join(
        left_df, left_df.withColumnRenamed("id", "other"), ["key"]
    )
    expected = [
        (a, b) for a in range(300) for b in range(300) if skewed_key(a) == skewed_key(b)
    ]
    assert sorted(to_tuples(joined_df, "id", "other")) == expected
    assert largest_partition_share(joined_df) < 0.2


def test_hub_messages_are_spread_across_partitions(skewed):
    arcs_df = skewed.select(col("key").alias("src"), col("id").alias("dst"))
    values_df = skewed.select(
        col("key").alias("node"), (col("key") * 2).alias("value")
    ).distinct()
    with Adjacency(arcs_df, NUM_ROWS, arcs_per_task=100) as adjacency:
        assert index_by_key(adjacency.send(values_df), "node", "value") == {
            n: 2 * skewed_key(n) for n in range(NUM_ROWS)
        }
        assert largest_partition_share(adjacency.send(values_df)) < 0.25


def test_dense_matrix_is_partitioned_by_output_size(spark, monkeypatch):
    monkeypatch.setattr(network, "CELLS_PER_TASK", 2000)
    sparse_df = spark.createDataFrame([(0, 199, 7)], "i bigint, j bigint, value bigint")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        dense_df = network.build_dense_cells(spark.range(200).toDF("idx"), sparse_df)
        assert tuple(dense_df.agg(count("*"), F.sum("value")).first()) == (200 * 200, 7)
        assert largest_partition_share(dense_df) < 0.12


@pytest.mark.parametrize("name", SPLIT_JOBS)
def test_jobs_match_sql_when_groups_are_split(spark, odd_dir, name):
    job = get_all_jobs()[name]
    assert_matches_sql(job(spark, odd_dir), get_reference_sql(job), odd_dir)
