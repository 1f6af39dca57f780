"""Check that node orders are permutations with correct crossing counts that no adjacent swap can reduce."""

from collections import defaultdict

from chordloom.plans.charts import chart_node_order
from chordloom.plans.stages_sql import NODE_STRENGTH, NONZERO_PAIRS
from tests.brute_force import count_crossings
from tests.compare import to_tuples, run_sql
from tests.tables import matrix, write_tables


def assert_locally_optimal(result_df, input_dir) -> int:
    """Assert that each chart's node order is locally optimal and return the total number of crossings removed."""
    rows = sorted(to_tuples(result_df))
    chords = defaultdict(list)
    chart_positions = defaultdict(list)
    num_removed = 0
    assert [row[:2] for row in rows] == sorted(
        to_tuples(run_sql(NODE_STRENGTH, input_dir), "chart_id", "idx")
    )
    for chart_id, i, j in to_tuples(
        run_sql(NONZERO_PAIRS, input_dir), "chart_id", "i", "j"
    ):
        chords[chart_id].append((i, j))
    for chart_id, _, pos, before, after in rows:
        chart_positions[chart_id, before, after].append(pos)
    for (chart_id, before, after), positions in chart_positions.items():
        n = len(positions)
        assert sorted(positions) == list(range(n))
        assert (
            count_crossings(chords[chart_id], range(n))
            == before
            >= after
            == count_crossings(chords[chart_id], positions)
        )
        for swap_pos in range(n):
            swap = {swap_pos: (swap_pos + 1) % n, (swap_pos + 1) % n: swap_pos}
            assert (
                count_crossings(
                    chords[chart_id], [swap.get(pos, pos) for pos in positions]
                )
                >= after
            )
        num_removed += before - after
    return num_removed


def test_edge_case_charts_are_locally_optimal(spark, odd_dir):
    assert assert_locally_optimal(chart_node_order(spark, odd_dir), odd_dir) > 0


def test_chart_too_large_for_one_task_is_optimized_in_segments(spark, tmp_path):
    # Each chord crosses its neighbor, and simultaneous swaps in two segments would cancel out.
    crossing_weights = [[int(abs(i - j) == 4) for j in range(8)] for i in range(8)]
    rows = matrix(1, crossing_weights) + matrix(
        2, [[0, 0, 1, 0], [0, 0, 0, 1], [0] * 4, [0] * 4]
    )
    input_dir = write_tables(
        tmp_path, charts=[{"chart_id": 1}, {"chart_id": 2}], matrix_rows=rows
    )
    assert (
        assert_locally_optimal(
            chart_node_order(spark, input_dir, nodes_per_task=4), input_dir
        )
        > 1
    )
