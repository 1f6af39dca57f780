"""Check the chord layout against hand-computed values and a sequential reference implementation."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from chordloom.operators.layout import Diagrams
from chordloom.plans.charts import (
    chart_node_cards,
    chart_validation,
    chord_table,
    scan_matrix,
)
from chordloom.plans.saves import saved_network_chords
from chordloom.plans.stages import node_cards
from chordloom.plans.streams import stream_chart_refresh
from tests.compare import assert_same_rows, index_by_key, to_tuples
from tests.tables import at, matrix, write_tables

ASYMMETRIC_MATRIX = [[2, 1, 0, 0], [3, 0, 0, 0], [4, 0, 0, 0], [0, 0, 0, 0]]
SOURCE_COLUMNS = ["source_idx", "source_value", "source_start", "source_end"]
SOURCE_COLUMNS += ["target_idx", "target_value", "target_start", "target_end"]


def create_diagrams(spark, matrices, padding, **kwargs) -> Diagrams:
    charts = [(chart_id, len(rows), padding) for chart_id, rows in enumerate(matrices)]
    cells = [
        (chart_id, i, j, value)
        for chart_id, rows in enumerate(matrices)
        for i, row in enumerate(rows)
        for j, value in enumerate(row)
        if value
    ]
    return Diagrams.of(
        spark.createDataFrame(charts, "chart bigint, n bigint, padding double"),
        spark.createDataFrame(cells, "chart bigint, i bigint, j bigint, value bigint"),
        ["chart"],
        **kwargs,
    )


def compute_reference_layout(rows, padding) -> tuple[list, list]:
    """Compute node arcs and ranked chords with a running angle. The matrix must have a nonzero total weight."""
    n, angle, arcs, endpoints = len(rows), 0.0, [], {}
    unit_angle = (math.tau - n * padding) / sum(map(sum, rows))
    for i in range(n):
        arcs.append((i, angle, angle + sum(rows[i]) * unit_angle))
        for j in [*reversed(range(i)), *reversed(range(i, n))]:
            endpoints[i, j] = (
                i,
                rows[i][j],
                angle,
                angle := angle + rows[i][j] * unit_angle,
            )
        angle += padding
    pairs = sorted(
        (-rows[i][j] - rows[j][i], i, j)
        for i, j in endpoints
        if i <= j and rows[i][j] + rows[j][i]
    )
    chords = [
        sorted([endpoints[i, j], endpoints[j, i]], key=lambda endpoint: -endpoint[1])
        for _, i, j in pairs
    ]
    return arcs, [
        (rank, *source, *target) for rank, (source, target) in enumerate(chords, 1)
    ]


def test_layout_handles_self_loops_swapped_endpoints_and_one_way_edges(spark):
    diagram = create_diagrams(spark, [ASYMMETRIC_MATRIX], 0.1)
    unit_angle = (math.tau - 0.4) / 10
    assert_same_rows(
        to_tuples(diagram.chords(), "chord_rank", *SOURCE_COLUMNS),
        [
            (1, 0, 2, unit_angle, 3 * unit_angle, 0, 2, unit_angle, 3 * unit_angle),
            (
                2,
                1,
                3,
                3 * unit_angle + 0.1,
                6 * unit_angle + 0.1,
                0,
                1,
                0.0,
                unit_angle,
            ),
            (3, 2, 4, 6 * unit_angle + 0.2, 10 * unit_angle + 0.2, 0, 0, 0.0, 0.0),
        ],
    )
    isolated_arc = index_by_key(diagram.node_arcs(), "idx", "start_angle", "end_angle")[
        3
    ]
    assert isolated_arc == pytest.approx((math.tau - 0.1, math.tau - 0.1))


def test_symmetric_six_node_chart_matches_expected_angles(spark):
    # (source, target, weight, source offset, target offset) in drawing order. Offsets are in units of weight.
    chords = [
        (3, 4, 15, 27, 42),
        (0, 3, 4, 3, 22),
        (0, 4, 3, 0, 59),
        (1, 5, 2, 10, 64),
        (2, 3, 2, 17, 19),
    ]
    chords += [
        (0, 1, 1, 8, 9),
        (0, 2, 1, 7, 14),
        (1, 3, 1, 13, 21),
        (1, 4, 1, 12, 58),
        (2, 4, 1, 16, 57),
    ]
    chords += [(2, 5, 1, 15, 63), (3, 5, 1, 26, 62)]
    rows = [[0] * 6 for _ in range(6)]
    unit_angle = (math.tau - 0.9) / 66
    for i, j, weight, *_ in chords:
        rows[i][j] = rows[j][i] = weight
    diagram = create_diagrams(spark, [rows], 0.15)
    assert_same_rows(
        to_tuples(
            diagram.chords(),
            "chord_rank",
            "source_idx",
            "target_idx",
            "source_start",
            "target_start",
        ),
        [
            (rank, i, j, a * unit_angle + 0.15 * i, b * unit_angle + 0.15 * j)
            for rank, (i, j, _, a, b) in enumerate(chords, 1)
        ],
    )
    end_angles = dict(
        enumerate([0.734071, 1.291888, 1.849705, 3.875663, 5.656932, 6.133185])
    )
    assert index_by_key(diagram.node_arcs(), "idx", "end_angle") == pytest.approx(
        end_angles, abs=1e-6
    )


@st.composite
def weighted_matrices(draw):
    n = draw(st.integers(1, 7))
    row_strategy = st.lists(
        st.sampled_from([0, 0, 1, 2, 9, 2**35]), min_size=n, max_size=n
    )
    return draw(
        st.lists(row_strategy, min_size=n, max_size=n).filter(
            lambda rows: any(map(any, rows))
        )
    )


@settings(max_examples=3, deadline=None, derandomize=True)
@given(matrices=st.lists(weighted_matrices(), min_size=8, max_size=12))
def test_small_and_large_diagrams_match_reference_layout(session, matrices):
    diagrams = create_diagrams(session, matrices, 0.15, small_nodes=3)
    layouts = [compute_reference_layout(rows, 0.15) for rows in matrices]
    arcs, chords = (
        [
            (chart_id, *row)
            for chart_id, layout in enumerate(layouts)
            for row in layout[part]
        ]
        for part in (0, 1)
    )
    assert_same_rows(
        to_tuples(diagrams.node_arcs(), "chart", "idx", "start_angle", "end_angle"),
        arcs,
    )
    assert_same_rows(
        to_tuples(diagrams.chords(), "chart", "chord_rank", *SOURCE_COLUMNS), chords
    )


def test_zero_weight_diagram_has_nodes_but_no_angles_or_chords(spark):
    diagram = create_diagrams(spark, [[[0, 0], [0, 0]]], 0.15)
    assert index_by_key(diagram.node_arcs(), "idx", "strength", "start_angle") == {
        0: (0, None),
        1: (0, None),
    }
    assert diagram.chords().isEmpty()


def test_rejects_total_padding_exceeding_full_circle(spark):
    with pytest.raises(SparkRuntimeException, match="do not fit"):
        create_diagrams(spark, [[[1] * 42] * 42], 0.15).node_arcs().collect()


def test_chord_order_is_configurable_and_invalid_charts_are_quarantined(
    spark, tmp_path
):
    rows = (
        matrix(1, [[0, 5, 1], [5, 0, 3], [1, 3, 0]])
        + matrix(2, [[0, 1], [1]])
        + matrix(3, [[0, -1], [1, 0]])
    )
    input_dir = write_tables(
        tmp_path / "in",
        charts=[{"chart_id": n} for n in (1, 2, 3, 4)],
        matrix_rows=rows,
    )
    chords_df = chord_table(spark, input_dir, tmp_path / "out", order="ascending")
    assert index_by_key(chords_df, "chord_rank", "source_value") == {1: 1, 2: 3, 3: 5}
    reasons = {2: "not_square", 3: "bad_weight", 4: "no_rows"}
    assert (
        index_by_key(
            spark.read.parquet(str(tmp_path / "out/set_aside/charts")),
            "chart_id",
            "reason",
        )
        == reasons
    )
    assert index_by_key(
        chart_validation(spark, input_dir), "chart_id", "status"
    ) == reasons | {1: "ok"}
    with pytest.raises(ValueError, match="order"):
        chord_table(spark, input_dir, order="sideways")


def test_layout_handles_totals_that_overflow_bigint(spark, tmp_path):
    matrices = {1: [[0, 2**62], [2**62, 0]], 2: [[2**62, 2**63 - 1], [2**63 - 1, 1]]}
    bodies = {
        n: json.dumps({"artists": [{"colaborations": row} for row in rows]})
        for n, rows in matrices.items()
    }
    input_dir = write_tables(
        tmp_path,
        charts=[{"chart_id": n, "padding": 0.15} for n in matrices],
        matrix_rows=[row for n, rows in matrices.items() for row in matrix(n, rows)],
        saved_networks=[
            dict(save_id=n, chart_id=n, saved_at=at(0), body=body)
            for n, body in bodies.items()
        ],
    )
    layouts = {n: compute_reference_layout(rows, 0.15) for n, rows in matrices.items()}
    arcs, chords = (
        [(n, *row) for n, layout in layouts.items() for row in layout[part]]
        for part in (0, 1)
    )
    validation = index_by_key(
        chart_validation(spark, input_dir),
        "chart_id",
        "status",
        "total",
        "is_symmetric",
    )
    assert (
        validation == dict.fromkeys(matrices, ("ok", None, True))
        and scan_matrix(spark, input_dir).count() == 6
    )
    assert_same_rows(
        to_tuples(
            chord_table(spark, input_dir), "chart_id", "chord_rank", *SOURCE_COLUMNS
        ),
        chords,
    )
    assert saved_network_chords(spark, input_dir).count() == len(chords) == 4
    for job in (chart_node_cards, node_cards, stream_chart_refresh):
        nodes = job(spark, input_dir).toArrow()
        assert_same_rows(
            to_tuples(nodes, "chart_id", "idx", "start_angle", "end_angle"), arcs
        )
        assert set(to_tuples(nodes, "chart_id", "strength")) == {(1, 2**62), (2, None)}
