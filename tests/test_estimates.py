"""Check that sketch-based jobs stay within their error bounds of the exact SQL results."""

import pytest

from chordloom.plans.catalogs import approx_guest_reach
from chordloom.plans.catalogs_sql import EXACT_GUEST_REACH
from chordloom.plans.ties import PERCENTILES, approx_weight_quantiles
from chordloom.plans.ties_sql import SORTED_MEASURES
from tests.compare import index_by_key, to_tuples, run_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_guest_reach_is_within_relative_error_bound(spark, folder):
    estimates = sorted(to_tuples(approx_guest_reach(spark, folder)))
    expected = sorted(to_tuples(run_sql(EXACT_GUEST_REACH, folder)))
    assert [row[:3] for row in estimates] == [row[:3] for row in expected]
    for estimate, exact in zip(estimates, expected):
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)


def test_weight_quantiles_are_within_rank_error_bound(spark, folder):
    measures = index_by_key(run_sql(SORTED_MEASURES, folder), "measure", "ascending")
    rows = to_tuples(approx_weight_quantiles(spark, folder))
    assert sorted(row[:2] for row in rows) == [
        (measure, p) for measure in sorted(measures) for p in PERCENTILES
    ]
    for measure, percentile, estimate, n in rows:
        values = measures[measure]
        ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
        assert n == len(values) and any(
            abs(rank - n * percentile / 100) <= 0.001 * n + 1 for rank in ranks
        )
        assert percentile < 100 or estimate == values[-1]
