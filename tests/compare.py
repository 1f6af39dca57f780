"""Helpers for running SQL on a directory of tables and comparing results regardless of row order."""

import math
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chordloom.cli import get_all_jobs
from chordloom.sources.scratch import scratch_scope
from tests.tables import TABLE_COLUMNS


def get_reference_sql(job) -> str | None:
    """Return the job's reference query from its sibling ``_sql`` module. Only jobs with exact results have one."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(sql: str, input_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            path = Path(input_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def index_by_key(table: DataFrame | pa.Table, key: str, *columns: str) -> dict:
    """Index rows by ``key``, asserting that it is unique. Values are scalars for one column, otherwise tuples."""
    rows = to_tuples(table, key, *columns)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def _sort_rows(rows) -> list[tuple]:
    def floats_last_key(row):
        return [repr(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    return sorted(rows, key=floats_last_key)


def _alike(got, expected) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected


def assert_same_rows(got, expected) -> None:
    got = _sort_rows(got)
    expected = _sort_rows(expected)
    for got_row, expected_row in zip(got, expected):
        assert len(got_row) == len(expected_row)
        assert all(map(_alike, got_row, expected_row)), f"{got_row} != {expected_row}"
    assert len(got) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, input_dir) -> int:
    """Assert that ``result`` has the same columns and rows as the query output, and return the row count."""
    expected = run_sql(sql, input_dir)
    assert result.schema.names == expected.column_names
    assert_same_rows(to_tuples(result), to_tuples(expected))
    return expected.num_rows


def get_selected_tests(request) -> list:
    """Return the tests selected for this session that use the requesting fixture."""
    return [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


def run_jobs_concurrently(
    spark: SparkSession, calls: Iterable[tuple[str, str]]
) -> dict[tuple[str, str], Future]:
    """Run (job name, input directory) pairs in a thread pool, since one job on tiny tables leaves most cores idle."""

    def run_job(name: str, input_dir: str) -> pa.Table:
        with scratch_scope(spark):
            return get_all_jobs()[name](spark, input_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {call: pool.submit(run_job, *call) for call in calls}


@contextmanager
def settings(spark: SparkSession, changes: dict):
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the total number of rows output by the file scans of an already collected DataFrame."""

    def count_in_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        return sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())
