import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from chordloom.session import build_session
from chordloom.sources.scratch import scratch_scope
from tests.odd_tables import make_edge_case_graph_tables, generate_edge_case_tables
from tests.tables import write_tables

DEFAULT_SAMPLE = "sf0.01"

# Test tables are tiny, so code generation for each stage would take longer than running it.
SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}

# The whole test session shares one JVM, which sometimes runs several jobs concurrently.
JVM_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
}


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default=DEFAULT_SAMPLE,
        help="the folder of TEST_DATA_DIR to use as sample tables",
    )


@pytest.fixture(scope="session")
def session():
    spark_session = build_session("local[*]", SMALL_DATA_SETTINGS | JVM_SETTINGS)
    spark_session.sparkContext.setLogLevel("ERROR")
    return spark_session


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture
def exchanges(monkeypatch) -> dict[str, list[str]]:
    """Record the schema of each ``Shuffle`` and ``Broadcast`` exchange planned for the test's Parquet writes."""
    schemas = {"Shuffle": [], "Broadcast": []}
    original_write = DataFrameWriter.parquet

    def visit(node) -> None:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            visit(node.executedPlan())
        if node_type in ("ShuffleExchangeExec", "BroadcastExchangeExec"):
            schemas[node_type.removesuffix("ExchangeExec")].append(
                node.schema().catalogString()
            )
        for i in range(children.size()):
            visit(children.apply(i))

    def record_and_write(writer, *args, **kwargs) -> None:
        visit(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return schemas


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir, pytestconfig) -> str:
    return str(data_dir / pytestconfig.getoption("--sample", DEFAULT_SAMPLE))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def shapes_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("shapes"), **make_edge_case_graph_tables()
    )
