import pytest

from chordloom.cli import get_all_jobs, main
from chordloom.plans.ties_sql import COLLABORATION_EDGES
from tests.compare import assert_matches_sql, to_tuples


def test_job_reads_input_dir_and_writes_output_dir(spark, odd_dir, tmp_path):
    main(["collaboration_edges", "--input", odd_dir, "--output", str(tmp_path)])
    for table in ("edges", "results/collaboration_edges"):
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / table)), COLLABORATION_EDGES, odd_dir
        )


def test_job_parameters_are_exposed_as_cli_options(spark, odd_dir, tmp_path):
    main(["cap_catalog", "--input", odd_dir, "--output", str(tmp_path), "--limit", "2"])
    assert max(
        to_tuples(spark.read.parquet(str(tmp_path / "results/cap_catalog")), "page_pos")
    ) == (1,)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())
