"""Command-line interface: ``python -m chordloom JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from chordloom.plans import (
    builds,
    catalogs,
    charts,
    diagrams,
    directory,
    files,
    predictions,
    reach,
    responses,
    saves,
    stages,
    streams,
    structure,
    ties,
    upserts,
)
from chordloom.session import build_session
from chordloom.sources.output import JobOutput
from chordloom.sources.scratch import scratch_scope

_MODULES = [
    builds,
    responses,
    directory,
    catalogs,
    upserts,
    ties,
    charts,
    saves,
    diagrams,
]
_MODULES += [structure, reach, predictions, streams, stages]

Jobs = dict[str, Callable[..., DataFrame]]


def collect_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> Jobs:
    """Return the jobs that read a directory of tables."""
    return collect_jobs(*_MODULES)


def _build_parser(program: str, jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help=f"folder to write to; see results/{name} in it",
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        _session, _input_dir, *options = inspect.signature(job).parameters.values()
        for option in options:
            if option.name != "output_dir":
                flag = "--" + option.name.replace("_", "-")
                arg_type, *_ = get_args(option.annotation) or [option.annotation]
                subparser.add_argument(
                    flag,
                    type=arg_type,
                    default=option.default,
                    help="default: %(default)s",
                )
    return parser


def run_command(program: str, jobs: Jobs, argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv`` and write its result under the output directory."""
    options = vars(_build_parser(program, jobs).parse_args(argv))
    name = options.pop("job")
    input_dir = options.pop("input")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("chordloom").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    job = jobs[name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    with scratch_scope(spark):
        JobOutput(spark, output_dir).table(
            f"results/{name}", job(spark, input_dir, **options)
        )


def main(argv: Sequence[str] | None = None) -> None:
    run_command("chordloom", get_all_jobs() | collect_jobs(files), argv)
