"""Command-line entry point for the corpus jobs: ``python -m chordloom.llm JOB --input FOLDER --output FOLDER``."""

from collections.abc import Sequence

from chordloom.cli import collect_jobs, run_command
from chordloom.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_command("chordloom.llm", collect_jobs(jobs), argv)


if __name__ == "__main__":
    main()
