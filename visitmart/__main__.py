"""Run one of the library's jobs: ``python -m visitmart <job> --help``."""

from collections.abc import Sequence

from visitmart.jobs import batch, reports, streams
from visitmart.jobs.command_line import run_command

JOBS = (*batch.JOBS, *streams.JOBS, *reports.JOBS)


def main(argv: Sequence[str] | None = None) -> None:
    run_command("visitmart", "Visit and purchase analytics on Spark.", JOBS, argv)


if __name__ == "__main__":
    main()
