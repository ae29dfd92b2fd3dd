"""Command-line argument parsing and job dispatch."""

import argparse
from collections.abc import Sequence

from visitmart.jobs.parameters import Job, job_session
from visitmart.workspace import cleaned_up


def run_command(
    program: str,
    description: str,
    jobs: Sequence[Job],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the job selected on the command line and remove its temporary files when it ends."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        epilog = f"A parameter can also be given as the Spark setting {job.settings}.<parameter_name>."
        subparser = subparsers.add_parser(
            job.name, help=job.run.__doc__, description=job.run.__doc__, epilog=epilog
        )
        job.add_flags(subparser)
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = job_session(f"{program} {args.job.name}")
    try:
        job_kwargs = args.job.arguments(spark, args)
    except ValueError as error:
        parser.error(str(error))
    with cleaned_up(spark):
        args.job.run(spark, **job_kwargs)
