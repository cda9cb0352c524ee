"""Run a job from the command line: ``python -m jobloom <job> <data folder> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from jobloom import folder_jobs
from jobloom.job_list import all_jobs, discover_jobs
from jobloom.session import build_session


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        if default is not parameter.empty:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type={int: int, float: float, date: date.fromisoformat}.get(
                    type(default), str
                ),
                nargs="+" if isinstance(default, tuple) else None,
                default=default,
                help="default: %(default)s",
            )


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword arguments as options."""
    parser = argparse.ArgumentParser(
        prog="jobloom", description="Job-posting analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or all_jobs() | discover_jobs(folder_jobs)).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        input_param = list(inspect.signature(job).parameters)[1]
        subparser.add_argument(
            input_param, nargs="?", default=".", help="the folder or table to work on"
        )
        subparser.add_argument(
            "--save", help="a new folder for the result, instead of showing it"
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig()
    logging.getLogger("jobloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"jobloom {job.__name__}")
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(50, truncate=60)


if __name__ == "__main__":
    main()
