"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
from collections.abc import Collection, Sequence
from datetime import date
from typing import get_args, get_origin

from wardlake.jobs import JOBS
from wardlake.session import build_session

_OUTPUT_HELP = "folder for the tables that the job publishes; without it they last only as long as the run"


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=date.fromisoformat if arg_type is date else arg_type,
        nargs="+" if get_origin(parameter.annotation) is Collection else None,
        default=parameter.default,
        help=_OUTPUT_HELP if parameter.name == "output" else "default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardlake", description="Load, audit, maintain and analyse clinic records."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "source", help="folder of raw tables, or the output folder of another job"
        )
        subparser.add_argument(
            "--result",
            help="new folder for the returned rows as Parquet; otherwise some are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    result_path = options.pop("result")
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=False)
