"""Command-line interface: ``python -m monthwise JOB DATA_DIR [options]``.

Each job's options are derived from the optional parameters of its function.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args

from monthwise.jobs import JOBS
from monthwise.session import get_session

# Lists and mappings are passed as JSON.
OPTION_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the market series jobs."""
    run_job(JOBS, "Monthly market series and forecasts on Spark.", "monthwise", argv)


def run_job(
    jobs: Mapping[str, Callable],
    description: str,
    program: str,
    argv: Sequence[str] | None = None,
) -> None:
    """Run the job selected on the command line, then save its result or show the first rows."""
    options = vars(build_parser(jobs, description, program).parse_args(argv))
    job = jobs[options.pop("job")]
    local_cores = options.pop("local")
    result_path = options.pop("save_result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("monthwise").setLevel(logging.INFO)
    result = job(get_session(local_cores), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=False)


def build_parser(
    jobs: Mapping[str, Callable] = JOBS,
    description: str | None = None,
    program: str | None = None,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        subparser.add_argument(
            "--save-result", metavar="PATH", help="a new folder for the returned rows"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        is_optional = isinstance(parameter.annotation, UnionType)
        type_ = (
            get_args(parameter.annotation)[0] if is_optional else parameter.annotation
        )
        if type_ is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=OPTION_PARSERS.get(type_, json.loads),
                default=parameter.default,
                help="default: %(default)s",
            )
