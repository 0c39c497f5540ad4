"""Command-line interface for running jobs. A job's keyword-only parameters become its options."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date

from marquee.jobs import Job, discover_jobs
from marquee.session import start_session
from marquee.sources.database import Database

# Read credentials from the environment to keep them out of process listings and shell history.
CREDENTIAL_VARIABLES = {"user": "MARQUEE_DB_USER", "password": "MARQUEE_DB_PASSWORD"}


def jdbc_url(url: str) -> Database:
    credentials = {
        key: os.environ.get(env_var) for key, env_var in CREDENTIAL_VARIABLES.items()
    }
    return Database(
        url, {key: value for key, value in credentials.items() if value is not None}
    )


_LOCATION_HELP = {
    "warehouse": "folder for tables and reports (default: a fresh scratch folder)",
    "landing_dir": "folder with the CSV exports (default: the table landing_files)",
    "workbook_dir": "folder with the .xlsx files (default: the table competitor_workbooks)",
    "database": "the database to use (for the history, by default one inside this process)",
}
_OPTION_KWARGS_BY_TYPE = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[date]: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "nargs": "+"},
    int: {"type": int},
    float: {"type": float},
    Database | None: {"type": jdbc_url, "metavar": "JDBC_URL"},
}


def build_parser(jobs: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marquee", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, data_dir, output = (
        options.pop(name) for name in ("job", "data_dir", "output")
    )
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("marquee").setLevel(logging.INFO)
    result = job(start_session(), data_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument(
        "--output", help="new folder for the result, instead of a preview"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help=_format_option_help(name, parameter.default),
                **_OPTION_KWARGS_BY_TYPE.get(parameter.annotation, {}),
            )


def _format_option_help(name: str, default: object) -> str:
    display_value = (
        " ".join(map(str, default)) if isinstance(default, tuple) else default
    )
    return _LOCATION_HELP.get(name, f"default: {display_value}")
