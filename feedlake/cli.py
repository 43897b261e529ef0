"""Command-line interface: one subcommand per job, with an option for each keyword-only job parameter."""

from __future__ import annotations

import argparse
import functools
import inspect
import logging
import typing
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedlake.jobs import JOBS
from feedlake.session import build_session
from feedlake.sinks.bucketed import open_table
from feedlake.sinks.lake import Lake
from feedlake.sinks.table import Table

PREVIEW_ROWS = 20
SHARED_OPTIONS = {
    "output": "folder for the tables that the job maintains; default: a new scratch folder",
    "run_at": "the run's start in UTC; give the same time again to resume a run; default: now",
    "replies": "'live' to call the providers, or a folder with an archive; default: the reply tables",
    "allow_empty": "let a run without rows replace a filled table",
    "rollback": "let this run replace the tables of a later run",
    "leagues": "leagues to fetch, each as ID or ID:NAME:COUNTRY; default: the table league_requests",
}
VALUE_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def build_parser(jobs: Iterable[Callable] = JOBS.values()) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedlake", description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(function: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(function)
        return subparsers.add_parser(
            function.__name__, help=description.splitlines()[0], description=description
        )

    for job in jobs:
        command = add_command(job)
        command.set_defaults(action=functools.partial(run_job, job))
        command.add_argument(
            "data_dir", help="folder with the tables that the job reads"
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="publish the result as a table there, instead of a preview",
        )
        _add_job_options(command, job)
    for maintenance_task in (compact_table, list_superseded):
        command = add_command(maintenance_task)
        command.set_defaults(action=maintenance_task)
        command.add_argument("path", help="folder of a published Parquet table")
    command = add_command(query)
    command.set_defaults(action=query)
    command.add_argument("output", help="output folder of earlier jobs")
    command.add_argument(
        "sql", help="a statement that names its tables, such as silver_teams"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Iterable[Callable] = JOBS.values()
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    name = options.pop("command")
    action = options.pop("action")
    action(build_session(f"feedlake {name}"), **options)


def run_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    save: str | None,
    **options,
) -> None:
    result = job(spark, data_dir, **options)
    if save:
        Table(spark, save).replace(result)
    else:
        result.show(PREVIEW_ROWS)


def query(spark: SparkSession, output: str, sql: str) -> None:
    """Run a SQL statement against the tables published in an output directory and preview the result."""
    Lake(spark, output).attach()
    spark.sql(sql).show(PREVIEW_ROWS)


def compact_table(spark: SparkSession, path: str) -> None:
    """Compact a table's small files into a few large ones. Stop the table's writer first."""
    open_table(spark, path).compact()


def list_superseded(spark: SparkSession, path: str) -> None:
    """Print the directories a table no longer references, so a retention policy can remove them."""
    for folder in Table.open(spark, path).superseded():
        print(folder)


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{name.replace('_', '-')}"
        annotation = parameter.annotation
        help_text = SHARED_OPTIONS.get(name, "default: %(default)s")
        if annotation is bool:
            command.add_argument(
                flag,
                action=argparse.BooleanOptionalAction,
                default=parameter.default,
                help=help_text,
            )
            continue
        value_type = next(iter(typing.get_args(annotation)), annotation)
        command.add_argument(
            flag,
            type=VALUE_PARSERS.get(value_type, value_type),
            nargs="*" if typing.get_origin(annotation) is Sequence else None,
            default=parameter.default,
            help=help_text,
        )
