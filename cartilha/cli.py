"""Command-line interface to list jobs, run a job or preview a stored table."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from cartilha import models, plans, reports, schedule, streaming
from cartilha.errors import CartilhaError, MissingDataError
from cartilha.session import build_session
from cartilha.sources.stores import open_store

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, reports, models, streaming, schedule)
    for name in package.__all__
}

MAX_COLUMN_WIDTH = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected subcommand."""
    parser = _build_parser()
    command = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartilha").setLevel(logging.INFO)
    try:
        command.action(command)
    except CartilhaError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(command: argparse.Namespace) -> None:
    if command.job not in JOBS:
        raise CartilhaError(
            f"there is no job named {command.job}; 'list' shows them all"
        )
    job, params = JOBS[command.job], dict(command.set)
    if command.target:
        params["target"] = command.target
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(set(params) - set(accepted_params)):
        raise CartilhaError(
            f"{command.job} has no {', '.join(unknown)}; it takes {accepted_params}"
        )
    if "target" in accepted_params and not params.get("target"):
        raise CartilhaError(f"{command.job} stores tables; say where with --target")

    result_df = job(build_session(command.master), command.source, **params)
    if command.output:
        result_df.write.parquet(command.output)
    else:
        result_df.show(command.rows, truncate=MAX_COLUMN_WIDTH)


def _show_table(command: argparse.Namespace) -> None:
    store = open_store(build_session(command.master), command.source)
    if not store.names(command.table):
        raise MissingDataError(
            f"{store} has no table {command.table}; it has {store.names()}"
        )
    store.read(command.table).show(command.rows, truncate=MAX_COLUMN_WIDTH)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source", required=True, help="input folder, or catalog:<namespace>"
    )
    common_parser.add_argument(
        "--rows", type=int, default=30, help="how many rows to print"
    )
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        prog="cartilha", description="Literacy assessment jobs."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name all jobs").set_defaults(action=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.set_defaults(action=_run_job)
    run_parser.add_argument("job", help="the job's name")
    run_parser.add_argument(
        "--target", help="where a job that stores tables keeps them"
    )
    run_parser.add_argument(
        "--output", help="write the result to this new Parquet folder, unprinted"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job; the value is JSON or plain text",
    )

    show_parser = subparsers.add_parser(
        "show", parents=[common_parser], help="print the first rows of a table"
    )
    show_parser.set_defaults(action=_show_table)
    show_parser.add_argument("table", help="the table's name")
    return parser


def _parse_parameter(assignment: str) -> tuple[str, Any]:
    name, separator, raw_value = assignment.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {assignment}")
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value
