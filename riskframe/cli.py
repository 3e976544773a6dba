"""The command line: list the ready-made queries, run one, or run a job on files or URLs."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import fields
from datetime import date, datetime, time
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.screening import ScreeningPolicy
from riskframe.operators.users import UserRiskPolicy
from riskframe.plans.files import run_employee_folder_merge
from riskframe.plans.users import run_fetch
from riskframe.queries import (
    checks,
    files,
    ledger,
    merchants,
    models,
    monitoring,
    network,
    payments,
    quality,
    streams,
    users,
)
from riskframe.session import build_session
from riskframe.sources.jdbc import Database
from riskframe.streaming.landing import run_file_ingest, run_file_reports, watch_folder

_QUERY_MODULES = (
    payments,
    checks,
    users,
    quality,
    ledger,
    files,
    merchants,
    monitoring,
    streams,
    network,
    models,
)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``riskframe.queries``, keyed by name."""
    return {
        name: func
        for module in _QUERY_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


def parse_options(settings: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` strings into keyword arguments.

    Each value is tried as JSON, then as an ISO date or time, and otherwise kept as a string. ``policy.NAME`` sets
    a field of the screening or user risk policy, and ``database`` takes a JDBC URL.
    """
    options = {}
    for setting in settings:
        name, separator, raw_value = setting.partition("=")
        if not separator:
            raise ValueError(f"Expected NAME=VALUE, not {setting!r}")
        options[name] = (
            Database(raw_value) if name == "database" else _parse_value(raw_value)
        )

    params = {
        name.removeprefix("policy."): options.pop(name)
        for name in list(options)
        if name.startswith("policy.")
    }
    if params:
        classes = [
            cls
            for cls in (ScreeningPolicy, UserRiskPolicy)
            if set(params) <= {f.name for f in fields(cls)}
        ]
        if not classes:
            raise ValueError(f"No policy has the settings {', '.join(params)}")
        options["policy"] = classes[0](**params)
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and either show the first rows of its result or write the full result to Parquet."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in available_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        options = parse_options(args.set)
    except ValueError as error:
        parser.error(str(error))
    if args.target:
        if (
            args.command == "run"
            and "target"
            not in inspect.signature(available_queries()[args.query]).parameters
        ):
            parser.error(
                f"{args.query} keeps no tables; use --output to store its result"
            )
        options["target"] = args.target

    result_df = args.run(build_session(), args, options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _run_query(
    spark: SparkSession, asked: argparse.Namespace, options: dict[str, Any]
) -> DataFrame:
    return available_queries()[asked.query](spark, asked.data, **options)


def _watch(
    spark: SparkSession, asked: argparse.Namespace, options: dict[str, Any]
) -> DataFrame:
    return watch_folder(
        spark,
        asked.folder,
        job=run_file_ingest if asked.ingest else run_file_reports,
        **options,
    )


def _merge_employees(
    spark: SparkSession, asked: argparse.Namespace, options: dict[str, Any]
) -> DataFrame:
    return run_employee_folder_merge(spark, asked.folder, **options)


def _fetch(
    spark: SparkSession, asked: argparse.Namespace, options: dict[str, Any]
) -> DataFrame:
    return run_fetch(
        spark.read.text(asked.urls).toDF("url").filter("url <> ''"), **options
    )


def _parse_value(raw_value: str) -> Any:
    for parse in (
        json.loads,
        date.fromisoformat,
        datetime.fromisoformat,
        time.fromisoformat,
    ):
        with suppress(ValueError):
            return parse(raw_value)
    return raw_value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(
        name: str, help_text: str, handler: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--target",
            required=name != "run",
            help="folder for the tables that the job keeps",
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="an option of the job",
        )
        subparser.add_argument(
            "--output", help="new Parquet folder for the whole result"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows to print when there is no --output",
        )
        subparser.set_defaults(run=handler)
        return subparser

    run_parser = add_command("run", "run a query on a folder of tables", _run_query)
    run_parser.add_argument("query", choices=available_queries(), metavar="QUERY")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    watch_parser = add_command(
        "watch", "wait for payment files in a folder and report on each", _watch
    )
    watch_parser.add_argument("folder")
    watch_parser.add_argument(
        "--ingest", action="store_true", help="load the files' records instead"
    )
    add_command(
        "merge-employees", "merge a folder of staff files", _merge_employees
    ).add_argument("folder")
    add_command(
        "fetch", "fetch and land the URLs listed in a text file", _fetch
    ).add_argument("urls")
    return parser
