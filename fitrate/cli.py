"""Command-line interface: run a job file or write the result of a built-in query."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections import Counter
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fitrate.job_file import open_run
from fitrate.plans.monthly_run import MonthlyRun
from fitrate.session import BUCKETED_JOIN_CONFIG, build_session
from fitrate.sources.catalog import TableEntry
from fitrate.terms import FAILED, UNREADABLE

_QUERY_PACKAGES = (
    "plans",
    "quality",
    "reports",
    "publishing",
    "tuning",
    "retail",
    "learning",
    "streaming",
    "sources",
    "operators",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each query package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"fitrate.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _opened(arguments: argparse.Namespace) -> MonthlyRun:
    job_config = json.loads(arguments.job_file.read_text(encoding="utf-8"))
    has_buckets = any(entry.get("buckets") for entry in job_config["catalog"].values())
    spark = build_session(config=BUCKETED_JOIN_CONFIG if has_buckets else None)
    return open_run(spark, job_config, arguments.run_version)


def _run(arguments: argparse.Namespace) -> int:
    run = _opened(arguments)
    if arguments.unit:
        series, month = arguments.unit
        store = run.run_unit(series, int(month))
    elif arguments.month:
        units = [unit for unit in run.listed_units() if unit[1] == arguments.month]
        store = run.resume(arguments.units_per_commit, among=units)
    elif arguments.resume:
        store = run.resume(arguments.units_per_commit)
    elif arguments.failed_only:
        store = run.rerun_failed()
    else:
        store = run.run_all(arguments.units_per_commit)

    status_counts = Counter(record.status for record in store.unit_records().values())
    print(
        ", ".join(
            f"{count} {status}" for status, count in sorted(status_counts.items())
        )
    )
    return 1 if status_counts[FAILED] or status_counts[UNREADABLE] else 0


def _stale(arguments: argparse.Namespace) -> int:
    stale_units = _opened(arguments).stale_units()
    for (series, month), reasons in stale_units.items():
        print(f"{series} {month}: {', '.join(reasons)}")
    return 1 if stale_units else 0


def _query(arguments: argparse.Namespace) -> int:
    result_df = discover_queries()[arguments.name](build_session(), arguments.data_dir)
    TableEntry(arguments.output, arguments.format).write(result_df)
    return 0


def _list(_: argparse.Namespace) -> int:
    for name, function in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fitrate", description=__doc__)
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", help="run a job file; exits with 1 while any unit is failed"
    )
    run.add_argument("job_file", type=Path)
    run.add_argument("--run-version", required=True)
    run.add_argument(
        "--units-per-commit", type=int, help="store progress after this many units"
    )
    scope = run.add_mutually_exclusive_group()
    scope.add_argument(
        "--unit", nargs=2, metavar=("SERIES", "MONTH"), help="run only this unit"
    )
    scope.add_argument(
        "--resume", action="store_true", help="run only new and stale units"
    )
    scope.add_argument(
        "--month", type=int, help="resume one target month, beside other writers"
    )
    scope.add_argument(
        "--failed-only", action="store_true", help="run only failed units"
    )
    run.set_defaults(command=_run)

    stale = commands.add_parser(
        "stale", help="list what --resume would run; exits with 1 if any"
    )
    stale.add_argument("job_file", type=Path)
    stale.add_argument("--run-version", required=True)
    stale.set_defaults(command=_stale)

    query = commands.add_parser(
        "query", help="write a ready-made query's result to a new folder"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "data_dir", help="a folder that holds each input table as <name>.parquet"
    )
    query.add_argument("output")
    query.add_argument("--format", default="parquet")
    query.set_defaults(command=_query)

    commands.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fitrate").setLevel(logging.INFO)
    return arguments.command(arguments)
