"""CLI that exposes each job as a subcommand and its keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Collection, Sequence
from datetime import date
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerfold import plans, streaming
from ledgerfold.plans.reports import analyze_from_database
from ledgerfold.plans.snapshot import snapshot_database
from ledgerfold.session import build_session
from ledgerfold.settings import RUN_DATE, START_DATE, PricingRules, as_date, today
from ledgerfold.sources.database import Database
from ledgerfold.sources.sql import run_select
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import Tables
from ledgerfold.streaming.runner import Pace

Job = Callable[..., DataFrame]

# Keyword arguments for add_argument, keyed by the first type in a parameter's annotation.
_OPTION_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": as_date, "metavar": "YYYY-MM-DD"},
    "Collection[int]": {"type": int, "nargs": "+", "metavar": "ID"},
    "Iterable[int]": {"type": int, "nargs": "+", "metavar": "N"},
}


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: functions whose positional parameters are ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if inspect.getfullargspec(job).args == ["spark", "data_dir"]:
                    jobs[name] = job
    return jobs


def _select(
    spark: SparkSession, data_dir: str, statement: str, bind: list[list[str]]
) -> DataFrame:
    """Run a SELECT over the input tables, with :name placeholders for bind parameters."""
    return run_select(Tables(spark, data_dir), statement, dict(bind))


def _snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    owners: Collection[int] | None = None,
    previous: str | None = None,
) -> DataFrame:
    """Snapshot the ledger and reference tables from LEDGERFOLD_DB_URL to a new directory.

    Trades already in the previous snapshot keep their entry numbers and booking times.
    """
    database = Database.from_environment()
    return snapshot_database(
        spark, database, output_dir=data_dir, owners=owners, previous=previous
    )


def _analyze_from_database(
    spark: SparkSession,
    data_dir: str,
    *,
    owners: Collection[int],
    start_date: date | str = START_DATE,
    output_dir: str | None = None,
    rules: PricingRules = PricingRules(),
) -> DataFrame:
    """Write reports for the given owners directly from the database, using quotes in data_dir."""
    options = {
        "owners": owners,
        "start_date": start_date,
        "output_dir": output_dir,
        "rules": rules,
    }
    return analyze_from_database(
        spark, Database.from_environment(), data_dir, **options
    )


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored table in data_dir, even while another job is updating it."""
    return StoredTable.open(spark, data_dir).read()


def _to_cli_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for param in inspect.signature(job).parameters.values():
        if param.name == "pace":
            subparser.add_argument("--files-per-batch", type=int)
            subparser.add_argument(
                "--interval", help="keep running, for example '1 minute'"
            )
        elif param.name == "rules":
            for name, default in vars(param.default).items():
                help_text = f"default: {default}"
                subparser.add_argument(
                    _to_cli_flag(name),
                    type=type(default),
                    default=default,
                    help=help_text,
                )
        elif param.default is RUN_DATE:
            subparser.add_argument(
                _to_cli_flag(param.name),
                default=today(),
                help="default: today",
                **_OPTION_KWARGS_BY_TYPE["date"],
            )
        elif param.kind is param.KEYWORD_ONLY:
            required = param.default is param.empty
            subparser.add_argument(
                _to_cli_flag(param.name),
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required or not param.default
                    else f"default: {param.default}"
                ),
                **_OPTION_KWARGS_BY_TYPE[param.annotation.split(" | ")[0]],
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ledgerfold", description="Portfolio analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    builtin_jobs = {
        "sql": _select,
        "snapshot": _snapshot,
        "analyze_from_database": _analyze_from_database,
        "stored": _stored,
    }
    for name, job in sorted((discover_jobs() | builtin_jobs).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="otherwise, rows to print"
        )
        _add_options(subparser, job)
        if job is _select:
            subparser.add_argument("statement")
            subparser.add_argument(
                "--bind",
                nargs=2,
                action="append",
                default=[],
                metavar=("NAME", "VALUE"),
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job, then write its result to Parquet or print the first rows."""
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("ledgerfold").setLevel(logging.INFO)
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result")
    num_rows = options.pop("show")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    if "calendar_pair" in options:
        options["rules"] = PricingRules(
            options.pop("calendar_pair"), options.pop("max_null_share")
        )
    result_df = job(spark or build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(num_rows, truncate=40)
