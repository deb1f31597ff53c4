"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timedelta
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from lotwatch.jobs import JOBS_BY_NAME
from lotwatch.plans.alerts.on_demand import stored_last_run
from lotwatch.session import build_session, scratch_scope
from lotwatch.settings import Settings
from lotwatch.sinks.table import StoredTable
from lotwatch.sources.database import Database, extract_snapshot
from lotwatch.sources.old_attachments import import_old_attachments
from lotwatch.sources.schemas import SCHEMAS
from lotwatch.sources.tables import Tables
from lotwatch.streaming.runner import Pace

COMMANDS = JOBS_BY_NAME | {
    job.__name__: job for job in (extract_snapshot, import_old_attachments)
}

# Help text for each input option, keyed by the name of the job's second parameter.
_INPUT_OPTIONS = {
    "source": "folder with one <table>.parquet per table",
    "archive": "folder with the old attachments",
    "database": "TOML file with the database's url, properties and limits",
}
_SETTINGS_FIELDS = [field for field in fields(Settings) if field.type is not datetime]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result if an output directory is set, and show the first rows."""
    options = build_parser().parse_args(argv)
    spark = build_session(options.master)
    with scratch_scope(spark):
        run_job(spark, options).show(options.show, truncate=80)


def run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed ``options`` and return its result."""
    job = COMMANDS[options.job]
    parameters = inspect.signature(job).parameters
    if "source" in parameters:
        tables = Tables(spark, options.source)
        tables.verify(filter(tables.has, SCHEMAS))
    builders = {
        "settings": partial(_settings, spark),
        "pace": _pace,
        "database": _database,
    }
    arguments = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    arguments |= {
        name: build(options) for name, build in builders.items() if name in parameters
    }
    result = job(spark, **arguments)
    if options.output and "output" not in parameters:
        return StoredTable(spark, options.output).overwrite(result)
    return result


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="lotwatch", description="Parking alerts on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    for name in _INPUT_OPTIONS.keys() & parameters:
        parser.add_argument(f"--{name}", required=True, help=_INPUT_OPTIONS[name])
    parser.add_argument(
        "--output", required="output" in parameters, help="folder to store in"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    defaults = {
        name: p.default
        for name, p in parameters.items()
        if p.annotation in (int, float)
    }
    if "settings" in parameters:
        time_kwargs = {"type": datetime.fromisoformat, "metavar": "LOCAL_TIME"}
        parser.add_argument("--now", **time_kwargs, help="default: the clock")
        parser.add_argument(
            "--last-run", **time_kwargs, help="default: as stored, or else --now"
        )
        parser.add_argument(
            "--alerts", metavar="DIR", help="output folder of the scheduled runs"
        )
        defaults |= {field.name: field.default for field in _SETTINGS_FIELDS}
    if "pace" in parameters:
        parser.add_argument("--files-per-batch", type=int, metavar="N")
        parser.add_argument(
            "--every", type=float, metavar="SECONDS", help="keep running"
        )
        parser.add_argument(
            "--expire", action="store_true", help="remove own replaced folders"
        )
    for name, default in defaults.items():
        flag_kwargs = (
            {"action": "store_true"} if default is False else {"type": type(default)}
        )
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag, **flag_kwargs, default=default, help="default: %(default)s"
        )


def _settings(spark: SparkSession, options: argparse.Namespace) -> Settings:
    now = options.now or datetime.now(ZoneInfo(options.zone)).replace(
        tzinfo=None, microsecond=0
    )
    settings_kwargs = {
        field.name: getattr(options, field.name) for field in _SETTINGS_FIELDS
    }
    tables = Tables(spark, options.source)
    last_run = options.last_run or stored_last_run(tables, now, options.alerts)
    return Settings(now=now, last_run=last_run, **settings_kwargs)


def _pace(options: argparse.Namespace) -> Pace:
    trigger_interval = (
        None if options.every is None else timedelta(seconds=options.every)
    )
    return Pace(options.files_per_batch, trigger_interval, options.expire)


def _database(options: argparse.Namespace) -> Database:
    with open(options.database, "rb") as file:
        return Database(**tomllib.load(file))
