"""Run a query, job or stream on a folder of tables."""

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spindlebook.catalog import JOBS, QUERIES, STREAMS
from spindlebook.jobs.daily_report import answer_plain_request
from spindlebook.jobs.extract import extract_tables
from spindlebook.jobs.report_store import compact_reports
from spindlebook.plans.report.answers import MailConfig
from spindlebook.session import build_session
from spindlebook.sources.database import Database
from spindlebook.sources.options import InputOptions
from spindlebook.streaming.runner import TriggerConfig

PASSWORD_ENV_VAR = "SPINDLEBOOK_DB_PASSWORD"


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    result = options.run(build_session(options.master), options)
    result.show(options.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spindlebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, function: Callable, runner: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function, run=runner)
        subparser.add_argument(
            "--master",
            help="Spark master, such as local[8]; leave it out under spark-submit",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        _add_shared_options(subparser, function)
        return subparser

    for name, job in {**JOBS, **STREAMS}.items():
        add_command(name, job, _run_job)

    report_parser = add_command("report", answer_plain_request, _run_request)
    report_parser.add_argument("--ent-id", required=True)
    report_parser.add_argument(
        "--date", required=True, help="the report's day, as YYYY-MM-DD"
    )
    report_parser.add_argument(
        "--to", help="addresses to use in place of the registered ones"
    )

    extract_parser = add_command("extract", extract_tables, _run_extract)
    extract_parser.add_argument("--url", required=True, help="JDBC URL of the database")
    extract_parser.add_argument(
        "--user", help=f"database user; the password is taken from {PASSWORD_ENV_VAR}"
    )
    extract_parser.add_argument(
        "--names", type=Path, help="JSON file with other table_names and column_names"
    )
    extract_parser.add_argument("--connections", type=int, default=Database.connections)

    add_command("compact_reports", compact_reports, _run_job)

    for name, query in QUERIES.items():
        add_command(name, query, _run_query).add_argument(
            "--out", help="new folder to write the result to as Parquet"
        )
    return parser


def _add_shared_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parameters = inspect.signature(function).parameters
    if "data_dir" in parameters:
        parser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input tables"
        )
    if "out_dir" in parameters:
        parser.add_argument(
            "--out",
            dest="out_dir",
            required=True,
            help="an empty folder, or an earlier run's",
        )
    if "queue_dir" in parameters:
        parser.add_argument(
            "--queue",
            dest="queue_dir",
            help="output folder of the dispatch stream to follow",
        )
    if "letterhead" in parameters:
        parser.add_argument("--sender", default=MailConfig.sender)
        parser.add_argument("--greeting", default=MailConfig.greeting)
    if "pace" in parameters:
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running and look for files this often",
        )
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--compact-every",
            type=int,
            default=TriggerConfig.compact_every,
            metavar="BATCHES",
        )
    if "buckets" in parameters:
        parser.add_argument(
            "--buckets",
            type=int,
            help="parts of the stored table; fixed by the first run",
        )
    if "ent_id" in parameters:
        parser.add_argument("--ent-id", type=int, help="only this enterprise")
        parser.add_argument(
            "--date", dest="report_date", type=date.fromisoformat, help="only this day"
        )
    if "options" in parameters:
        parser.add_argument(
            "--loose-codes",
            action="store_true",
            help="ignore case and trailing spaces in codes",
        )
        parser.add_argument(
            "--whole-days", action="store_true", help="keep starts after 23:59:59.000"
        )
        parser.add_argument(
            "--default-k",
            type=float,
            default=InputOptions.default_k,
            help="unless one is stored",
        )
        parser.add_argument(
            "--overlay",
            action="append",
            default=[],
            help="folder whose tables take precedence",
        )


def _run_job(
    spark: SparkSession, options: argparse.Namespace, **arguments
) -> DataFrame:
    cli_args = vars(options)
    arguments |= {
        name: cli_args[name]
        for name in inspect.signature(options.function).parameters
        if name in cli_args
    }
    if "loose_codes" in cli_args:
        arguments["options"] = InputOptions(
            options.loose_codes, options.whole_days, options.default_k, options.overlay
        )
    if "sender" in cli_args:
        arguments["letterhead"] = MailConfig(options.sender, options.greeting)
    if "every" in cli_args:
        arguments["pace"] = TriggerConfig(
            options.every, options.files_per_batch, options.compact_every
        )
    return options.function(spark, **arguments)


def _run_request(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    request = {
        "ent_id": options.ent_id,
        "report_date": options.date,
        "recv_email_addr": options.to,
    }
    return _run_job(spark, options, request=request)


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    credentials = (
        {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR, "")}
        if options.user
        else {}
    )
    name_overrides = (
        json.loads(options.names.read_text(encoding="utf-8")) if options.names else {}
    )
    database = Database(
        options.url, credentials, connections=options.connections, **name_overrides
    )
    return _run_job(spark, options, database=database)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result = options.function(spark, options.data_dir)
    if options.out is None:
        return result
    result.write.parquet(options.out)
    return spark.read.parquet(options.out)
