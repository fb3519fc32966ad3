"""Command-line interface: ``python -m hoopstar <command> <input folder> <output folder>``."""

import argparse
import logging
import os
import threading
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from hoopstar.functions.dates import DATE_FORMATS
from hoopstar.functions.text import NULL_TOKENS
from hoopstar.jobs import dimension_loads, landing_etl
from hoopstar.jobs.analysis import run_analysis
from hoopstar.jobs.batch_etl import run_batch_etl
from hoopstar.jobs.constraints import enforce_constraints
from hoopstar.jobs.dashboard_refresh import refresh_dashboard
from hoopstar.jobs.database_reload import reload_database
from hoopstar.jobs.profiler import run_profiler
from hoopstar.jobs.run_history import run_scheduled
from hoopstar.jobs.star_export import export_star
from hoopstar.jobs.sync import sync_changed_tables
from hoopstar.jobs.warehouse import build_warehouse
from hoopstar.operators.cleaning import ParseOptions
from hoopstar.queries.catalog import QUERIES
from hoopstar.runtime.session import get_session
from hoopstar.sources.database import DatabaseConfig
from hoopstar.sources.store import TableStore
from hoopstar.streaming import games, revisions, star, watcher
from hoopstar.streaming.runner import TriggerConfig

BATCH_JOBS = {
    "export": (
        export_star,
        "Export the deduplicated and validated model for reporting.",
    ),
    "warehouse": (build_warehouse, "Repair keys, and build and check the star schema."),
    "enforce": (
        enforce_constraints,
        "Load the rows that break no key, and quarantine the rest.",
    ),
    "profile": (run_profiler, "Profile every curated table."),
    "analyse": (run_analysis, "Score the teams and answer the ten questions."),
    "landing": (landing_etl.run_landing_etl, "Load the files of many landing folders."),
    "scheduled": (
        run_scheduled,
        "Load the landing folders as of today, and keep the report.",
    ),
    "refresh": (
        landing_etl.refresh_changed,
        "Load the landed files that are new or rewritten.",
    ),
    "calendar": (
        dimension_loads.extend_calendar,
        "Add the days of new deliveries of revisions.",
    ),
    "revisions": (
        dimension_loads.upsert_games,
        "Merge new deliveries into the game dimension.",
    ),
    "dashboard": (refresh_dashboard, "Bring the monthly team figures up to date."),
}
STREAMS = {
    "stream-games": (
        games.start_game_files,
        "Load arriving games into table, fact and seasons.",
    ),
    "stream-clean": (
        games.start_cleaning,
        "Append arriving games to the curated table.",
    ),
    "stream-facts": (games.start_fact_load, "Load arriving games into the main fact."),
    "stream-seasons": (
        games.start_season_figures,
        "Keep season figures current as games arrive.",
    ),
    "stream-revisions": (
        revisions.start_game_upserts,
        "Apply revisions as they arrive.",
    ),
    "stream-audit": (
        revisions.start_delivery_audit,
        "Count the revisions of each delivery.",
    ),
    "stream-files": (
        watcher.start_watcher,
        "Publish the versions that arrive in a file log.",
    ),
    "stream-star": (
        star.start_warehouse_feed,
        "Keep the star current from landed summary files.",
    ),
}

# Credentials come from the environment, which keeps them out of the process list.
CREDENTIAL_ENV_VARS = {"user": "HOOPSTAR_DB_USER", "password": "HOOPSTAR_DB_PASSWORD"}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hoopstar")
    parser.add_argument("--master", help="the Spark master; by default spark-submit's")
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, summary: str, *arguments: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        for argument in arguments or ("input_dir", "out_dir"):
            command.add_argument(argument)
        return command

    etl = add_command("etl", "Clean, check and export all raw tables.")
    etl.add_argument(
        "--null", action="append", default=[], help="another null word, such as N/A"
    )
    etl.add_argument("--date-format", action="append", help="in place of MM/dd/yyyy")
    etl.add_argument(
        "--text", action="append", default=[], help="a column that is no id or date"
    )
    add_command(
        "load",
        "Reload the curated tables into the database at a JDBC url.",
        "input_dir",
        "url",
    )
    for command in (
        add_command("sync", "Export the raw tables that changed since the last run."),
        add_command(
            "watch",
            "Publish a folder's raw files whenever they change, until interrupted.",
        ),
    ):
        command.add_argument(
            "--url", help="the JDBC address of a database to reload as well"
        )
    for name, (_, summary) in BATCH_JOBS.items():
        add_command(name, summary)
    for name, (_, summary) in STREAMS.items():
        add_command(name, summary).add_argument(
            "--every", help="keep running, such as '10 seconds' apart"
        )
    add_command(
        "sql", "Run a statement over the tables of a store.", "input_dir", "statement"
    )
    add_command("query", "Print the result of a named query.", "name", "input_dir")
    commands.add_parser("queries", help="List the named queries.")
    return parser


def _get_database(url: str | None) -> DatabaseConfig | None:
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return DatabaseConfig(url, credentials) if url else None


def _run_batch_command(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    match args.command:
        case "etl":
            date_formats = tuple(args.date_format or DATE_FORMATS)
            parse_options = ParseOptions(
                (*NULL_TOKENS, *args.null), date_formats, tuple(args.text)
            )
            return run_batch_etl(
                spark, args.input_dir, args.out_dir, spelling=parse_options
            )
        case "load":
            return reload_database(spark, args.input_dir, _get_database(args.url))
        case "sync":
            return sync_changed_tables(
                spark, args.input_dir, args.out_dir, _get_database(args.url)
            )
        case "sql":
            TableStore(spark, args.input_dir).register_views()
            return spark.sql(args.statement)
        case "query":
            return QUERIES[args.name](spark, args.input_dir)
        case name if name in BATCH_JOBS:
            job, _ = BATCH_JOBS[name]
            return job(spark, args.input_dir, args.out_dir)
    with suppress(KeyboardInterrupt):
        _run_streaming_command(spark, args)
    return None


def _run_streaming_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "watch":
        stop_event = threading.Event()
        watcher.watch_folder(
            spark, args.input_dir, args.out_dir, stop_event, _get_database(args.url)
        )
    else:
        start, _ = STREAMS[args.command]
        start(
            spark, args.input_dir, args.out_dir, TriggerConfig(args.every)
        ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        print("\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()))
        return
    if args.command == "query" and args.name not in QUERIES:
        parser.error(f"there is no query {args.name}; 'hoopstar queries' lists them")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hoopstar").setLevel(logging.INFO)
    result = _run_batch_command(get_session(args.master), args)
    if result is not None:
        result.show(args.rows, truncate=60)
