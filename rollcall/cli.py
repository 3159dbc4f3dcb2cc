"""Command-line interface. See ``python -m rollcall --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rollcall import catalog
from rollcall.jobs.database_load import load_input_tables
from rollcall.jobs.export_load import load_item_export
from rollcall.jobs.log_ingest import ingest_log, log_table
from rollcall.jobs.merges import CurrentDrafts, DailyPosts
from rollcall.jobs.monthly import deliver_reports, publish_reports
from rollcall.jobs.published import snapshot_changes
from rollcall.jobs.retention import LogArchive
from rollcall.plans.activity import (
    warn_if_center_limit_exceeded,
    warn_if_centers_are_cut,
)
from rollcall.runtime import build_session, stage
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.receivers import HttpSearchClient
from rollcall.sinks.snapshots import SnapshotStore
from rollcall.sinks.tables import write_table
from rollcall.sources.database import Database
from rollcall.sources.log_files import LogFolders
from rollcall.sources.log_index import INDEX_PREFIX, read_log_dump, read_log_index
from rollcall.sources.normalized import ASSEMBLED_TABLES
from rollcall.sources.tables import Tables
from rollcall.streaming.active_centers import ActiveCenters, Leaderboard
from rollcall.streaming.log_landing import LogLanding
from rollcall.streaming.menus import MenuWindows
from rollcall.streaming.reads import PostReads
from rollcall.streaming.sessions import UserSessions
from rollcall.streaming.silences import CenterSilences

STREAMS = {
    "log-landing": LogLanding,
    "leaderboard": Leaderboard,
    "active-centers": ActiveCenters,
    "menu-windows": MenuWindows,
    "user-sessions": UserSessions,
    "post-reads": PostReads,
    "center-silences": CenterSilences,
}

MERGED_TABLES = {"daily-posts": DailyPosts, "current-drafts": CurrentDrafts}

# Individual reports subject to the active-center limit. The monthly job emits its own warning.
RUN_DATE_LIMIT_REPORTS = {
    "active_abroad_total",
    "active_center",
    "active_center_admins",
    "active_center_details",
    "active_center_records",
    "active_home_kinds",
    "active_user",
    "active_user_device_ver",
    "active_user_roster",
    "role_holders",
    "run_day_post_counts",
    "top_active_centers",
}
DAILY_LIMIT_REPORTS = {"active_center_backfill", "active_center_history"}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _publish(options: argparse.Namespace) -> None:
    """Publish the five monthly reports as dated snapshots."""
    spark = build_session()
    settings = _settings(options)
    tables = _tables(spark, options)
    if options.search_index:
        client = HttpSearchClient(**options.search_index)
        deliver_reports(
            tables,
            options.target,
            client,
            settings,
            uuid.uuid4().hex,
            resume=options.resume,
        ).show()
    else:
        for name in publish_reports(
            tables,
            SnapshotStore(spark, options.target),
            settings,
            resume=options.resume,
        ):
            print(f"published {name}")


def _compare(options: argparse.Namespace) -> None:
    """Write the published counts that differ between two run dates."""
    changes = snapshot_changes(
        SnapshotStore(build_session(), options.input), options.earlier, options.later
    )
    write_table(changes, options.target, "snapshot_changes").show()


def _list(options: argparse.Namespace) -> None:
    """List the reports that can be run."""
    summaries = {
        name: inspect.getdoc(report).splitlines()[0]
        for name, report in catalog.discover_reports().items()
    }
    print("\n".join(f"{name:28} {summaries[name]}" for name in sorted(summaries)))


def _run(options: argparse.Namespace) -> None:
    """Run one report and write it to the target folder."""
    spark = build_session()
    report = catalog.discover_reports()[options.name]
    tables = _tables(spark, options)
    settings = _settings(options)
    if options.name in RUN_DATE_LIMIT_REPORTS:
        warn_if_centers_are_cut(tables, settings)
    elif options.name in DAILY_LIMIT_REPORTS:
        warn_if_center_limit_exceeded(tables, settings)
    report_kwargs = _filter_supported_kwargs(
        report, settings=settings, target=options.target
    )
    result = report(spark, tables, **report_kwargs)
    if "target" not in report_kwargs:
        result = write_table(result, options.target, options.name)
    result.show()


def _load_database(options: argparse.Namespace) -> None:
    """Copy the service's database into an input folder."""
    load_input_tables(
        build_session(), Database(**options.connection), options.target, options.tables
    )


def _load_log(options: argparse.Namespace) -> None:
    """Load daily folders of JSON log lines into a table."""
    folders = LogFolders(options.input, options.prefix)
    ingest_log(build_session(), folders, options.target, options.days).orderBy(
        "log_date", ascending=False
    ).show()


def _expire_log(options: argparse.Namespace) -> None:
    """Roll up log partitions from before last month into counts and compact the rest."""
    LogArchive(build_session(), options.target).expire(Settings(options.run_date))


def _load_items(options: argparse.Namespace) -> None:
    """Load the shop's CSV export of order lines into a table."""
    load_item_export(build_session(), options.input, options.target).groupBy(
        "outcome"
    ).count().show()


def _merge(options: argparse.Namespace) -> None:
    """Merge one batch of Parquet files into an incrementally updated table."""
    spark = build_session()
    MERGED_TABLES[options.name](spark, options.target).merge(
        options.batch, spark.read.parquet(options.input)
    )


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the live log. Restart with the same target to resume."""
    job_class = STREAMS[options.name]
    job_kwargs = _filter_supported_kwargs(job_class, source=options.input)
    if job_kwargs and not options.input:
        raise SystemExit(f"{options.name} needs --input")
    stream = job_class(build_session(), options.target, **job_kwargs)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    stream.start(
        options.inbox, options.files_per_increment, **trigger
    ).awaitTermination()


def _settings(options: argparse.Namespace) -> Settings:
    return Settings(
        options.run_date,
        options.home_country,
        active_center_limit=options.active_centers,
    )


def _tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    tables = Tables(spark, options.input)
    if options.log_index:
        log = stage(
            read_log_index(
                spark,
                HttpSearchClient(**options.log_index),
                options.run_date,
                options.log_prefix,
            )
        )
        for field, count in (
            log.select(F.explode("unreadable")).groupBy("col").count().collect()
        ):
            print(f"{count} log documents have an unreadable {field}")
        return tables.replacing(activity_log=log)
    if options.log_dump:
        return tables.replacing(activity_log=read_log_dump(spark, options.log_dump))
    if options.log:
        stored_log = log_table(spark, options.log)
        if not stored_log.exists():
            raise SystemExit(f"No log has been loaded into {options.log}")
        days = [options.run_date.isoformat()] if options.command is _publish else None
        return tables.replacing(activity_log=stored_log.read(days))
    return tables


def _parse_limit(text: str) -> int | None:
    return None if text == "all" else int(text)


def _filter_supported_kwargs(function: Callable, **kwargs: object) -> dict[str, object]:
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(function).parameters
    }


def _read_json_file(path: str) -> dict:
    """Read connection settings from a JSON file, which keeps passwords out of the process list."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollcall", description="Reporting jobs for the childcare service."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help=_list.__doc__).set_defaults(command=_list)

    def add_write_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler)
        command.add_argument("--target", required=True, help="folder to write to")
        return command

    def add_report_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        command = add_write_command(name, handler)
        command.add_argument(
            "--input", required=True, help="folder that holds <table>.parquet"
        )
        log_group = command.add_mutually_exclusive_group()
        log_group.add_argument(
            "--log", help="take the log from this target of load-log or log-landing"
        )
        log_group.add_argument(
            "--log-dump",
            help="take the log from this dump of the search service's daily indices",
        )
        log_group.add_argument(
            "--log-index",
            type=_read_json_file,
            metavar="FILE",
            help="read the run date's log from this search service",
        )
        command.add_argument(
            "--log-prefix",
            default=INDEX_PREFIX,
            help="how the daily indices' names begin",
        )
        command.add_argument(
            "--active-centers",
            type=_parse_limit,
            default=DEFAULTS.active_center_limit,
            metavar="N|all",
            help="how many of a day's busiest centers count as active (default: %(default)s)",
        )
        command.add_argument(
            "--run-date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
        command.add_argument("--home-country", default=DEFAULTS.home_country)
        return command

    command = add_report_command("publish", _publish)
    command.add_argument(
        "--resume", action="store_true", help="keep the snapshots that are complete"
    )
    command.add_argument(
        "--search-index",
        type=_read_json_file,
        metavar="FILE",
        help="JSON with url and headers",
    )

    command = add_report_command("run", _run)
    command.add_argument(
        "name",
        choices=catalog.discover_reports(),
        metavar="name",
        help="see the list command",
    )

    command = add_write_command("compare", _compare)
    command.add_argument("--input", required=True, help="the target of publish")
    command.add_argument("earlier", type=date.fromisoformat)
    command.add_argument("later", type=date.fromisoformat)

    command = add_write_command("load-database", _load_database)
    command.add_argument(
        "--connection",
        required=True,
        type=_read_json_file,
        metavar="FILE",
        help="JSON with url and options",
    )
    command.add_argument(
        "--tables", nargs="+", choices=ASSEMBLED_TABLES, default=ASSEMBLED_TABLES
    )

    command = add_write_command("load-log", _load_log)
    command.add_argument(
        "--input", required=True, help="folder that holds <prefix>-yyyy.MM.dd"
    )
    command.add_argument("--prefix", default=LogFolders.prefix)
    command.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="default: all"
    )

    command = add_write_command("expire-log", _expire_log)
    command.add_argument(
        "--run-date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )

    command = add_write_command("load-items", _load_items)
    command.add_argument("--input", required=True, help="CSV file or folder")

    command = add_write_command("merge", _merge)
    command.add_argument("name", choices=MERGED_TABLES)
    command.add_argument("--input", required=True, help="Parquet file or folder")
    command.add_argument(
        "--batch", required=True, help="the batch's name; a known name is skipped"
    )

    command = add_write_command("stream", _stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--inbox", required=True, help="folder into which the log arrives as Parquet"
    )
    command.add_argument(
        "--input", help="folder that holds the centers, for active-centers"
    )
    command.add_argument("--files-per-increment", type=int)
    command.add_argument(
        "--every", help='keep running at this interval, such as "10 minutes"'
    )
    return parser
