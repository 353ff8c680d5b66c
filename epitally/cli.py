"""The command line: run any job once, or keep one of the stored tables up to date."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from epitally.catalog import jobs
from epitally.operators.date_inference import DateFormats, DateInference
from epitally.plans.history.identity import register_places
from epitally.plans.history.versions import apply_snapshots, extend_history
from epitally.plans.panel.archive import load_archive
from epitally.plans.panel.daily import build_panel, daily_panel
from epitally.plans.panel.exports import export_csv, export_document, export_json
from epitally.plans.panel.publishing import (
    UnusableSnapshotError,
    backfill_archive,
    refresh_document,
    refresh_panel,
)
from epitally.plans.panel.spreadsheets import load_exports
from epitally.plans.quality.schemas import read_typed_csv
from epitally.session import build_session
from epitally.sources.csv_files import read_csv_feed
from epitally.sources.downloads import read_downloads
from epitally.sources.stored import publish
from epitally.sources.tables import FEEDS, read_table, stream_table
from epitally.streaming.incidence import IncidenceAlerts
from epitally.streaming.increments import DailyIncrements
from epitally.streaming.ingest import HourlyActivity, ReportIngest
from epitally.streaming.matching import RecoveredJoin
from epitally.streaming.refresh import PanelRefresh
from epitally.streaming.silence import SilentPlaces
from epitally.streaming.totals import CountryBoard, CurrentTotals

EXPORTS = {"json": export_json, "json-array": export_document, "csv": export_csv}
LOADERS = {"archive": load_archive, "spreadsheets": load_exports}
DOWNLOAD_TABLES = {
    "archive": backfill_archive,
    "changes": apply_snapshots,
    "history": extend_history,
    "ids": register_places,
}
REPORT_STREAMS = {
    "ingest": ReportIngest,
    "current-totals": CurrentTotals,
    "daily-increments": DailyIncrements,
    "country-board": CountryBoard,
    "recovered-join": RecoveredJoin,
    "hourly-activity": HourlyActivity,
    "silent-places": SilentPlaces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list_jobs(options: argparse.Namespace) -> None:
    """list the jobs that 'run' knows"""
    for name, job in jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """run a job once and publish its result as Parquet"""
    result_df = publish(
        jobs()[options.what](build_session(), options.source), options.target
    )
    print(f"{result_df.count()} rows published in {options.target}")


def _export_panel(options: argparse.Namespace) -> None:
    """replace the JSON or CSV export of the daily panel"""
    print(
        EXPORTS[options.what](
            daily_panel(build_session(), options.source), options.target
        )
    )


def _convert_feeds(options: argparse.Namespace) -> None:
    """turn three CSV feeds into a JSON or CSV export of the daily panel"""
    spark = build_session()
    formats = _resolve_date_formats(options)
    feeds = [
        read_csv_feed(spark, name, getattr(options, name), formats) for name in FEEDS
    ]
    print(EXPORTS[options.what](build_panel(*feeds), options.target))


def _load_feeds(options: argparse.Namespace) -> None:
    """publish a folder of CSV feeds as one long table"""
    loader = LOADERS[options.what]
    cells_df = loader(
        build_session(), options.source, options.target, _resolve_date_formats(options)
    )
    print(f"{cells_df.count()} cells published in {options.target}/cells")


def _infer_and_publish_csv(options: argparse.Namespace) -> None:
    """publish any CSV file as Parquet, with column types inferred from all its records"""
    publish(
        read_typed_csv(build_session(), options.source), options.target
    ).printSchema()


def _refresh(options: argparse.Namespace) -> None:
    """replace the published panel or JSON array from a folder of CSV downloads"""
    refresh_args = (
        build_session(),
        options.source,
        options.target,
        options.snapshot,
        options.multiline,
    )
    try:
        if options.json_array:
            print(*refresh_document(*refresh_args), sep="\n")
        else:
            print(f"{refresh_panel(*refresh_args).count()} rows in the published panel")
    except UnusableSnapshotError as error:
        raise SystemExit(str(error)) from None


def _update_table(options: argparse.Namespace) -> None:
    """add the new archived downloads to a stored table"""
    DOWNLOAD_TABLES[options.what](
        read_downloads(build_session(), options.source), options.target
    )


def _run_stream(options: argparse.Namespace) -> None:
    """follow the live reports or download notices, resuming where the last run stopped"""
    spark = build_session()
    if options.what == "panel":
        read_lines = partial(read_table, spark, options.source, "feed_lines")
        job = PanelRefresh(spark, options.target, read_lines)
        table = "feed_snapshots"
    elif options.what == "incidence-alerts":
        register_df = read_table(spark, options.source, "place_register")
        job = IncidenceAlerts(spark, options.target, register_df)
        table = "case_reports"
    else:
        job = REPORT_STREAMS[options.what](spark, options.target)
        table = "case_reports"
    stream_df = stream_table(spark, options.source, table, options.files_per_batch)
    job.start(stream_df, options.every).awaitTermination()


def _resolve_date_formats(options: argparse.Namespace) -> DateFormats:
    return options.date_format or DateInference(options.ambiguous_dates)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epitally", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )

    def add_command(
        name, command, choices=(), sources=("source",)
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__)
        subparser.set_defaults(command=command)
        if choices:
            subparser.add_argument("what", choices=sorted(choices))
        for source in sources:
            subparser.add_argument(source, help="the path to read")
        subparser.add_argument("target", help="the folder to write")
        return subparser

    add_command("run", _run_job, jobs())
    add_command("export", _export_panel, EXPORTS)
    for feed_parser in (
        add_command("convert", _convert_feeds, EXPORTS, sources=FEEDS),
        add_command("load", _load_feeds, LOADERS),
    ):
        date_group = feed_parser.add_mutually_exclusive_group()
        date_group.add_argument(
            "--date-format", action="append", help="such as M/d/yy; may be repeated"
        )
        date_group.add_argument(
            "--ambiguous-dates",
            choices=[rule.value for rule in DateInference],
            default=DateInference.MONTH_FIRST.value,
            help="how to read 05/03/24 when no format is given",
        )
    add_command("infer", _infer_and_publish_csv)
    add_command("update", _update_table, DOWNLOAD_TABLES)
    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "--snapshot", type=int, help="this download instead of the newest usable"
    )
    refresh_parser.add_argument(
        "--multiline", action="store_true", help="quoted fields may span lines"
    )
    refresh_parser.add_argument(
        "--json-array", action="store_true", help="publish one JSON array"
    )
    stream_parser = add_command(
        "stream", _run_stream, ["panel", "incidence-alerts", *REPORT_STREAMS]
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )
    return parser
