"""Command-line interface to refresh a store, run streaming jobs, import files, or run a query."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import SparkSession

from vitals.jobs.archive import refresh_through_archive
from vitals.jobs.csv_import import import_folders
from vitals.jobs.drop_folder import refresh_from_drop_folder
from vitals.jobs.landing import refresh_from_landing
from vitals.jobs.payloads import flatten_feeds
from vitals.jobs.refresh import get_last_run, refresh
from vitals.jobs.reports import report_days
from vitals.period import Period
from vitals.queries.catalog import QUERIES
from vitals.session import create_session_builder
from vitals.sources.feeds import parquet_feeds, streamed_feeds
from vitals.sources.store import Store
from vitals.streaming import glucose, load, meals, sleep, watch

STREAMS = {
    "watch-days": watch.keep_watch_days,
    "training-load": load.keep_training_load,
    "sleep-recovery": sleep.keep_sleep_recovery,
    "glucose-readings": glucose.keep_readings,
    "glucose-days": glucose.keep_daily_glucose,
    "glucose-spikes": glucose.keep_spikes,
    "meal-peaks": meals.keep_meal_peaks,
}


def _build_period(options: argparse.Namespace) -> Period:
    return Period(options.today, options.start, options.glucose_start)


def _parse_timezone(name: str) -> ZoneInfo:
    try:
        return ZoneInfo(name)
    except ZoneInfoNotFoundError:
        raise argparse.ArgumentTypeError(
            f"{name} is not a time zone such as Europe/Madrid"
        ) from None


def _cmd_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    feeds = parquet_feeds(spark, options.input)
    store = Store(spark, options.store)
    if options.landing:
        report = refresh_from_landing(
            options.landing, feeds("profiles"), store, _build_period(options)
        )
    elif options.archive:
        report = refresh_through_archive(options.input, store, _build_period(options))
    else:
        report = refresh(feeds, store, _build_period(options))
    return 1 if report.failed else 0


def _cmd_load_drops(spark: SparkSession, options: argparse.Namespace) -> int:
    refresh_from_drop_folder(
        options.input, Store(spark, options.store), _build_period(options)
    )
    return 0


def _cmd_import_csv(spark: SparkSession, options: argparse.Namespace) -> int:
    column_report_df = import_folders(Store(spark, options.store), options.input)
    column_report_df.show(column_report_df.count(), truncate=False)
    return 0


def _cmd_flatten(spark: SparkSession, options: argparse.Namespace) -> int:
    flatten_feeds(Store(spark, options.store), options.input)
    return 0


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.follow_clock and not (options.job == "training-load" and options.every):
        raise SystemExit("--follow-clock is only for training-load with --every.")
    feeds = streamed_feeds(spark, options.input, options.files_per_batch)
    store = Store(spark, options.store, options.buckets)
    query = STREAMS[options.job](feeds, store, _build_period(options), options.every)
    if options.follow_clock:
        query.follow(lambda: datetime.now(options.follow_clock).date())
    else:
        query.awaitTermination()
    return 0


def _open_refreshed_store(spark: SparkSession, store_dir: str) -> Store:
    store = Store(spark, store_dir)
    if not get_last_run(store):
        raise SystemExit(f"No refresh has run on {store_dir}.")
    return store


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> int:
    query = QUERIES[options.name]
    query_params = inspect.signature(query).parameters
    query_kwargs = (
        {"period": _build_period(options)} if "period" in query_params else {}
    )
    if options.store:
        if "store" not in query_params:
            raise SystemExit(f"{options.name} takes no store beside its input.")
        query_kwargs["store"] = _open_refreshed_store(spark, options.store)
    result_df = query(spark, options.input, **query_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)
    return 0


def _cmd_report(spark: SparkSession, options: argparse.Namespace) -> int:
    report_days(
        _open_refreshed_store(spark, options.store),
        options.output,
        options.first,
        options.last,
    )
    return 0


def _cmd_unused(spark: SparkSession, options: argparse.Namespace) -> int:
    for folder in Store(spark, options.store).unused_folders():
        print(folder)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    period_parser = argparse.ArgumentParser(add_help=False)
    period_parser.add_argument(
        "--today",
        required=True,
        type=date.fromisoformat,
        help="the last, still unfinished day",
    )
    period_parser.add_argument(
        "--start",
        default=Period.start,
        type=date.fromisoformat,
        help="first day of every feed",
    )
    period_parser.add_argument(
        "--glucose-start",
        default=Period.glucose_start,
        type=date.fromisoformat,
        help="first glucose day",
    )
    common_parser = argparse.ArgumentParser(add_help=False, parents=[period_parser])
    common_parser.add_argument(
        "--input", required=True, help="folder with one <feed>.parquet per raw feed"
    )

    parser = argparse.ArgumentParser(prog="vitals", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    subparser = subparsers.add_parser(
        "refresh",
        parents=[common_parser],
        help="fill or update a store; exits 1 if a feed failed",
    )
    subparser.add_argument("--store", required=True, help="folder of the stored tables")
    source_group = subparser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--landing",
        help="read downloaded JSON and CSV files from here; only profiles from --input",
    )
    source_group.add_argument(
        "--archive",
        action="store_true",
        help="archive new raw files, and fetch only recent days",
    )
    subparser.set_defaults(run=_cmd_refresh)

    for name, handler, parents, command_help, input_help in [
        (
            "load-drops",
            _cmd_load_drops,
            [period_parser],
            "load new and changed glucose exports",
            "folder of CSV exports",
        ),
        (
            "import-csv",
            _cmd_import_csv,
            [],
            "import CSV files and infer their types",
            "folder with a subfolder per table",
        ),
        (
            "flatten",
            _cmd_flatten,
            [],
            "store and report every field of JSON lines",
            "folder with a subfolder per feed",
        ),
    ]:
        subparser = subparsers.add_parser(name, parents=parents, help=command_help)
        subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument(
            "--store", required=True, help="folder of the stored tables"
        )
        subparser.set_defaults(run=handler)

    subparser = subparsers.add_parser(
        "stream", parents=[common_parser], help="keep a table current as files land"
    )
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument(
        "--store",
        required=True,
        help="folder of the stored tables and their checkpoints",
    )
    subparser.add_argument(
        "--every", help="interval such as '5 minutes'; by default, catch up and stop"
    )
    subparser.add_argument(
        "--files-per-batch", type=int, help="most files of a feed in one micro-batch"
    )
    subparser.add_argument(
        "--buckets",
        type=int,
        help="buckets of a new store; by default, the shuffle partitions",
    )
    subparser.add_argument(
        "--follow-clock",
        type=_parse_timezone,
        metavar="ZONE",
        help="training-load: add each day as it begins",
    )
    subparser.set_defaults(run=_cmd_stream)

    subparser = subparsers.add_parser(
        "query",
        parents=[common_parser],
        help="run a query; reports also take a store as --input",
    )
    subparser.add_argument("name", choices=QUERIES, metavar="name")
    subparser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default, show the first rows",
    )
    subparser.add_argument(
        "--store",
        help="for studies and drift audits: take the cleaned tables from this store",
    )
    subparser.set_defaults(run=_cmd_query)

    subparser = subparsers.add_parser(
        "report",
        help="write the charts, curves and meals of a day or range from a store",
    )
    subparser.add_argument("--store", required=True, help="folder of the stored tables")
    subparser.add_argument(
        "--first", type=date.fromisoformat, help="first day; by default, no limit"
    )
    subparser.add_argument(
        "--last", type=date.fromisoformat, help="last day; by default, no limit"
    )
    subparser.add_argument(
        "--output", required=True, help="new folder for the report's Parquet tables"
    )
    subparser.set_defaults(run=_cmd_report)

    subparser = subparsers.add_parser(
        "unused", help="list a store's superseded folders, for housekeeping"
    )
    subparser.add_argument("--store", required=True, help="folder of the stored tables")
    subparser.set_defaults(run=_cmd_unused)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vitals").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session_builder().getOrCreate()
    return options.run(spark, options)
