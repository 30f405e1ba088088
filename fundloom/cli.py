"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.catalog import QUERIES
from fundloom.feed import nav_files, replies
from fundloom.feed.client import HttpTransport, PriceService
from fundloom.feed.price_store import PriceStore
from fundloom.feed.queries import scheme_name_check
from fundloom.plans import runs
from fundloom.quality.report import write_quality_report
from fundloom.session import build_session
from fundloom.sources import csv, files
from fundloom.sources.datasets import NAV_REQUESTS
from fundloom.sources.delivery import DateLayouts, Delivery
from fundloom.sources.parquet import save
from fundloom.streaming.job import FileSource
from fundloom.streaming.prices import LatestNav, NavFill, PriceStream
from fundloom.streaming.transactions import DailySchemeFlows, TransactionLoad
from fundloom.warehouse.calendar import CALENDAR_SPAN
from fundloom.warehouse.control_totals import table_totals
from fundloom.warehouse.incremental import append_delivery
from fundloom.warehouse.load import full_refresh
from fundloom.warehouse.schema import DELIVERED_TABLES
from fundloom.warehouse.zones import RawZone, Warehouse

STREAM_JOBS = {
    "transactions": TransactionLoad,
    "daily-flows": DailySchemeFlows,
    "nav-fill": NavFill,
    "latest-nav": LatestNav,
}
TABLES_BY_NAME = {table.name: table for table in DELIVERED_TABLES}
PREVIEW_ROWS = 40

Handler = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fundloom").setLevel(logging.INFO)
    return options.handler(build_session(options.master), options) or 0


def _output_result(df: DataFrame, output: str | None = None) -> None:
    if not output:
        df.show(PREVIEW_ROWS, truncate=False)
    elif files.exists(df.sparkSession, output):
        raise FileExistsError(f"{output} exists already")
    elif output.endswith(".csv"):
        csv.write(df, output)
    else:
        save(df, output)


def _date_layouts(options: argparse.Namespace) -> DateLayouts:
    return {dataset: layouts.split(",") for dataset, layouts in options.date_layouts}


def _handle_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild the warehouse and the processed CSV from a delivery; fails if their row counts do not match."""
    zone_dirs = options.raw, options.processed, options.warehouse
    counts_df = full_refresh(
        spark, *zone_dirs, tuple(options.calendar), _date_layouts(options)
    )
    _output_result(counts_df)
    return 0 if counts_df.filter(F.col("status") != "MATCH").isEmpty() else 1


def _handle_append(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean one dataset of a delivery and append it to its table, unless the batch is already loaded."""
    raw_zone = RawZone(spark, options.raw, _date_layouts(options))
    append_delivery(
        raw_zone,
        Warehouse(spark, options.warehouse),
        options.batch,
        [TABLES_BY_NAME[options.table]],
    )


def _add(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append an incremental delivery's five dated datasets, unless the batch is already loaded, and show the totals."""
    warehouse = Warehouse(spark, options.warehouse)
    append_delivery(
        RawZone(spark, options.raw, _date_layouts(options)), warehouse, options.batch
    )
    _output_result(table_totals(warehouse))


def _handle_quality(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the data-quality report for a CSV delivery."""
    name_checks_df = scheme_name_check(spark, options.feed) if options.feed else None
    _output_result(
        write_quality_report(spark, options.raw, options.report, name_checks_df)
    )


def _handle_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save the ten standard reports from the warehouse."""
    _output_result(runs.run_reports(spark, options.warehouse, options.output))


def _handle_explore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save the sixteen exploratory analyses from the processed CSV."""
    _output_result(runs.run_exploration(spark, options.processed, options.output))


def _handle_fetch(spark: SparkSession, options: argparse.Namespace) -> int:
    """Download the NAV histories listed in a delivery's nav_requests; fails if none could be fetched."""
    requests_df = Delivery(spark, options.raw).read(NAV_REQUESTS)
    now = datetime.now(UTC)
    service = PriceService(HttpTransport(options.url), tasks=options.tasks)
    replies_df = service.fetch(
        requests_df, now.date(), f"{options.output}/replies/{now:%Y%m%dT%H%M%S%f}"
    )
    scheme_count = nav_files.fetch_to_files(
        requests_df, nav_files.replay_source(replies_df), options.output
    )
    if options.price_store:
        store = PriceStore(spark, options.price_store)
        if not store.exists():
            store.start_from(RawZone(spark, options.raw).observed_navs())
        store.upsert_run(requests_df, replies_df)
    _output_result(
        replies.fetch_status(requests_df, replies_df).groupBy("status").count()
    )
    return 0 if scheme_count else 1


def _handle_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from files arriving in a directory."""
    job_class = STREAM_JOBS[options.job]
    job_kwargs = (
        {"scheme_buckets": options.scheme_buckets}
        if issubclass(job_class, PriceStream)
        else {}
    )
    job = job_class(spark, options.target, **job_kwargs)
    job.start(
        FileSource(options.inbox, options.format, options.files_per_batch),
        options.every,
    ).awaitTermination()


def _handle_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the listed queries on a delivery. Nearly all analyses and models also accept a warehouse."""
    _output_result(QUERIES[options.name](spark, options.folder), options.output)


def _handle_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the warehouse tables."""
    Warehouse(spark, options.warehouse).register_views()
    _output_result(spark.sql(options.statement), options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundloom", description="Mutual-fund warehouse and analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Handler, /, *positionals: str, **choices: dict
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for positional in positionals:
            subparser.add_argument(
                positional, metavar=positional.upper(), choices=choices.get(positional)
            )
        return subparser

    refresh = add_command("refresh", _handle_refresh, "raw", "processed", "warehouse")
    refresh.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=CALENDAR_SPAN,
        metavar=("FIRST_DAY", "LAST_DAY"),
    )
    append = add_command(
        "append",
        _handle_append,
        "table",
        "batch",
        "raw",
        "warehouse",
        table=TABLES_BY_NAME,
    )
    for load_parser in (
        refresh,
        append,
        add_command("add", _add, "batch", "raw", "warehouse"),
    ):
        load_parser.add_argument(
            "--date-layouts",
            nargs=2,
            action="append",
            default=[],
            metavar=("DATASET", "LAYOUTS"),
            help="how a dataset writes its days, such as: nav_history YYYY-MM-DD,DD/MM/YYYY",
        )
    quality = add_command("quality", _handle_quality, "raw", "report")
    quality.add_argument(
        "--feed",
        help="folder with nav_requests and nav_replies, to check scheme names as well",
    )
    add_command("reports", _handle_reports, "warehouse", "output")
    add_command("explore", _handle_explore, "processed", "output")

    fetch = add_command("fetch", _handle_fetch, "raw", "output")
    fetch.add_argument(
        "--url",
        required=True,
        help="address of one scheme's history, with {scheme_code} in it",
    )
    fetch.add_argument(
        "--tasks",
        type=int,
        default=PriceService.tasks,
        help="Spark tasks that fetch at once",
    )
    fetch.add_argument(
        "--price-store", help="also merge the prices into the store at this path"
    )

    stream = add_command(
        "stream", _handle_stream, "job", "inbox", "target", job=STREAM_JOBS
    )
    stream.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--scheme-buckets",
        type=int,
        default=PriceStream.scheme_buckets,
        help="parts of a new table of prices",
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query = add_command("query", _handle_query, "name", "folder", name=QUERIES)
    sql = add_command("sql", _handle_sql, "warehouse", "statement")
    for read_parser in (query, sql):
        read_parser.add_argument(
            "--output",
            help="new path for the whole result: CSV if it ends in .csv, else Parquet",
        )
    return parser
