"""Price service jobs that run on the requests and recorded replies in a delivery directory.

Jobs that write output use a new scratch path in the shared directory and return the data they wrote.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.feed import nav_files, replies
from fundloom.feed.price_store import PriceStore
from fundloom.sources import scratch
from fundloom.sources.datasets import NAV_REPLIES, NAV_REQUESTS
from fundloom.sources.delivery import Delivery
from fundloom.warehouse.zones import RawZone


def _read_requests_and_replies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    delivery = Delivery(spark, data_dir)
    return delivery.read(NAV_REQUESTS), delivery.read(NAV_REPLIES)


def _iter_runs(replies_df: DataFrame) -> Iterator[DataFrame]:
    """Yield the replies of each run, oldest first."""
    for run_date in replies_df.agg(F.sort_array(F.collect_set("run_date"))).first()[0]:
        yield replies_df.filter(F.col("run_date") == run_date)


def nav_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for every requested scheme and run whether it was fetched, empty or failed."""
    return replies.fetch_status(*_read_requests_and_replies(spark, data_dir))


def scheme_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest run returned the expected scheme name for each code."""
    requests_df, replies_df = _read_requests_and_replies(spark, data_dir)
    return replies.check_names(requests_df, replies.filter_latest_run(replies_df))


def nav_fetch_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest run as one CSV per scheme plus a combined one, and return the combined records."""
    requests_df, replies_df = _read_requests_and_replies(spark, data_dir)
    output_dir = scratch.new_scratch_path(spark, "nav-files")
    nav_files.fetch_to_files(
        requests_df,
        nav_files.replay_source(replies.filter_latest_run(replies_df)),
        output_dir,
    )
    return nav_files.read_combined(spark, output_dir)


def nav_files_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all runs in order into one directory of per-scheme files, and summarise the resulting files."""
    requests_df, replies_df = _read_requests_and_replies(spark, data_dir)
    output_dir = scratch.new_scratch_path(spark, "nav-files")
    for run_df in _iter_runs(replies_df):
        nav_files.fetch_to_files(
            requests_df, nav_files.replay_source(run_df), output_dir
        )
    return nav_files.summarise_scheme_files(spark, output_dir)


def nav_upsert_fetched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered NAVs, upsert all runs in order, and return each NAV with its change type."""
    requests_df, replies_df = _read_requests_and_replies(spark, data_dir)
    store = PriceStore(spark, scratch.new_scratch_path(spark, "price-store"))
    store.start_from(RawZone(spark, data_dir).observed_navs())
    for run_df in _iter_runs(replies_df):
        store.upsert_run(requests_df, run_df)
    return store.read()
