"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.dates import date_parts

# Default start and end dates of the date dimension, inclusive.
CALENDAR_SPAN = (date(2022, 1, 1), date(2026, 12, 31))


def build_date_dimension(
    spark: SparkSession, date_range: tuple[date, date] = CALENDAR_SPAN
) -> DataFrame:
    """Return one row per date in the inclusive range, with its calendar attributes."""
    start_date, end_date = date_range
    offsets_df = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    dates_df = offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date")
    )
    return dates_df.withColumns(date_parts(F.col("date")))


def with_daily_activity(
    calendar_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Add the transaction count for each calendar date as ``txn_count``."""
    counts_df = transactions_df.groupBy(F.col("transaction_date").alias("date")).agg(
        F.count("*").alias("txn_count")
    )
    return calendar_df.join(counts_df, "date", "left").fillna({"txn_count": 0})
