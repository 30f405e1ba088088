"""Consecutive surrogate ids without a shuffle or a sort."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.sources.parquet import literal_table

# Each file offset takes about 100 bytes. Above this many files, use a shuffle join instead of a broadcast.
MAX_BROADCAST_FILES = 1_000_000


def with_consecutive_ids(
    df: DataFrame, name: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Prepend a column of consecutive ids starting at ``after + 1``. Return the DataFrame and the last id assigned.

    ``df`` must contain all rows of the Parquet files in one directory. Each id is the row's index in its file plus the
    row count of all preceding files. Both depend only on the files, so ids are stable when a task is retried after
    an executor failure, which ids based on partition numbers do not guarantee.
    """
    with_metadata = df.withColumns(
        {"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}
    )
    row_counts = dict(sorted(with_metadata.groupBy("_file").count().collect()))
    *base_ids, last_id = accumulate(row_counts.values(), initial=after)
    offsets = literal_table(
        df.sparkSession,
        zip(row_counts, base_ids, strict=True),
        "_file string, _before bigint",
    )
    if len(row_counts) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    row_id = F.col("_before") + F.col("_row") + 1
    return (
        with_metadata.join(offsets, "_file").select(row_id.alias(name), *df.columns),
        last_id,
    )
