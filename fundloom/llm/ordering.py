"""Global prefix sums and exact quantiles, computed without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from fundloom.llm.corpus import unique_column_name, workspace
from fundloom.sources.parquet import stage


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], amounts: Mapping[str, Column], path: str
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum column for each integer amount, and return the DataFrame and the grand totals.

    ``order_by`` must uniquely identify each row. The data is range-partitioned and staged at ``path``, which the result
    reads from. Only one row of sums per shuffle partition is collected to the driver.
    """
    partition_col = unique_column_name(df, "part")
    partitioned = stage(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        ),
        path,
    )
    sums = (
        partitioned.groupBy(partition_col)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .collect()
    )
    partition_sums = {row[partition_col]: row for row in sums}
    partition_ids = range(max(partition_sums, default=0) + 1)
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    columns, totals = {}, {}
    for name, amount in amounts.items():
        *offsets, totals[name] = accumulate(
            (
                partition_sums[i][name] if i in partition_sums else 0
                for i in partition_ids
            ),
            initial=0,
        )
        columns[name] = (
            F.lit(offsets).cast("array<long>")[F.col(partition_col)]
            + F.sum(amount).over(window)
            - amount
        )
    return partitioned.withColumns(columns).drop(partition_col), totals


def weighted_bucket(
    prefix_sum: Column, weight: Column, total: int, num_buckets: int
) -> Column:
    """Split ``total`` into equal-width buckets and return the index of the one containing ``prefix_sum + weight / 2``."""
    doubled_midpoint = (2 * prefix_sum + weight).cast("decimal(20,0)")
    return F.least(
        F.call_function(
            "div", doubled_midpoint * num_buckets, F.lit(2 * max(total, 1))
        ),
        F.lit(num_buckets - 1),
    ).cast("int")


def quantile_bucket(df: DataFrame, column: str, num_buckets: int) -> Column:
    """Build an expression that maps any sortable column to ``num_buckets`` ordered buckets with similar row counts.

    Boundaries are derived from exact value counts. Equal values share a bucket, and nulls go to bucket 0.
    """
    counts = (
        df.groupBy(F.col(column).alias("value"))
        .count()
        .filter(F.col("value").isNotNull())
    )
    with workspace(df.sparkSession, "quantiles") as staging_dir:
        ranked, totals = with_prefix_sums(
            counts, ["value"], {"before": F.col("count")}, f"{staging_dir}/counts"
        )
        bucket = weighted_bucket(
            F.col("before"), F.col("count"), totals["before"], num_buckets
        )
        lower_bounds = sorted(
            ranked.groupBy(bucket.alias("cell"))
            .agg(F.min("value").alias("value"))
            .collect()
        )
    position = _count_at_most(
        [row.value for row in lower_bounds],
        F.col(column),
        counts.schema["value"].dataType,
    )
    return F.lit([0, *(row.cell for row in lower_bounds)])[position]


def _count_at_most(
    sorted_bounds: Sequence, value: Column, data_type: DataType
) -> Column:
    """Count the bounds less than or equal to ``value`` using binary search."""
    bounds = F.array(*map(_literal, sorted_bounds)).cast(ArrayType(data_type))
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(sorted_bounds).bit_length() + 1))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(bounds, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )


def _literal(value: object) -> Column:
    if isinstance(value, Row):
        return F.struct(
            *(_literal(field).alias(name) for name, field in value.asDict().items())
        )
    return F.lit(value)
