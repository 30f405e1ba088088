"""FIFO matching of sales to purchase lots, using cumulative sums instead of a queue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.operators.series import cumulative_frame


def match_lots_fifo(
    daily_trades: DataFrame,
    account_keys: Sequence[str],
    date_col: str,
    bought: str,
    sold: str,
    price: str,
) -> DataFrame:
    """Return the units ``matched`` to earlier purchases and their ``cost`` basis for each day with a sale.

    ``daily_trades`` has one row per account and date, with the units bought and sold at that day's price. Purchases
    are applied before same-day sales. Oversold units stay unmatched and never consume later purchases.

    Each lot covers a range of offsets in the cumulative units purchased. Sales consume units from offset 0, so the
    offset after a sale is the cumulative units sold minus the running maximum shortfall. The cumulative cost at an
    offset is derived from the lot that contains it, and a sale's cost is the increase since the previous sale.
    Sorting purchases and sales together by offset finds those lots without a join.
    """
    date_window = Window.partitionBy(*account_keys).orderBy(date_col)
    cumulative = cumulative_frame(date_window)
    preceding = date_window.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    running_totals = daily_trades.withColumns(
        {
            "_start": F.coalesce(F.sum(bought).over(preceding), zero),
            "_spent": F.coalesce(
                F.sum(F.col(bought) * F.col(price)).over(preceding), zero
            ),
            "_sold": F.sum(sold).over(cumulative),
        }
    )
    shortfall = F.greatest(
        F.max(F.col("_sold") - F.col("_start") - F.col(bought)).over(cumulative), zero
    )
    with_consumed = running_totals.withColumn("_consumed", F.col("_sold") - shortfall)

    is_sale = F.col("_is_sale")
    events = with_consumed.withColumn(
        "_is_sale", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    with_offsets = events.filter(
        F.when(is_sale, F.col(sold)).otherwise(F.col(bought)) > 0
    ).withColumn(
        "_point", F.when(is_sale, F.col("_consumed")).otherwise(F.col("_start"))
    )
    offset_window = cumulative_frame(
        Window.partitionBy(*account_keys).orderBy("_point", "_is_sale", date_col)
    )

    def get_lot_value(name: str) -> Column:
        return F.last(F.when(~is_sale, F.col(name)), ignorenulls=True).over(
            offset_window
        )

    cumulative_cost = get_lot_value("_spent") + (
        F.col("_point") - get_lot_value("_start")
    ) * get_lot_value(price)
    sales = with_offsets.withColumn("_cost", F.coalesce(cumulative_cost, zero)).filter(
        is_sale
    )

    def diff_from_last_sale(name: str) -> Column:
        return F.col(name) - F.lag(name, 1, 0.0).over(date_window)

    matched = diff_from_last_sale("_point").alias("matched")
    cost = diff_from_last_sale("_cost").alias("cost")
    return sales.select(*account_keys, date_col, sold, price, matched, cost)
