"""Investor positions and returns, computed from cleaned transactions priced at the transaction date's NAV.

A *position* is one investor's holding in one scheme. ``navs`` may be observed or forward-filled. Except in
``transaction_units``, transactions dated outside their scheme's NAV history are excluded. Fees and taxes are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numbers import exact_sum, round_half_away, rounded_sum
from fundloom.operators.cash_flows import growth_factor
from fundloom.operators.joins import join_without_broadcast, join_summary
from fundloom.operators.lots import match_lots_fifo
from fundloom.operators.series import cumulative_frame, unbounded_frame
from fundloom.operators.sizing import repartition_by_keys, estimate_num_partitions
from fundloom.plans.flows import amount_for_types, signed_amount, transaction_month
from fundloom.warehouse.cleaning import filled_navs
from fundloom.warehouse.schema import LUMPSUM, REDEMPTION, SIP

POSITION_KEYS = ("investor_id", "amfi_code")
SCHEME_DAY_KEYS = ["amfi_code", "transaction_date"]
UNIT_DECIMALS = 6


def _daily_prices(navs: DataFrame) -> DataFrame:
    """Return the ``nav`` per scheme and day, with the scheme's latest date and NAV as ``valued_on`` and ``last_nav``.

    Including these two columns avoids a second join on the scheme alone, where a popular scheme would be a hot key.
    """
    history_window = unbounded_frame(Window.partitionBy("amfi_code").orderBy("date"))
    latest_cols = {
        "valued_on": F.last("date").over(history_window),
        "last_nav": F.last("nav").over(history_window),
    }
    return filled_navs(navs.withColumns(latest_cols)).withColumnRenamed(
        "date", "transaction_date"
    )


def _aggregate_daily_with_prices(
    transactions: DataFrame, navs: DataFrame, **amounts: Column
) -> DataFrame:
    """Sum the given amounts per position and day, and join that day's prices."""
    sum_exprs = [exact_sum(amount).alias(name) for name, amount in amounts.items()]
    daily_totals = transactions.groupBy(*POSITION_KEYS, "transaction_date").agg(
        *sum_exprs
    )
    return join_without_broadcast(daily_totals, _daily_prices(navs), SCHEME_DAY_KEYS)


def _valuation_aggregates(net_amount: Column) -> list[Column]:
    """Build the ``net_units``, ``valued_on`` and ``value_inr`` aggregates over a position's priced rows."""
    net_units = F.round(F.sum(net_amount / F.col("nav")), UNIT_DECIMALS)
    value = net_units * F.max("last_nav")
    return [
        net_units.alias("net_units"),
        F.max("valued_on").alias("valued_on"),
        value.alias("value_inr"),
    ]


def transaction_units(transactions: DataFrame, navs: DataFrame) -> DataFrame:
    """Return each transaction with its day's NAV and units (negative for sales). Both are null if no NAV matches."""
    output_cols = [
        "investor_id",
        "transaction_date",
        "amfi_code",
        "transaction_type",
        "amount_inr",
        "nav",
    ]
    priced = join_without_broadcast(
        transactions, _daily_prices(navs), SCHEME_DAY_KEYS, "left"
    )
    return priced.select(*output_cols, (signed_amount() / F.col("nav")).alias("units"))


def valued_positions(transactions: DataFrame, navs: DataFrame) -> DataFrame:
    """Return each position's purchases, redemptions and net units, valued at the scheme's latest NAV.

    Units are negative where the records show more sold than bought.
    """
    join_inputs, num_partitions = [transactions, _daily_prices(navs)], max(
        estimate_num_partitions(transactions), estimate_num_partitions(navs)
    )
    # AQE cannot split a skewed day after an explicit repartition, so repartition only if the session default is too low.
    if num_partitions > int(
        transactions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        join_inputs = [
            repartition_by_keys(df, *SCHEME_DAY_KEYS, tasks=num_partitions)
            for df in join_inputs
        ]
    by_position = join_without_broadcast(*join_inputs, SCHEME_DAY_KEYS).groupBy(
        *POSITION_KEYS
    )
    return by_position.agg(
        rounded_sum(amount_for_types(SIP, LUMPSUM)).alias("purchased_inr"),
        rounded_sum(amount_for_types(REDEMPTION)).alias("redeemed_inr"),
        *_valuation_aggregates(signed_amount()),
    )


def realised_gains(transactions: DataFrame, navs: DataFrame) -> DataFrame:
    """Compute the realised gain per position and redemption date using FIFO lot matching."""
    daily_amounts = _aggregate_daily_with_prices(
        transactions,
        navs,
        bought=amount_for_types(SIP, LUMPSUM),
        sold=amount_for_types(REDEMPTION),
    )
    daily_units = daily_amounts.withColumns(
        {name: F.col(name) / F.col("nav") for name in ("bought", "sold")}
    )
    sales = match_lots_fifo(
        daily_units,
        POSITION_KEYS,
        "transaction_date",
        bought="bought",
        sold="sold",
        price="nav",
    )
    return sales.select(
        *POSITION_KEYS,
        F.col("transaction_date").alias("redemption_date"),
        F.round("sold", UNIT_DECIMALS).alias("redeemed_units"),
        F.round("matched", UNIT_DECIMALS).alias("matched_units"),
        F.round("cost", 2).alias("cost_inr"),
        F.round(F.col("matched") * F.col("nav") - F.col("cost"), 2).alias("gain_inr"),
    )


def position_xirr(transactions: DataFrame, navs: DataFrame) -> DataFrame:
    """Compute each position's money-weighted annual return (XIRR) as a ``growth_factor``: 1.08 means 8% a year.

    Remaining units are treated as sold at the scheme's latest NAV. Positions with negative units are excluded. Cash
    flows are netted per day first, which bounds each position's collected array by the number of calendar days.
    """
    cash_flow = F.struct(
        F.col("transaction_date").alias("day"), (-F.col("paid_in")).alias("amount")
    )
    positions = (
        _aggregate_daily_with_prices(transactions, navs, paid_in=signed_amount())
        .groupBy(*POSITION_KEYS)
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.collect_list(cash_flow).alias("flows"),
            *_valuation_aggregates(F.col("paid_in")),
        )
        .filter(F.col("net_units") >= 0)
    )
    terminal_flow = F.struct(
        F.col("valued_on").alias("day"), F.col("value_inr").alias("amount")
    )
    annual_factor = growth_factor(F.array_append("flows", terminal_flow))
    return positions.select(
        *POSITION_KEYS, "first_date", annual_factor.alias("growth_factor")
    )


def assets_rollforward(transactions: DataFrame, navs: DataFrame) -> DataFrame:
    """Compute each scheme's month-end assets and folio count, splitting the asset change into flows and market gain.

    A scheme has a row for every month from its first transaction to its last NAV. A folio is a position with positive
    units. The folio count is a running sum of opens and closes, which avoids expanding positions to every month.
    """
    inflow = F.col("inflow")
    outflow = F.col("outflow")
    units = F.col("units")
    amounts = {
        "inflow": amount_for_types(SIP, LUMPSUM),
        "outflow": amount_for_types(REDEMPTION),
        "units": signed_amount() / F.col("nav"),
    }
    sum_exprs = [
        exact_sum(inflow).alias("inflow"),
        exact_sum(outflow).alias("outflow"),
        F.sum(units).alias("units"),
    ]
    priced = join_without_broadcast(
        transactions, _daily_prices(navs), SCHEME_DAY_KEYS
    ).withColumns(amounts)
    position_window = Window.partitionBy(*POSITION_KEYS).orderBy("month")
    is_open = (
        F.round(F.sum(units).over(cumulative_frame(position_window)), UNIT_DECIMALS) > 0
    ).cast("int")
    monthly_flows = (
        priced.groupBy(*POSITION_KEYS, transaction_month())
        .agg(*sum_exprs)
        .withColumn("is_open", is_open)
        .withColumn(
            "opened",
            F.col("is_open") - F.lag("is_open", default=0).over(position_window),
        )
        .groupBy("amfi_code", "month")
        .agg(*sum_exprs, F.sum("opened").alias("opened"))
    )

    valued_on = F.least(F.last_day("transaction_date"), "valued_on")
    month_end_navs = _daily_prices(navs).filter(F.col("transaction_date") == valued_on)
    month_end_navs = month_end_navs.select(
        "amfi_code", transaction_month(), valued_on.alias("valued_on"), "nav"
    )
    scheme_window = Window.partitionBy("amfi_code").orderBy("month")
    rollforward = (
        join_without_broadcast(
            month_end_navs, monthly_flows, ["amfi_code", "month"], "left"
        )
        .withColumn(
            "closing", F.sum(units).over(cumulative_frame(scheme_window)) * F.col("nav")
        )
        .withColumn(
            "folio_count", F.sum("opened").over(cumulative_frame(scheme_window))
        )
        .filter(F.col("closing").isNotNull())
        .withColumn("opening", F.lag("closing", default=0.0).over(scheme_window))
        .fillna(0.0, ["inflow", "outflow"])
        .withColumn(
            "market_gain", F.col("closing") - F.col("opening") - inflow + outflow
        )
    )
    amount_cols = ("opening", "inflow", "outflow", "market_gain", "closing")
    rounded_amounts = [
        round_half_away(F.col(name)).alias(f"{name}_inr") for name in amount_cols
    ]
    return rollforward.select(
        "amfi_code", "month", "valued_on", *rounded_amounts, "folio_count"
    )


def sector_exposure(positions: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute each investor's look-through sector exposure from ``valued_positions`` and the latest portfolios.

    Holdings are pre-aggregated to sector weights, so the join fans out per sector instead of per stock.
    """
    sector_weights = (
        holdings.groupBy("amfi_code", "portfolio_date", "sector")
        .agg(
            F.sum(F.when(F.col("weight_pct") > 0, F.col("weight_pct"))).alias(
                "weight_pct"
            )
        )
        .withColumn(
            "latest", F.max("portfolio_date").over(Window.partitionBy("amfi_code"))
        )
        .filter(
            (F.col("portfolio_date") == F.col("latest"))
            & F.col("weight_pct").isNotNull()
        )
    )
    contributions = join_summary(
        positions.filter(F.col("value_inr") > 0), sector_weights, ["amfi_code"]
    ).select(
        "investor_id",
        "sector",
        (F.col("value_inr") * F.col("weight_pct") / 100).alias("exposure_inr"),
    )
    by_sector = repartition_by_keys(contributions, "investor_id").groupBy(
        "investor_id", "sector"
    )
    exposures = by_sector.agg(
        F.sum("exposure_inr").alias("exposure_inr"), F.count("*").alias("scheme_count")
    )
    investor_total = F.sum("exposure_inr").over(Window.partitionBy("investor_id"))
    return exposures.withColumn(
        "share_pct", F.try_divide(F.col("exposure_inr") * 100, investor_total)
    )
