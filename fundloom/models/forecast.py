"""Forecasts of each scheme's monthly SIP inflow.

One autoregression per horizon is pooled over all schemes: the change from the latest month is a linear function of
the last three months. It is trained on all months up to the cut-off. Pooling allows forecasts for schemes with a short
history. With no training data, the model falls back to a naive forecast that repeats the latest month.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import month_number, month_start
from fundloom.plans.flows import monthly_sip_inflows
from fundloom.sources import scratch

# Default last month of data available to the forecast.
CUTOFF_MONTH = date(2025, 9, 1)
LAGS = 3


def scheme_sip_forecast(
    transactions: DataFrame, cutoff_month: date = CUTOFF_MONTH, horizon: int = 3
) -> DataFrame:
    """Return ``horizon`` months of forecast and actual inflows for each scheme with SIP inflow in the cut-off month."""
    cutoff = month_number(F.lit(cutoff_month))
    month = month_number(F.col("month"))
    # A scheme's full history fits in one row because it has only one entry per month.
    history_df = scratch.checkpoint(
        monthly_sip_inflows(transactions)
        .groupBy("amfi_code")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month, "sip_inflow_inr"))).alias(
                "inflows"
            ),
            F.min(month).alias("first_month"),
        )
    )
    horizons_df = history_df.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    weights = F.element_at(F.lit(_fit(horizons_df, cutoff, horizon)), F.col("ahead"))
    inflows = _recent_inflows(cutoff)
    forecast = inflows[0] + sum(
        weights[lag] * inflow for lag, inflow in enumerate(inflows)
    )
    return horizons_df.filter(F.map_contains_key("inflows", cutoff)).select(
        "amfi_code",
        F.add_months(month_start(F.lit(cutoff_month)), F.col("ahead")).alias("month"),
        _inflow(cutoff + F.col("ahead")).alias("actual_inr"),
        F.round(F.greatest(forecast, F.lit(0.0)), 2).alias("forecast_inr"),
    )


def _inflow(month: Column) -> Column:
    return F.coalesce(F.try_element_at("inflows", month), F.lit(0.0))


def _recent_inflows(origin: Column) -> list[Column]:
    """Return lagged inflows from the origin month backwards, clamping lags to the scheme's first month."""
    return [_inflow(F.greatest(origin - lag, "first_month")) for lag in range(LAGS)]


def _fit(horizons_df: DataFrame, cutoff: Column, horizon: int) -> list[list[float]]:
    """Fit weighted least squares per horizon, aggregating the normal equations (12 values each) in Spark."""
    origin, ahead = F.col("origin"), F.col("ahead")
    examples = horizons_df.withColumn(
        "origin", F.explode(F.map_keys("inflows"))
    ).filter(origin + ahead <= cutoff)
    inflows = _recent_inflows(origin)
    training_df = examples.filter(_inflow(origin) > 0).select(
        "ahead", *inflows, _inflow(origin + ahead) - inflows[0]
    )
    col_names = [*[f"lag_{lag}" for lag in range(LAGS)], "change"]
    lags = [F.col(name) for name in col_names[:LAGS]]
    # An inflow is a sum of independent instalments, so its variance grows with its level.
    level = sum(lags)
    equations = F.array(
        *[
            F.array(*[F.sum(lag * F.col(name) / level) for name in col_names])
            for lag in lags
        ]
    )
    systems = dict(
        training_df.toDF("ahead", *col_names).groupBy("ahead").agg(equations).collect()
    )

    def solve(system: np.ndarray) -> list[float]:
        return (
            np.linalg.lstsq(system[:, :LAGS], system[:, LAGS], rcond=1e-9)[0]
            .round(6)
            .tolist()
        )

    return [
        solve(np.array(systems.get(step, np.zeros((LAGS, LAGS + 1)))))
        for step in range(1, horizon + 1)
    ]
