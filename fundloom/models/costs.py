"""Regression of scheme returns on expense ratios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.numbers import parse_number, has_multiple_values
from fundloom.operators.grouping import drop_nulls
from fundloom.warehouse.plausibility import EXPECTED_EXPENSE_RATIO_RANGE

MIN_SCHEMES = 3


def expense_return_fit(raw_performance: DataFrame) -> DataFrame:
    """Fit a least-squares regression of three-year return on expense ratio for each category.

    Takes the raw vendor rows because cleaning replaces unparseable returns with 0, which would bias the fit.
    Out-of-range expense ratios are excluded for the same reason.
    """
    expense_ratio = F.col("expense_ratio_pct")
    return_3yr = F.col("gain")
    in_range_df = raw_performance.filter(
        expense_ratio.between(*EXPECTED_EXPENSE_RATIO_RANGE)
    )
    valid_df = drop_nulls(
        in_range_df.withColumn("gain", parse_number(F.col("return_3yr_pct"))),
        ["category", "gain"],
    )
    can_fit = (F.count("*") >= MIN_SCHEMES) & has_multiple_values(expense_ratio)
    return valid_df.groupBy("category").agg(
        F.count("*").alias("scheme_count"),
        F.when(can_fit, F.regr_slope(return_3yr, expense_ratio)).alias("slope"),
        F.when(can_fit, F.regr_intercept(return_3yr, expense_ratio)).alias("intercept"),
        F.when(
            can_fit & has_multiple_values(return_3yr),
            F.regr_r2(return_3yr, expense_ratio),
        ).alias("r_squared"),
    )
