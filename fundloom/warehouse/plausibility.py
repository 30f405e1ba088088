"""Outlier checks for values that pass validation and are loaded, but need manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The minimum and maximum expense ratio, in percent, that a scheme normally charges.
EXPECTED_EXPENSE_RATIO_RANGE = (0.1, 2.5)


def expense_ratio_outliers(
    performance_df: DataFrame,
    expected_range: tuple[float, float] = EXPECTED_EXPENSE_RATIO_RANGE,
) -> DataFrame:
    """Return the cleaned vendor rows whose expense ratio is strictly outside the expected range."""
    outliers_df = performance_df.filter(
        ~F.col("expense_ratio_pct").between(*expected_range)
    )
    return outliers_df.select("amfi_code", "scheme_name", "expense_ratio_pct")
