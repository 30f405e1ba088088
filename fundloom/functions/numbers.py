"""Numeric column expressions: parsing, filtering NaN and infinity, and decimal-exact aggregation.

Monetary amounts arrive as doubles. Summing doubles depends on row order and can round ties the wrong way, while
casting every row to a decimal is slow and fails on very large values. These aggregates sum whole minor units
instead (paise, for two decimals), which doubles represent exactly up to 2**53. Fractions of a minor unit are
summed separately, so nothing is truncated.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
NUMBER_PATTERN = rf"{DECIMAL_PATTERN}|[+-]?Infinity"

# Guard digits used when rounding. Anything beyond them is treated as floating-point error.
_TRUSTED_DIGITS = 7


def is_finite(number: Column) -> Column:
    """Return false for NaN and +/-infinity. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(number) < math.inf


def finite(number: Column) -> Column:
    """Replace NaN and +/-infinity with null."""
    return F.when(is_finite(number), number)


def is_positive(number: Column) -> Column:
    """Check that the number is finite and above zero, in a form that supports Parquet predicate pushdown."""
    return (number > 0) & (number < math.inf)


def matches_number_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``, ignoring leading and trailing spaces."""
    return text.rlike(rf"\A *(?:{pattern}) *\z")


def parse_number(text: Column) -> Column:
    """Parse a string as a finite double. Strings with commas, percent signs or words return null."""
    return F.when(
        matches_number_pattern(text, DECIMAL_PATTERN), finite(text.try_cast("double"))
    )


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is null or zero."""
    return F.try_divide((current - previous) * 100, previous)


def has_multiple_values(number: Column) -> Column:
    """Check whether a group has at least two distinct values. Unlike a variance check, this has no rounding error."""
    return F.min(number) < F.max(number)


def round_half_away(number: Column, decimals: int = 2) -> Column:
    """Round half away from zero, even when floating-point error leaves a value just short of a tie."""
    return F.round(F.round(number, decimals + _TRUSTED_DIGITS), decimals)


def _split_sum(number: Column, scale_factor: float) -> tuple[Column, Column]:
    """Return the sum of whole minor units and the sum of the remainders, both in minor units."""
    minor_units = F.rint(number * scale_factor)
    return F.sum(minor_units), F.sum(number - minor_units / scale_factor) * scale_factor


def _sum_for_rounding(number: Column, scale_factor: float) -> Column:
    whole_units, remainder = _split_sum(number, scale_factor)
    return (
        whole_units + F.rint(remainder * 10.0**_TRUSTED_DIGITS) / 10.0**_TRUSTED_DIGITS
    )


def exact_sum(number: Column, decimals: int = 2) -> Column:
    """Return a group's unrounded sum, with no drift for values with ``decimals`` places. Safe to re-aggregate."""
    whole_units, remainder = _split_sum(number, 10.0**decimals)
    return (whole_units + remainder) / 10.0**decimals


def rounded_sum(number: Column, decimals: int = 2) -> Column:
    """Return a group's sum, rounded half away from zero to ``decimals`` places."""
    return F.round(_sum_for_rounding(number, 10.0**decimals)) / 10.0**decimals


def rounded_mean(number: Column, decimals: int = 2) -> Column:
    """Return the mean of a group's non-null values, rounded half away from zero to ``decimals`` places."""
    return (
        F.round(
            F.try_divide(_sum_for_rounding(number, 10.0**decimals), F.count(number))
        )
        / 10.0**decimals
    )
