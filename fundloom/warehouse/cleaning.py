"""Clean raw rows for the warehouse, using the rules declared in ``schema``.

Cleaning has three steps: standardise values, filter out rows missing a required value, and resolve duplicate
primary keys. Only the last step shuffles, and the first two also work on streaming DataFrames.
"""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import parse_day, parse_month
from fundloom.functions.numbers import finite, is_positive, parse_number
from fundloom.functions.text import normalize_enum
from fundloom.operators.grouping import filter_unique_keys
from fundloom.operators.series import deduplicate_consistent_values, forward_fill_daily
from fundloom.sources.datasets import DAY_TEXT, MONTH_TEXT, NUMBER_TEXT
from fundloom.warehouse.schema import FACT_NAV, Table

_PARSERS = {
    DAY_TEXT: parse_day,
    MONTH_TEXT: parse_month,
    NUMBER_TEXT: parse_number,
    "double": finite,
}


@cache
def parsed_value(table: Table, name: str) -> Column:
    """Parse a raw column to its cleaned type. Unparseable dates and numbers, NaN and infinities become null."""
    parser = _PARSERS.get(table.source.columns[name])
    return parser(F.col(name)) if parser else F.col(name)


@cache
def recognised_value(table: Table, name: str) -> Column:
    """Parse a raw column or normalise it to an allowed value. Missing, unparseable and unknown values become null."""
    if name in table.allowed:
        return normalize_enum(F.col(name), table.allowed[name])
    return parsed_value(table, name)


def standardise_columns(table: Table) -> list[Column | str]:
    """Return select expressions that standardise all raw columns and apply defaults."""

    def standardise_column(name: str, dtype: str) -> Column | str:
        if name in table.defaults:
            return F.coalesce(
                recognised_value(table, name), F.lit(table.defaults[name])
            ).alias(name)
        return (
            recognised_value(table, name).alias(name)
            if dtype in _PARSERS or name in table.allowed
            else name
        )

    return [
        standardise_column(name, dtype) for name, dtype in table.source.columns.items()
    ]


@cache
def _has_values(table: Table, names: tuple[str, ...]) -> Column:
    def has_valid_value(name: str) -> Column:
        if name in table.positive:
            return F.col(name).isNotNull() & is_positive(F.col(name))
        return recognised_value(table, name).isNotNull()

    return reduce(and_, map(has_valid_value, names))


def reject_reason(table: Table) -> Column:
    """Return the name of the first rule that a raw row violates, or null if the row is valid."""
    return F.coalesce(
        *[
            F.when(~_has_values(table, names), reason)
            for reason, names in table.required.items()
        ]
    )


def filter_valid_rows(table: Table, raw_df: DataFrame) -> DataFrame:
    """Keep and standardise the rows with a valid value in every required column. Duplicates are not removed."""
    return raw_df.filter(_has_values(table, table.required_columns)).select(
        *standardise_columns(table)
    )


def observed_navs(valid_df: DataFrame) -> DataFrame:
    """Deduplicate to one NAV per scheme and trading day. Days with conflicting prices are treated as missing."""
    return deduplicate_consistent_values(valid_df, FACT_NAV.primary_key, "nav")


def filled_navs(observed_df: DataFrame) -> DataFrame:
    """Forward-fill NAVs over weekends, holidays and suspensions, between each scheme's first and last date.

    ``source_date`` is the trading day on which a row's price was observed.
    """
    return forward_fill_daily(observed_df, "amfi_code", "date")


def resolve_duplicate_keys(table: Table, valid_df: DataFrame) -> DataFrame:
    """Drop all rows that share a primary key.

    There is no way to tell which duplicate is correct, so none is kept. NAVs are the exception: duplicates that
    agree on the price collapse to one row, and the result is forward-filled to every calendar day.
    """
    if table is FACT_NAV:
        return filled_navs(observed_navs(valid_df))
    return (
        filter_unique_keys(valid_df, table.primary_key)
        if table.primary_key
        else valid_df
    )


def clean(table: Table, raw_df: DataFrame) -> DataFrame:
    """Clean a table's raw dataset without assigning surrogate keys or writing anything."""
    valid_df = filter_valid_rows(table, raw_df)
    return (
        valid_df if table.delivered_unique else resolve_duplicate_keys(table, valid_df)
    )
