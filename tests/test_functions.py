"""Tests for date, numeric and text column expressions."""

import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, product
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundloom.functions import dates, numbers, text
from fundloom.sources.parquet import literal_table
from tests.support import day, collect_rows


def assert_expression_results(spark, expression, cases, data_type="string"):
    input_df = literal_table(spark, [[value] for value in cases], f"value {data_type}")
    actual = [
        row[0] for row in collect_rows(input_df.select(expression(F.col("value"))))
    ]
    assert dict(zip(cases, actual, strict=True)) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_day_accepts_only_valid_iso_dates(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29 23:59:59", "2024-02-29T00:00+09:00"],
        day("2024-02-29"),
    )
    invalid = [
        "2023-02-29",
        "0000-00-00",
        "0000-01-01",
        "2024-1-5",
        "2024-01-5T",
        "31/03/2024",
        "2024",
        "",
        None,
    ]
    assert_expression_results(spark, dates.parse_day, valid | dict.fromkeys(invalid))


def test_parse_day_matches_strict_parser_on_corrupted_dates(spark):
    def parse_strict(date_str):
        try:
            return (
                day(date_str[:10])
                if re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date_str)
                else None
            )
        except ValueError:
            return None

    # Generate corrupted inputs by replacing any two characters of a valid date.
    replacements = ["", *" \tT+-:09é"]
    valid_date = "2024-02-19"
    cases = {
        valid_date[:i]
        + first_char
        + valid_date[i + 1 : j]
        + second_char
        + valid_date[j + 1 :]
        for i, j in combinations(range(10), 2)
        for first_char, second_char in product(replacements, repeat=2)
    }
    assert_expression_results(
        spark, dates.parse_day, {date_str: parse_strict(date_str) for date_str in cases}
    )


def test_parse_day_first_requires_exact_format(spark):
    invalid = dict.fromkeys(
        [
            "30-02-2024",
            "1-02-2024",
            "1 -02-2024",
            "01-02- 024",
            "01-02-2024\n",
            "2024-02-01",
        ]
    )
    assert_expression_results(
        spark, dates.parse_day_first, {"01-02-2024": day("2024-02-01"), **invalid}
    )


def test_parse_month_allows_missing_leading_zero(spark):
    invalid = dict.fromkeys(
        ["2024-0", "2024-13", "2024-001", "2024-01-01", "2024-1\n", "Q3 2023"]
    )
    assert_expression_results(
        spark,
        dates.parse_month,
        {"2024-1": day("2024-01-01"), "2024-12": day("2024-12-01"), **invalid},
    )


def test_month_sequence_crosses_year_boundary(spark):
    expected = [day("2023-12-01"), day("2024-01-01"), day("2024-02-01")]
    assert_expression_results(
        spark,
        lambda end: dates.month_sequence(F.lit(day("2023-12-31")), end),
        {day("2024-02-01"): expected},
        "date",
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid = dict.fromkeys(
        [
            "9,75",
            "11.4%",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x1p3",
            "--",
            ".",
            "",
            None,
        ]
    )
    assert_expression_results(
        spark,
        numbers.parse_number,
        {" 12.5 ": 12.5, "-.5": -0.5, "+7.": 7.0, "1E2": 100.0, **invalid},
    )


def test_nan_and_infinity_are_not_positive(spark):
    assert_expression_results(
        spark,
        numbers.is_positive,
        {1e-300: True, 0.0: False, nan: False, inf: False, None: None},
        "double",
    )


def test_normalize_enum_ignores_case_and_surrounding_whitespace(spark):
    variants = dict.fromkeys(["SIP", " sip ", "\tSiP\N{NO-BREAK SPACE}\n"], "SIP")
    unknown = dict.fromkeys(
        ["S IP", "SIPs", "\N{LATIN SMALL LETTER LONG S}ip", "AxB", "", None]
    )
    assert_expression_results(
        spark,
        lambda value: text.normalize_enum(value, ["SIP", "A.B"]),
        {**variants, "a.b": "A.B", **unknown},
    )


def test_strip_text_and_words_handle_unicode_whitespace(spark):
    assert_expression_results(
        spark, text.strip_text, {"\N{EM SPACE} a  b\t\n": "a  b", " ": ""}
    )
    assert_expression_results(
        spark,
        text.words,
        {" ÉLAN\N{NO-BREAK SPACE}Fund, x": ["élan", "fund,", "x"], "\t": []},
    )


amounts = st.one_of(
    st.decimals(-(10**7), 10**7, places=2), st.decimals(-100, 100, places=4)
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(amounts, min_size=1, max_size=8), min_size=10, max_size=40))
def test_money_aggregates_match_decimal_arithmetic(spark, groups):
    groups = [
        *groups,
        [Decimal("1.005")],
        [Decimal("0.01"), Decimal("0.02")],
        [Decimal("-2.67"), Decimal("-2.68")],
    ]
    rows = [
        (group_id, float(amount))
        for group_id, group in enumerate(groups)
        for amount in group
    ]
    grouped = literal_table(spark, rows, "number int, amount double").groupBy("number")
    actual_df = grouped.agg(
        numbers.rounded_sum(F.col("amount")), numbers.rounded_mean(F.col("amount"))
    )

    def round_to_paise(value):
        return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))

    expected = [
        (i, round_to_paise(sum(group)), round_to_paise(sum(group) / len(group)))
        for i, group in enumerate(groups)
    ]
    assert sorted(collect_rows(actual_df)) == expected


def test_sums_avoid_floating_point_drift_and_overflow(spark):
    sums = (
        spark.range(100_000)
        .agg(numbers.exact_sum(F.lit(0.1)), numbers.rounded_sum(F.lit(1e100)))
        .first()
    )
    assert tuple(sums) == (10_000.0, pytest.approx(1e105))
