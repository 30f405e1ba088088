"""Date expressions. Parsers enforce the layout strictly and return null for invalid input instead of raising."""

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LAYOUT = "YYYY-MM-DD"
_LAYOUT_PARTS = ("YYYY", "MM", "DD")


def _has_layout(text: Column, hyphens: tuple[int, int], day_ends: int) -> Column:
    """Reject the lenient formats that Spark's date cast accepts, such as ``2024-1-5``; the cast validates the rest.

    This runs on every row of the largest tables, and three byte comparisons are much cheaper than a regex.
    """
    first_sep, second_sep, last_digit = (
        F.substring(text.cast("binary"), pos, 1) for pos in (*hyphens, day_ends)
    )
    return (first_sep == b"-") & (second_sep == b"-") & last_digit.between(b"0", b"9")


def _as_date(iso: Column) -> Column:
    """Cast to a date, returning null for year 0, which Spark accepts but is not a valid calendar year."""
    return F.when(~iso.startswith("0000"), F.substring(iso, 1, 10).try_cast("date"))


def parse_day(text: Column, layouts: Sequence[str] = (ISO_LAYOUT,)) -> Column:
    """Parse the date at the start of the text with the first layout that gives a valid date, ignoring any time part.

    A layout contains ``YYYY``, ``MM`` and ``DD`` once each, and all other characters are literals: ``DD/MM/YYYY``.
    """
    return F.coalesce(*[_parse_layout(text, layout) for layout in layouts])


def _parse_layout(text: Column, layout: str) -> Column:
    if layout == ISO_LAYOUT:
        return F.when(_has_layout(text, hyphens=(5, 8), day_ends=10), _as_date(text))
    if sorted(re.findall("Y+|M+|D+", layout)) != sorted(_LAYOUT_PARTS):
        raise ValueError(
            f"the date layout {layout!r} must have YYYY, MM and DD once each"
        )
    iso = F.concat_ws(
        "-",
        *[
            F.substring(text, layout.index(part) + 1, len(part))
            for part in _LAYOUT_PARTS
        ],
    )
    return F.when(
        text.rlike(r"\A" + re.sub("[YMD]", "[0-9]", re.escape(layout))), _as_date(iso)
    )


def parse_day_first(text: Column) -> Column:
    """Parse a date formatted exactly as ``DD-MM-YYYY``."""
    iso = F.concat(
        F.substring(text, 7, 4), F.substring(text, 3, 4), F.substring(text, 1, 2)
    )
    return F.when(
        (F.octet_length(text) == 10) & _has_layout(text, hyphens=(3, 6), day_ends=2),
        _as_date(iso),
    )


def parse_month(text: Column) -> Column:
    """Parse a month formatted exactly as ``YYYY-MM`` or ``YYYY-M`` and return its first day."""
    return F.when(text.rlike(r"\A\d{4}-\d\d?\z"), _as_date(text))


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_number(date_col: Column) -> Column:
    """Return a month index in which consecutive months differ by one, including across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def quarter_number(date_col: Column) -> Column:
    """Encode a date's year and quarter as one integer, such as 20243."""
    return F.year(date_col) * 10 + F.quarter(date_col)


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month start dates, from the month of ``start`` to the month of ``end`` inclusive."""
    offsets = F.sequence(F.lit(0), month_number(end) - month_number(start))
    return F.transform(offsets, lambda offset: F.add_months(month_start(start), offset))


def date_parts(date_col: Column) -> dict[str, Column]:
    """Return a date's calendar attributes, keyed by name. Weekdays are numbered from Monday as 0."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "quarter": F.quarter(date_col),
        "day": F.dayofmonth(date_col),
        "day_of_week": F.weekday(date_col),
        "day_name": F.date_format(date_col, "EEEE"),
        "month_name": F.date_format(date_col, "MMMM"),
        "is_weekend": (F.weekday(date_col) >= 5).cast("int"),
    }


def period_label(date_col: Column, periods: Mapping[str, tuple[date, date]]) -> Column:
    """Return the name of the first period containing the date (bounds inclusive), or null if there is none."""
    labels = [
        F.when(date_col.between(start, end), name)
        for name, (start, end) in periods.items()
    ]
    return F.coalesce(*labels, F.lit(None).cast("string"))
