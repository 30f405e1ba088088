"""String column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any Unicode whitespace. Spark's built-in trim does not remove tabs or non-breaking spaces.
WHITE_SPACE = r"\p{IsWhite_Space}"

# Placeholders that data suppliers use for missing values in CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")


def strip_text(text: Column) -> Column:
    """Remove all leading and trailing whitespace."""
    return F.regexp_replace(text, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def normalize_enum(text: Column, allowed_values: Sequence[str]) -> Column:
    """Return the allowed value that matches the text, ignoring case and surrounding whitespace, or null."""
    # Fast path: nearly all values match exactly and skip regex evaluation.
    result = F.when(text.isin(*allowed_values), text)
    for value in allowed_values:
        result = result.when(
            text.rlike(rf"(?i)\A{WHITE_SPACE}*\Q{value}\E{WHITE_SPACE}*\z"), value
        )
    return result


def null_if_missing(text: Column) -> Column:
    """Replace missing-value placeholders with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def words(text: Column) -> Column:
    """Split the text on whitespace into an array of lowercase words."""
    return F.array_remove(F.split(F.lower(text), f"{WHITE_SPACE}+"), "")


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from a file header."""
    return F.col("`" + name.replace("`", "``") + "`")
