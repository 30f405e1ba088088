"""CSV I/O with a header row. Columns are read by name, and values round-trip losslessly."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.numbers import NUMBER_PATTERN, matches_number_pattern
from fundloom.functions.text import column_named, null_if_missing
from fundloom.sources import files
from fundloom.sources.datasets import as_ddl

logger = logging.getLogger(__name__)

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

READ_OPTIONS = {
    **_DIALECT,
    # Fail on a part file with a mismatched header instead of reading it into the wrong columns.
    "enforceSchema": False,
    # Use a Unicode noncharacter as the null sentinel, so an unquoted empty field is null but "" is not.
    "nullValue": chr(0xFDD0),
    # Spark only validates a row's field count when it parses every column.
    "columnPruning": False,
}

# Skip partition discovery on the driver and avoid zeroing a multi-megabyte buffer for every file.
_SMALL_FILE_READ_OPTIONS = {"recursiveFileLookup": True, "inputBufferSize": 16_384}

# The fastest zlib level with lazy matching. Higher levels cost more time for little gain.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Gzipped and multiline files are not splittable, so each is read by a single task.
ROWS_PER_FILE = 500_000


class MissingColumnsError(ValueError):
    """Raised when a file's header is missing required columns."""


def read_text(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = (),
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read a CSV file or a directory of part files as string columns named by the header.

    A row whose field count differs from the header's fails the read, since its values may be misaligned.

    ``line_breaks`` enables multiline parsing, which makes files unsplittable. If it is None, a quick parallel scan
    detects whether it is needed. The parsing mode therefore depends only on content, never on file or cluster size.
    """
    if line_breaks is None and (line_breaks := _has_quoted_line_breaks(spark, path)):
        logger.warning(
            "%s has line breaks inside fields, so each of its files is read by a single task",
            path,
        )
    raw_df = spark.read.options(
        **READ_OPTIONS, multiLine=line_breaks, mode="FAILFAST"
    ).csv(path)
    return require_columns(raw_df, required, path)


def require_columns(text: DataFrame, required: Iterable[str], path: str) -> DataFrame:
    """Validate that the DataFrame read from ``path`` has all required columns, and return it unchanged."""
    if missing_columns := [name for name in required if name not in text.columns]:
        raise MissingColumnsError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    return text


def read_typed(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read columns by name and cast them to the given types. Invalid values become null."""
    return convert_columns(read_text(spark, path, types), types)


def read_strict(
    spark: SparkSession, path: str, types: Mapping[str, str], by_key: bool = False
) -> DataFrame:
    """Read this module's output with an exact schema, failing on a header mismatch or a malformed field.

    Set ``by_key`` for output partitioned by key, with one small file per directory.
    """
    reader = spark.read.schema(as_ddl(types)).options(
        **READ_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return (
        reader.options(**(_SMALL_FILE_READ_OPTIONS if by_key else {}))
        .csv(path)
        .select(*types)
    )


def convert_columns(text: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select string columns by name and cast each to its target type."""
    return text.select(
        *[
            convert(column_named(name), data_type).alias(name)
            for name, data_type in types.items()
        ]
    )


def convert(field: Column, kind: str) -> Column:
    """Cast a string column to the given type, returning null for invalid values.

    Numeric parsing is stricter than Spark's cast, which also accepts ``500d`` and ``0x1p3``. Integer types accept
    decimals with a zero fractional part, such as ``500.0``.
    """
    if kind == "string":
        return field
    if kind not in INTEGER_TYPES + FLOAT_TYPES:
        return null_if_missing(field).try_cast(kind)
    if kind in FLOAT_TYPES:
        # Fast path: nearly all values end in a digit, and of those the cast wrongly accepts only hexadecimal.
        # Checking for that is much cheaper than the regex.
        ends_in_digit = F.substring(field.cast("binary"), -1, 1).between(b"0", b"9")
        is_safe_to_cast = ends_in_digit & ~field.contains("x") & ~field.contains("X")
        return F.when(
            is_safe_to_cast | matches_number_pattern(field, NUMBER_PATTERN),
            field.try_cast(kind),
        )
    number = convert(field, "double")
    from_decimal = F.when(number == F.rint(number), number.try_cast(kind))
    return F.coalesce(
        F.when(~field.contains("."), null_if_missing(field).try_cast(kind)),
        from_decimal,
    )


def is_conversion_failure(field: Column, converted: Column) -> Column:
    """Return whether a non-missing value became null during conversion."""
    return converted.isNull() & null_if_missing(field).isNotNull()


def write(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite ``path`` with CSV part files, each with a header. Write ``.csv.gz`` files if ``compressed``."""
    _create_writer(rows).option("maxRecordsPerFile", ROWS_PER_FILE).options(
        **(_GZIP_OPTIONS if compressed else {})
    ).csv(path)


def write_formatted(texts: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one file per partition. Partitions must hold preformatted CSV lines, header first."""
    texts.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)
    for name in files.list_names(texts.sparkSession, path):
        if name.endswith(".txt"):
            files.rename(
                texts.sparkSession,
                f"{path}/{name}",
                f"{path}/{name.removesuffix('.txt')}.csv",
            )


def write_by_key(rows: DataFrame, key: str, path: str, folder_name: str) -> None:
    """Overwrite one ``<folder_name>=<key>`` partition per input key, leaving other partitions unchanged."""
    keyed_df = rows.withColumn(folder_name, F.col(key))
    _create_writer(keyed_df).option("partitionOverwriteMode", "dynamic").partitionBy(
        folder_name
    ).csv(path)


def to_csv_line(columns: Iterable[str]) -> Column:
    """Serialize the columns to a CSV line in the same format as ``write``, without a line terminator."""
    return F.to_csv(
        F.struct(*columns), {name: str(value) for name, value in _DIALECT.items()}
    )


def needs_no_quotes(text: Column) -> Column:
    """Return whether the string is guaranteed to be written without quoting or escaping."""
    return text.rlike(r"\A[-./0-9:A-Za-z]+\z")


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").options(**_DIALECT)


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Detect multiline fields, which leave an odd number of quotes on their first line."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return (
        spark.read.text(path)
        .filter(line.contains('"') & (quote_count.bitwiseAND(1) == 1))
        .count()
        > 0
    )
