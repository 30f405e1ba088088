"""Column expression helpers that process whole texts in near-linear time using Spark built-in functions."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element evaluation in higher-order functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: F.coalesce(combine(value, F.get(acc, i - stride)), value),
        )

    def scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(passes, array.cast("array<int>"), scan_step)

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``value``, ``start`` and exclusive ``end``.

    Positions are zero-based code point offsets. The pattern must not match the empty string.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.split(F.when(F.size(matches) > 0, text).otherwise(""), pattern)
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = prefix_scan(F.slice(segment_lengths, 1, F.size(matches)), operator.add)
        return F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                match.alias("value"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)
