"""Regex detectors for direct personal identifiers (PII).

The patterns use possessive quantifiers and avoid restarting inside a character run that already failed to match. This
does not affect the matches, but keeps runtime linear and stack depth constant on very long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundloom.llm.expressions import find_matches


@dataclass(frozen=True)
class Detector:
    """Detector for one type of PII entity.

    ``identity`` normalizes a match to its canonical value, and ``is_valid`` validates that value. Invalid matches are
    dropped without retrying a shorter match. Texts that do not contain ``marker`` are skipped.
    """

    kind: str
    pattern: str
    identity: Callable[[Column], Column] = F.lower
    is_valid: Callable[[Column], Column] = F.isnotnull
    marker: str = ""

    def find(self, text: Column) -> Column:
        """Return the valid matches in order, as structs of ``kind``, ``start``, ``end`` and ``identity``."""

        def to_entity(match: Column) -> Column:
            kind = F.lit(self.kind).alias("kind")
            identity = self.identity(match.value).alias("identity")
            return F.struct(
                kind, match.start.alias("start"), match.end.alias("end"), identity
            )

        matches = find_matches(
            F.when(text.contains(self.marker), text).otherwise(""), self.pattern
        )
        return F.filter(
            F.transform(matches, to_entity),
            lambda entity: self.is_valid(entity.identity),
        )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(digits: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)


def _is_phone_number(digits: Column) -> Column:
    return F.length(digits).between(8, 15)


DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    Detector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_valid=_is_ip_address
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _digits, _is_card_number),
    Detector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _digits, _is_phone_number, marker="+"
    ),
)
