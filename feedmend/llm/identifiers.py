"""Patterns and validators for PII that can be detected by format alone."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    split,
    substr,
    when,
)

from feedmend.llm.spans import let


class Identifier(NamedTuple):
    """A detection rule for one kind of PII.

    ``hint`` is a substring of every match, used as a cheap prefilter. ``entity`` returns a match's canonical form, or
    null for a false positive.
    """

    kind: str
    hint: str
    pattern: str
    entity: Callable[[Column], Column]


_IPV4_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _address(match: Column) -> Column:
    in_range = forall(
        split(match, r"\."), lambda octet: octet.rlike(f"^{_IPV4_OCTET}$")
    )
    return when(in_range, match)


def _normalize_card(match: Column) -> Column:
    def validate_card(digits: Column) -> Column:
        def add_luhn_digit(acc: Column, position: Column) -> Column:
            weighted = substr(digits, -position, lit(1)).cast("int") * (
                2 - position % 2
            )
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        luhn_sum = aggregate(sequence(lit(1), length(digits)), lit(0), add_luhn_digit)
        return when(length(digits).between(14, 19), when(luhn_sum % 10 == 0, digits))

    return let(_extract_digits(match), validate_card)


def _normalize_phone(match: Column) -> Column:
    return when(length(_extract_digits(match)).between(10, 15), _extract_digits(match))


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


# The lookbehinds and possessive quantifiers do not change what matches. They prevent long runs of letters or digits
# from being rescanned at every position or causing a stack overflow in Java's regex engine.
IDENTIFIERS = (
    Identifier(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lower,
    ),
    Identifier(
        "ip", ".", r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _address
    ),
    Identifier("card", "", r"[0-9](?:[ -]?[0-9]){13,}+", _normalize_card),
    Identifier("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _normalize_phone),
)
