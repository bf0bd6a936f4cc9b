"""Detect personal identifiers (PII) and their offsets in text using Spark SQL expressions."""

import operator
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewledger.llm.expressions import let, prefix_scan

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, value: string>>"


@dataclass(frozen=True)
class IdentifierPattern:
    """An identifier type: the leftmost, non-overlapping matches of a Java regex ``pattern`` that pass ``valid``.

    ``clue`` is a cheaper regex used as a prefilter; texts that do not match it are skipped.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column] = F.isnotnull
    clue: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        return (
            F.when(index_from_right % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_value),
        F.lit(0),
        operator.add,
    )
    return F.when(F.length(_extract_digits(value)).between(16, 19), checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# The possessive quantifiers and leading lookbehinds do not change what matches. They keep Java's regex engine from
# retrying at every character of a long run, and from recursing once per repetition.
BASE_IDENTIFIER_PATTERNS = (
    IdentifierPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    IdentifierPattern(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        clue=r"[0-9]\.",
    ),
    IdentifierPattern(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, clue="[0-9]"
    ),
    IdentifierPattern(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, clue=r"\+"
    ),
)


def build_name_pattern(kind: str, names: Iterable[str]) -> IdentifierPattern:
    """Build a pattern that matches the given names or phrases as whole words, ignoring case."""
    longest_first = sorted(
        set(filter(None, names)), key=lambda name: (-len(name), name)
    )
    alternation = "|".join(map(re.escape, longest_first)) or "(?!)"
    return IdentifierPattern(
        kind, r"(?iu)(?<![\p{L}\p{N}])(?:" + alternation + r")(?![\p{L}\p{N}])"
    )


def find_spans(text: Column, patterns: Sequence[IdentifierPattern]) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``value`` of each match, ordered by pattern and then by start.

    Offsets are zero-based code points, and the end is exclusive. Spans of different kinds may overlap.
    """
    return F.concat(*(_find_pattern_spans(text, pattern) for pattern in patterns))


def _find_pattern_spans(text: Column, identifier: IdentifierPattern) -> Column:
    """Find the spans of one pattern. End offsets are the cumulative length of the matches and the gaps before them."""

    def make_span(value: Column, end: Column) -> Column:
        return F.struct(F.lit(identifier.name), end - F.length(value), end, value)

    def to_valid_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, identifier.pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        return F.filter(
            F.zip_with(matches, ends, make_span).cast(SPANS_TYPE),
            lambda span: identifier.valid(span["value"]),
        )

    spans = let(
        F.regexp_extract_all(text, F.lit(identifier.pattern), 0), to_valid_spans
    )
    return F.when(text.rlike(identifier.clue), spans).otherwise(
        F.array().cast(SPANS_TYPE)
    )
