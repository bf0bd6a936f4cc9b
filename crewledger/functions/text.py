"""Normalisation of manually entered text, and strict parsers that return null for malformed input."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for date parts, integers and prices stored as strings.
DATE_PART_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
INTEGER_PATTERN = "[0-9]{1,9}"
PRICE_PATTERN = "[0-9]{1,7}([.,][0-9]{1,8})?"


def text_sql(text: str) -> str:
    """Return an escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_in_strings(expr: str, values: Iterable[str]) -> Column:
    """Check whether a column or SQL expression is in ``values``. Faster to build than ``isin`` for long lists."""
    literals = ", ".join(map(text_sql, sorted(values)))
    return F.expr(f"{expr} IN ({literals})") if literals else F.lit(False)


def collapse_spaces(text: str) -> Column:
    """Trim ASCII spaces and collapse consecutive ones. The regex is skipped when there is nothing to collapse."""
    return F.expr(
        f"trim(IF(contains({text}, '  '), regexp_replace({text}, ' +', ' '), {text}))"
    )


def split_distinct_tokens(text: str) -> Column:
    """Split a semicolon-delimited string into distinct, non-empty tokens without trimming or normalising them."""
    return F.expr(f"array_distinct(array_remove(split({text}, ';'), ''))")


def parse_date(text: str, date_format: str = "yyyy-MM-dd") -> Column:
    """Parse a date that exactly matches ``date_format`` (yyyy, MM, dd and separators), ignoring surrounding spaces."""
    parts = re.split(f"({'|'.join(DATE_PART_PATTERNS)})", date_format)
    groups = (
        (
            f"(?<{part}>{DATE_PART_PATTERNS[part]})"
            if part in DATE_PART_PATTERNS
            else re.escape(part)
        )
        for part in parts
    )
    pattern = rf"\A{''.join(groups)}\z"
    trimmed = F.expr(f"trim({text})")
    return F.when(
        trimmed.rlike(pattern),
        F.regexp_replace(trimmed, pattern, "${yyyy}-${MM}-${dd}").try_cast("date"),
    )


def parse_integer(text: str) -> Column:
    """Parse an unsigned integer, ignoring surrounding spaces."""
    return _cast_if_matches(text, INTEGER_PATTERN, "INT")


def parse_price(text: str) -> Column:
    """Parse an unsigned price with a point or comma as the decimal separator, ignoring surrounding spaces."""
    return _cast_if_matches(text, PRICE_PATTERN, "DECIMAL(15,8)")


def _cast_if_matches(text: str, pattern: str, data_type: str) -> Column:
    return F.expr(
        rf"CASE WHEN trim({text}) RLIKE r'\A{pattern}\z' THEN try_cast(replace(trim({text}), ',', '.') AS {data_type}) END"
    )
