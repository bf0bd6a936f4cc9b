"""Column expressions for strings and arrays, all running in near-linear time in the size of a value."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1

_CHUNK_CHARS = 512


def null_to_empty(text: str | Column) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def to_valid_utf8(text: str | Column) -> Column:
    """Replace null with the empty string and malformed UTF-8 with U+FFFD."""
    return null_to_empty(F.make_valid_utf8(text))


def words(text: str | Column) -> Column:
    """Split text into words on ASCII whitespace; null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def count_characters(text: Column, char_class: str) -> Column:
    """Count the characters of a text that match the regex character class ``[char_class]``."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide ``numerator`` by ``denominator``, returning zero if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def nulls_last(id_col: str) -> Column:
    """Return a sort key for an id column that orders nulls last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_ID))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may inline a named column into a higher-order function, which then recomputes it for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative function, in log(size) passes."""

    def scan_pass(acc: Column, offset: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= offset, combine(F.get(acc, i - offset), x)
            ).otherwise(x),
        )

    return let(
        values,
        lambda bound: F.aggregate(_powers_of_two(F.size(bound)), bound, scan_pass),
    )


def sorted_array_contains(value: Column, values: Column) -> Column:
    """Check whether a sorted array contains a value, using binary search; false if either is null."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(values, index + step) <= target, index + step
            ).otherwise(index)

        return (
            F.get(
                values,
                F.aggregate(
                    F.reverse(_powers_of_two(F.size(values))), F.lit(0), advance
                ),
            )
            == target
        )

    return F.coalesce(let(value, binary_search), F.lit(False))


def with_substring_index(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` slices the text by zero-based code point offsets.

    ``substring`` scans from the start of the text on every call. This chunks the text once and scans only the chunks
    that a slice overlaps.
    """

    def slice_chunks(chunks: Column, start: Column, end: Column) -> Column:
        first, last = (
            F.floor(offset / _CHUNK_CHARS).cast("int")
            for offset in (start, F.greatest(start, end))
        )
        joined_chunks = F.array_join(
            F.transform(F.sequence(first, last), lambda i: F.get(chunks, i)), ""
        )
        return F.substring(joined_chunks, start % _CHUNK_CHARS + 1, end - start)

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return let(
        chunks, lambda bound: body(lambda start, end: slice_chunks(bound, start, end))
    )


def _powers_of_two(limit: Column) -> Column:
    exponents = F.sequence(
        F.lit(0), F.ceil(F.log2(F.greatest(limit, F.lit(1)))).cast("int")
    )
    return F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
