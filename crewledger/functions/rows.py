"""SQL expression builders for quoting, packing and hashing multiple columns."""

from collections.abc import Sequence


def quote_columns(columns: Sequence[str]) -> list[str]:
    """Quote column names with backticks for use in SQL expressions."""
    return [f"`{name}`" for name in columns]


def pack_struct(expressions: Sequence[str]) -> str:
    """Pack columns or aliased expressions into a struct, which shuffles and joins copy as one block of bytes."""
    return f"struct({', '.join(expressions)})"


def fingerprint(columns: Sequence[str]) -> str:
    """Build a 64-bit hash of the columns. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return f"xxhash64({', '.join(f'{name}, isnull({name})' for name in quote_columns(columns))})"
