"""Helpers for querying ``lookups``, the table that holds all small reference lists, by lookup type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_lookups(
    lookups: DataFrame, lookup_type: str, language: str | None = None
) -> DataFrame:
    """Filter lookups by type and optionally language. The small result is coalesced to one partition to avoid shuffles."""
    entries = lookups.filter(F.col("lookup_type") == lookup_type).coalesce(1)
    return entries.filter(F.col("language") == language) if language else entries


def build_lookup_dimension(
    lookups: DataFrame, lookup_type: str, id_column: str, name_column: str
) -> DataFrame:
    """Return one lookup type as a two-column dimension table with ``id_column`` as the join key."""
    return filter_lookups(lookups, lookup_type).selectExpr(
        f"lookup_id AS {id_column}", f"meaning AS {name_column}"
    )
