"""Exact ranks and order statistics for groups too large to sort in one task.

Values are assigned to narrow buckets on a logarithmic scale. Row counts per bucket give each bucket's
offset within its group, so buckets can be ranked independently and skipped when not needed.
A group has at most a few thousand buckets, and equal values are aggregated before sorting.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.operators.joins import broadcast_if_small, skew_join

# Number of buckets per factor of e, which gives each bucket a relative width of about 0.4%.
BUCKET_DENSITY = 256


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with ``first_rank`` and ``last_rank``, from 1 to ``group_rows``."""
    bucketed = with_range_bucket(df, keys, value_col)
    return _rank_within_buckets(
        bucketed, _compute_bucket_offsets(bucketed, keys), keys, value_col
    )


def get_values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's ``group_rows`` and its values at the given ranks.

    ``ranks`` maps each output column to its rank as a SQL expression over ``group_rows``, for example
    ``{"median": "(group_rows + 1) div 2"}``. The input is scanned twice, and only rows in buckets that
    contain a requested rank are shuffled.
    """
    bucketed = with_range_bucket(df, keys, value_col)
    contains_rank = " OR ".join(
        f"({rank}) - rows_before BETWEEN 1 AND band_rows" for rank in ranks.values()
    )
    target_buckets = broadcast_if_small(
        _compute_bucket_offsets(bucketed, keys).filter(contains_rank)
    )
    agg_exprs = (
        F.expr(
            f"max({value_col}) FILTER (WHERE {rank} >= first_rank AND {rank} <= last_rank) AS {name}"
        )
        for name, rank in ranks.items()
    )
    return (
        _rank_within_buckets(bucketed, target_buckets, keys, value_col)
        .groupBy(*keys, "group_rows")
        .agg(*agg_exprs)
    )


def with_range_bucket(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Select the keys and non-null values, adding a bucket number ``band`` that is non-decreasing in the value."""
    bucket_sql = f"int(signum(double({value_col})) * log1p(abs(double({value_col}))) * {BUCKET_DENSITY})"
    return df.filter(f"{value_col} IS NOT NULL").selectExpr(
        *keys, value_col, f"{bucket_sql} AS band"
    )


def _compute_bucket_offsets(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    partition_by = f"PARTITION BY {', '.join(keys)}"
    return (
        bucketed.groupBy(*keys, "band")
        .agg(F.expr("count(*) AS band_rows"))
        .selectExpr(
            "*",
            f"sum(band_rows) OVER ({partition_by} ORDER BY band) - band_rows AS rows_before",
            f"sum(band_rows) OVER ({partition_by}) AS group_rows",
        )
    )


def _rank_within_buckets(
    bucketed: DataFrame, bucket_offsets: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    running_count_sql = (
        f"sum(ties) OVER (PARTITION BY {', '.join(keys)}, band ORDER BY {value_col})"
    )
    return (
        skew_join(bucketed, bucket_offsets, [*keys, "band"], null_safe=True)
        .groupBy(*keys, "band", "rows_before", "group_rows", value_col)
        .agg(F.expr("count(*) AS ties"))
        .selectExpr("*", f"rows_before + {running_count_sql} AS last_rank")
        .selectExpr(
            *keys,
            value_col,
            "last_rank - ties + 1 AS first_rank",
            "last_rank",
            "group_rows",
        )
    )
