"""Per-group outlier detection by exact median absolute deviation (MAD), without sorting or shuffling whole groups.

The first scan counts the rows in each range bucket from :mod:`crewledger.operators.ranks`. This locates the median
within one bucket, which bounds each row's deviation and therefore the MAD. The second scan keeps only the candidate
rows that these bounds cannot rule out, usually a few percent, and computes the exact median and MAD from them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.operators.joins import broadcast_if_small, skew_join
from crewledger.operators.ranks import with_range_bucket
from crewledger.sources.workspace import scratch_table

_MEDIAN_RANK_SQL = "(group_rows + 1) div 2"


def find_mad_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    threshold: int,
    min_group_rows: int,
) -> DataFrame:
    """Return rows whose value is more than ``threshold`` times the ``median_deviation`` from the group's ``median``.

    Values must be finite. For an even count, the median is the lower of the two middle values. Null keys form a group,
    null values are ignored, and duplicate rows all count. A group has no outliers if it has fewer than
    ``min_group_rows`` values or its MAD is zero.
    """
    non_null = df.filter(f"{value_col} IS NOT NULL")
    bounds = broadcast_if_small(
        _compute_median_bounds(non_null, keys, value_col, min_group_rows)
    )
    in_inner_range = (
        f"{value_col} >= bounds.inner_low AND {value_col} <= bounds.inner_high"
    )
    candidates = scratch_table(
        skew_join(non_null, bounds, keys, null_safe=True)
        .selectExpr(
            "*",
            f"{value_col} >= bounds.low AND {value_col} <= bounds.high AS in_middle",
            f"greatest({value_col} - bounds.high, bounds.low - {value_col}) <= bounds.most AND ({in_inner_range}) IS NOT TRUE"
            " AS in_ring",
            f"greatest({value_col} - bounds.low, bounds.high - {value_col}) > {threshold} * bounds.least AS suspect",
        )
        .filter("in_middle OR in_ring OR suspect")
    )
    medians = _compute_exact_medians(
        candidates.filter("in_middle OR in_ring"), keys, value_col
    ).filter("median_deviation > 0")
    outlier_candidates = skew_join(
        candidates.filter("suspect").select(*df.columns), medians, keys, null_safe=True
    )
    return outlier_candidates.filter(
        f"abs({value_col} - median) > {threshold} * median_deviation"
    )


def _compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, min_group_rows: int
) -> DataFrame:
    """Compute per-group ``bounds`` on the median (``low`` to ``high``) and the MAD (``least`` to ``most``).

    Values from ``inner_low`` to ``inner_high`` are guaranteed to deviate by less than the MAD. ``middle_rank`` and
    ``ring_rank`` are the ranks of the median and the MAD among their respective candidate rows.
    """
    buckets = (
        with_range_bucket(df, keys, value_col)
        .groupBy(*keys, "band")
        .agg(
            F.expr("count(*) AS band_rows"),
            F.expr(f"min({value_col}) AS lowest"),
            F.expr(f"max({value_col}) AS highest"),
        )
        .selectExpr(
            "*", f"sum(band_rows) OVER (PARTITION BY {', '.join(keys)}) AS group_rows"
        )
        .filter(f"group_rows >= {min_group_rows}")
    )
    buckets = _with_values_at_rank(
        buckets, keys, "band_rows", _MEDIAN_RANK_SQL, low="lowest", high="highest"
    ).selectExpr(
        "*",
        "greatest(lowest - high, low - highest, 0) AS nearest",
        "greatest(highest - low, high - lowest) AS farthest",
    )
    buckets = _with_values_at_rank(
        buckets, keys, "band_rows", _MEDIAN_RANK_SQL, least="nearest"
    )
    buckets = _with_values_at_rank(
        buckets, keys, "band_rows", _MEDIAN_RANK_SQL, most="farthest"
    )
    fields = (
        *(f"max({name}) AS {name}" for name in ("low", "high", "least", "most")),
        "min(IF(farthest < least, lowest, NULL)) AS inner_low",
        "max(IF(farthest < least, highest, NULL)) AS inner_high",
        f"max({_MEDIAN_RANK_SQL}) - sum(IF(highest < low, band_rows, 0)) AS middle_rank",
        f"max({_MEDIAN_RANK_SQL}) - sum(IF(farthest < least, band_rows, 0)) AS ring_rank",
    )
    return (
        buckets.filter("most > 0")
        .groupBy(*keys)
        .agg(F.expr(f"struct({', '.join(fields)}) AS bounds"))
    )


def _compute_exact_medians(
    candidates: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact median and MAD from its candidate rows.

    Equal values are aggregated first, so each group sorts only the distinct values of a few buckets.
    """
    value_counts = candidates.groupBy(
        *keys, value_col, "bounds.middle_rank", "bounds.ring_rank"
    ).agg(
        F.expr("count_if(in_middle) AS middle_rows"),
        F.expr("count_if(in_ring) AS ring_rows"),
    )
    value_counts = _with_values_at_rank(
        value_counts, keys, "middle_rows", "middle_rank", median=value_col
    )
    value_counts = _with_values_at_rank(
        value_counts,
        keys,
        "ring_rows",
        "ring_rank",
        median_deviation=f"abs({value_col} - median)",
    )
    return value_counts.select(*keys, "median", "median_deviation").distinct()


def _with_values_at_rank(
    df: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    rank_sql: str,
    **value_exprs: str,
) -> DataFrame:
    """Add to every row of a group the ``value_exprs`` at which the cumulative ``weight_col`` reaches ``rank_sql``.

    All expressions in ``value_exprs`` must sort the rows in the same order.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    reached_sql = f"sum({weight_col}) OVER ({partition_by} ORDER BY {', '.join(value_exprs.values())}) >= {rank_sql} AS reached"
    select_exprs = (
        f"min(IF(reached, {sql}, NULL)) OVER ({partition_by}) AS {name}"
        for name, sql in value_exprs.items()
    )
    return (
        df.selectExpr("*", reached_sql).selectExpr("*", *select_exprs).drop("reached")
    )
