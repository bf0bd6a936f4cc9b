"""Operators for effective-dated rows.

An *interval table* has the date columns ``valid_from`` and ``valid_to``. Both bounds are inclusive,
and an interval with a null bound or an end before its start is empty.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewledger.functions.dates import date_sql


@dataclass(frozen=True)
class DateBins:
    """Date bins of ``days`` days each, used to turn a range condition into an equi-join key.

    Dates before ``first`` or after ``last`` are clamped to the outermost bins, so an open-ended interval
    is never fully expanded. The choice of bins affects only performance, not results.
    """

    first: date
    last: date
    days: int

    def of(self, date_expr: str) -> str:
        """Build a SQL expression for the bin number of a date."""
        offset = f"datediff({date_expr}, {date_sql(self.first)})"
        return f"(least(greatest({offset}, 0), {max((self.last - self.first).days, 0)}) div {self.days})"


def filter_valid_at(
    df: DataFrame, as_of: date, start_col: str = "valid_from", end_col: str = "valid_to"
) -> DataFrame:
    """Return the rows whose interval contains ``as_of``. The predicate is pushed down to the scan."""
    return df.filter(
        f"{start_col} <= {date_sql(as_of)} AND {end_col} >= {date_sql(as_of)}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by ``order``. Spark keeps one candidate per key and task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def points_to_intervals(
    points: DataFrame, keys: Sequence[str], until: date
) -> DataFrame:
    """Add ``valid_to`` as the day before the next point's ``valid_from``, or before ``until`` for the last point.

    Each key must have at most one point per day, which bounds the window size by the number of calendar days.
    """
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("valid_from")
    )
    return points.withColumn(
        "valid_to", F.date_sub(F.coalesce(next_valid_from, F.lit(until)), 1)
    )


def point_in_time_join(
    facts: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    bins: DateBins,
    how: str = "left",
) -> DataFrame:
    """Join each fact to every interval with the same key that contains its ``date_col``.

    A fact is compared only with the intervals overlapping its bin, not with its key's full history,
    and binning spreads a hot key across partitions. The interval bounds are dropped from the result.
    """
    aliases = {name: f"_interval_{name}" for name in (*keys, "valid_from", "valid_to")}
    conditions = [f"{key} = {aliases[key]}" for key in keys]
    conditions += [
        f"{bins.of(date_col)} = _bin",
        f"{date_col} >= _interval_valid_from",
        f"{date_col} <= _interval_valid_to",
    ]
    binned = _explode_into_bins(intervals, bins).withColumnsRenamed(aliases)
    return facts.join(binned, F.expr(" AND ".join(conditions)), how).drop(
        "_bin", *aliases.values()
    )


def flatten_intervals_by_max(
    intervals: DataFrame, keys: Sequence[str], value_col: str, bins: DateBins
) -> DataFrame:
    """Flatten overlapping intervals into disjoint ones, each with the maximum ``value_col`` valid during it.

    Null is the lowest value, and null keys form a group. Output intervals are also split at bin boundaries.
    Intervals are first clipped to each bin and those with identical bounds aggregated, so the work per key
    and bin is bounded by the bin size, regardless of how many rows the key has.
    """
    bin_start = f"date_add({date_sql(bins.first)}, CAST(_bin * {bins.days} AS INT))"
    clipped = (
        _explode_into_bins(intervals, bins)
        .groupBy(
            F.expr(f"struct({', '.join(keys)}, _bin) AS _cell"),
            F.expr(
                f"IF({bins.of('valid_from')} = _bin, valid_from, {bin_start}) AS _from"
            ),
            F.expr(
                f"IF({bins.of('valid_to')} = _bin, valid_to + 1, {bin_start} + {bins.days}) AS _until"
            ),
        )
        .agg(F.expr(f"max({value_col}) AS _value"))
        .repartition("_cell")
    )
    segments = (
        clipped.selectExpr("_cell", "explode(array(_from, _until)) AS valid_from")
        .selectExpr(
            "*",
            "lead(valid_from) OVER (PARTITION BY _cell ORDER BY valid_from) - 1 AS valid_to",
        )
        .filter("valid_from <= valid_to")
    )
    return (
        segments.join(clipped.hint("merge"), "_cell")
        .filter("valid_from >= _from AND valid_from < _until")
        .groupBy("_cell", "valid_from", "valid_to")
        .agg(F.expr(f"max(_value) AS {value_col}"))
        .selectExpr(
            *(f"_cell.{key}" for key in keys), "valid_from", "valid_to", value_col
        )
    )


def _explode_into_bins(intervals: DataFrame, bins: DateBins) -> DataFrame:
    bin_range_sql = f"sequence({bins.of('valid_from')}, {bins.of('valid_to')})"
    return intervals.filter("valid_from <= valid_to").selectExpr(
        "*", f"explode({bin_range_sql}) AS _bin"
    )
