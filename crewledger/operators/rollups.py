"""Hierarchical rollups of sums and exact distinct counts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roll_up(
    df: DataFrame,
    *,
    member: str,
    leaf: Sequence[str],
    to_nodes: Callable[[DataFrame], DataFrame],
    node: Sequence[str],
    within: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the ``sums`` and the distinct count of non-null ``members`` per ``within`` and ``node``.

    ``to_nodes`` expands each row to one row per node containing its ``leaf`` and adds the ``node``
    columns. Most members belong to a single leaf and cannot be double counted, so they are pre-aggregated
    to one row per leaf before that expansion. Only members of multiple leaves are expanded individually.
    """
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in sums]
    in_multiple_leaves = (
        f"count(*) OVER (PARTITION BY {', '.join([member, *within])}) > 1"
    )
    leaf_totals = (
        df.groupBy(member, *within, *leaf)
        .agg(F.expr(f"IF({member} IS NULL, 0L, 1L) AS members"), *sum_exprs)
        .selectExpr("*", f"IF({in_multiple_leaves}, {member}, NULL) AS _shared")
        .groupBy("_shared", *within, *leaf)
        .agg(F.expr("sum(members) AS members"), *sum_exprs)
    )
    return (
        to_nodes(leaf_totals)
        .groupBy("_shared", *within, *node)
        .agg(F.expr("IF(_shared IS NULL, sum(members), 1) AS members"), *sum_exprs)
        .groupBy(*within, *node)
        .agg(F.expr("sum(members) AS members"), *sum_exprs)
    )
