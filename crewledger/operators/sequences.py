"""A distributed ``lag`` for groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.sources.workspace import checkpoint


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct holding the preceding row in the group, or null. ``order`` must have no ties.

    Range partitioning splits the sorted table evenly, regardless of group sizes. The lag is computed
    within each partition, and only each partition's first and last rows are needed across boundaries.
    """
    sort_columns = [*keys, *order]
    row_struct = f"struct({', '.join(dict.fromkeys([*sort_columns, *df.columns]))})"
    partitioned = checkpoint(
        df.repartitionByRange(*sort_columns).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    def lag_sql(*partition_cols: str) -> str:
        return f"lag({row_struct}) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)})"

    boundary_lags = (
        partitioned.groupBy("_slice")
        .agg(
            F.expr(f"min({row_struct}) AS _first"),
            F.expr(f"max({row_struct}) AS _last"),
        )
        .selectExpr(
            "_slice",
            "posexplode(array_distinct(array(_first, _last))) AS (_place, _edge)",
        )
        .selectExpr("_slice", "_place", "_edge.*")
        .selectExpr(*keys, "_slice", "_place", f"{lag_sql(*keys)} AS _handed_on")
        .filter("_place = 0")
    )
    return (
        partitioned.selectExpr("*", f"{lag_sql(*keys, '_slice')} AS _within")
        .join(boundary_lags, [*keys, "_slice"], "left")
        .selectExpr(*df.columns, "coalesce(_within, _handed_on) AS previous")
    )
