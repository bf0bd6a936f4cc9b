"""Diff two versions of a wide table that may contain duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.functions.rows import fingerprint
from crewledger.functions.text import text_sql
from crewledger.operators.joins import broadcast_if_small, skew_join


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``change``, ``old_rows``, ``new_rows`` and ``changed_columns`` for each key whose rows differ.

    ``change`` is ``added``, ``removed`` or ``changed``. ``changed_columns`` is set only for ``changed`` keys. It lists,
    alphabetically, the columns whose values differ as multisets, and is empty if values only moved between rows. Nulls
    are compared like any other key or value.

    Rows are compared by summing 64-bit hashes, so they are never joined pairwise and hot keys are aggregated map-side.
    The first scan shuffles one checksum per key; the second computes per-column checksums for differing keys only.
    """
    combined = old.selectExpr("*", "-1 AS _sign").unionByName(
        new.selectExpr("*", "1 AS _sign")
    )
    value_columns = sorted(set(old.columns) - set(keys))

    def checksum_differs_sql(*columns: str) -> str:
        return f"sum(CAST({fingerprint(columns)} AS DECIMAL(19)) * _sign) <> 0"

    agg_exprs = (
        "count_if(_sign < 0) AS old_rows",
        "count_if(_sign > 0) AS new_rows",
        f"{checksum_differs_sql(*value_columns)} AS _differs",
    )
    changed_keys = (
        combined.groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
        .filter("_differs")
        .drop("_differs")
    )
    changed_columns_sql = ", ".join(
        f"IF({checksum_differs_sql(name)}, {text_sql(name)}, NULL)"
        for name in value_columns
    )
    return (
        skew_join(combined, broadcast_if_small(changed_keys), keys, null_safe=True)
        .groupBy(*keys, "old_rows", "new_rows")
        .agg(F.expr(f"concat_ws(',', {changed_columns_sql}) AS _names"))
        .selectExpr(
            *keys,
            "CASE 0 WHEN old_rows THEN 'added' WHEN new_rows THEN 'removed' ELSE 'changed' END AS change",
            "old_rows",
            "new_rows",
            "IF(old_rows > 0 AND new_rows > 0, _names, NULL) AS changed_columns",
        )
    )
