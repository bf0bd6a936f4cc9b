"""Helpers for adding result columns to a caller's DataFrame without column name collisions.

Every operator computes its result on its own narrow DataFrame and attaches it with these helpers. An input column
with the same name as a result column is replaced; all others pass through unchanged.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not exist in ``df``."""
    existing = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column.

    The struct passes through a generator so that later filters and projections cannot recompute it.
    """
    temp_col = unused_column_name(df)
    packed = df.select("*", F.explode(F.array(struct)).alias(temp_col))
    return packed.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in packed.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, Column],
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Null-safe join ``lookup_df`` as struct ``output_col``; ``keys`` maps its key columns to expressions on ``df``."""
    packed = lookup_df.select(F.struct("*").alias(output_col))
    return df.join(
        packed,
        [value.eqNullSafe(F.col(output_col)[key]) for key, value in keys.items()],
        how,
    )


def anti_join(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Return the rows of ``df`` for which :func:`lookup_join` finds no match."""
    return lookup_join(df, lookup_df, keys, unused_column_name(df), "left_anti")


def select_with_keys(
    df: DataFrame, keys: Mapping[str, Column], *columns: Column | str
) -> DataFrame:
    """Select the aliased ``keys`` and ``columns``. Explode afterwards, or the keys are recomputed for each element."""
    return df.select(*(value.alias(key) for key, value in keys.items()), *columns)


def transform_column_subset(
    df: DataFrame, subset: Sequence[str], func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that may read and change only the ``subset`` columns, and return just the columns of ``df``."""
    temp_col = unused_column_name(df)
    other_columns = [column for column in df.columns if column not in subset]
    passthrough = (
        [
            F.struct(
                *("`" + column.replace("`", "``") + "`" for column in other_columns)
            ).alias(temp_col)
        ]
        if other_columns
        else []
    )
    result = func(df.select(*subset, *passthrough))
    return result.select(
        *(
            column if column in subset else F.col(temp_col)[column].alias(column)
            for column in df.columns
        )
    )
