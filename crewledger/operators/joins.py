"""Skew-tolerant joins, and the size check applied before every explicit broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from crewledger.sources.workspace import checkpoint_with_metrics

FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
BROADCAST_LIMIT_SETTING = "spark.crewledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Estimated broadcast size of one value, including hash table overhead but excluding variable-length content.
BYTES_PER_VALUE = 16


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join ``left`` to a table aggregated on the join keys, allowing skewed partitions to be split.

    Adaptive query execution (AQE) splits a skewed partition only when both inputs come directly from a
    shuffle. An aggregate on the join keys is already partitioned and is not shuffled again, which pins a
    hot key to one task. Adding a hash of the keys to the join condition forces a shuffle of that small
    side. Unless already configured, the session is also set to split even if that adds a later shuffle.
    """
    conf = left.sparkSession.conf
    if conf.get(FORCE_SKEW_JOIN_SETTING, None) is None:
        conf.set(FORCE_SKEW_JOIN_SETTING, "true")
    key_hash = f"xxhash64({', '.join(keys)})"
    right_aliases = {name: f"_other_{name}" for name in ("_hash", *keys)}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{name} {equality_op} {alias}" for name, alias in right_aliases.items()
    )
    left_hashed = left.selectExpr("*", f"{key_hash} AS _hash")
    right_hashed = right.selectExpr("*", f"{key_hash} AS _hash").withColumnsRenamed(
        right_aliases
    )
    return left_hashed.join(right_hashed, F.expr(condition), how).drop(
        "_hash", *right_aliases.values()
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, on: Column, right_join_cols: Sequence[str]
) -> DataFrame:
    """Left join to a possibly skewed ``right``; ``right_join_cols`` lists its columns referenced by ``on``.

    AQE cannot split the right side of a left outer join, but it can for an inner join. Unmatched rows
    are found separately, with an anti join against the distinct values of ``right_join_cols``.
    """
    unmatched = left.join(right.select(*right_join_cols).distinct(), on, "left_anti")
    return left.join(right, on).unionByName(unmatched, allowMissingColumns=True)


def join_with_multiplicity(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of an inner join, with the number of ``copies`` a regular join would produce.

    Each side is deduplicated first, so m and n duplicates produce one row rather than m * n.
    """
    left_counts = left.groupBy(*left.columns).agg(F.expr("count(*) AS _left"))
    right_counts = right.groupBy(*right.columns).agg(F.expr("count(*) AS _right"))
    joined = left_counts.join(right_counts, list(keys))
    return joined.selectExpr("*", "_left * _right AS copies").drop("_left", "_right")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a broadcast requested by this library."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a join input and hint a broadcast join if it is small, or a sort-merge join otherwise.

    Intended for inputs that are usually tiny but grow with the data. AQE would also detect a small
    input, but only after shuffling the large side.
    """
    checkpointed, is_small = checkpoint_and_check_size(df)
    return checkpointed.hint("broadcast" if is_small else "merge")


def checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint a join input and report whether its estimated size is within :func:`get_broadcast_limit`."""
    row_size_sql = " + ".join(
        _value_size_sql(field.name, field.dataType) for field in df.schema
    )
    checkpointed, metrics = checkpoint_with_metrics(
        df, size=f"coalesce(sum({row_size_sql}), 0)"
    )
    return checkpointed, metrics["size"] <= get_broadcast_limit(df.sparkSession)


def _value_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the broadcast size of a value in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        content_size = f"octet_length({value_sql})"
    elif isinstance(data_type, StructType):
        content_size = " + ".join(
            _value_size_sql(f"{value_sql}.{field.name}", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        content_size = f"aggregate({value_sql}, 0L, (total, item) -> total + {_value_size_sql('item', data_type.elementType)})"
    else:
        return str(BYTES_PER_VALUE)
    return f"{BYTES_PER_VALUE} + coalesce({content_size}, 0)"
