"""A Spark SQL equi-join that stays balanced even when a join key is skewed on both sides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.operators.joins import skew_join
from crewledger.sources.workspace import checkpoint_with_metrics

# Target number of full tiles per task, high enough for hash partitioning to balance the load.
TILES_PER_TASK = 16


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, block_rows: int
) -> DataFrame:
    """Inner join on ``key``, salting both sides into tiles of about ``block_rows`` rows per side.

    Adaptive query execution sizes tasks by a join's input bytes, so a small input with a large output stays in one
    task. This join counts the output rows first and derives the partition count from that. Both sides are read twice.
    """
    tagged_keys = left.selectExpr(key, "1 AS n_left", "0 AS n_right").union(
        right.selectExpr(key, "0", "1")
    )
    key_counts = tagged_keys.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in ("n_left", "n_right"))
    )
    matched_counts, metrics = checkpoint_with_metrics(
        key_counts.filter("n_left > 0 AND n_right > 0"), pairs="sum(n_left * n_right)"
    )
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        shuffle_partitions, (metrics["pairs"] or 0) // (TILES_PER_TASK * block_rows**2)
    )

    def count_blocks(side: str) -> Column:
        return F.ceil(F.col(f"n_{side}") / block_rows)

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            skew_join(df, matched_counts, [key])
            .withColumn(f"_{side}", F.pmod(F.xxhash64(*df.columns), count_blocks(side)))
            .withColumn(
                f"_{other_side}",
                F.explode(F.sequence(F.lit(0), count_blocks(other_side) - 1)),
            )
            .drop("n_left", "n_right")
            .repartition(num_partitions, *tile_keys)
        )

    tile_keys = [key, "_left", "_right"]
    return (
        salt_and_replicate(left, "left", "right")
        .join(salt_and_replicate(right, "right", "left").hint("merge"), tile_keys)
        .drop(*tile_keys[1:])
    )
