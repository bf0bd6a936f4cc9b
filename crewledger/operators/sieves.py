"""Bloom filters that identify, without a shuffle, the rows of a large table that cannot match in a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.rows import quote_columns
from crewledger.operators.joins import (
    BYTES_PER_VALUE,
    get_broadcast_limit,
    checkpoint_and_check_size,
)

# With four bits set per key and this many keys per 64-bit word, the false positive rate is about 0.5%.
KEYS_PER_WORD = 4


class KeyBloomFilter:
    """A Bloom filter built from the materialised table ``keys``, for rows with the same key column names and types.

    Every row is returned by either :meth:`passing` or :meth:`ruled_out`, and equal keys get the same result. The
    filter size is capped at the broadcast limit; beyond that capacity, additional keys raise the false positive rate.
    """

    def __init__(self, keys: DataFrame):
        max_words = get_broadcast_limit(keys.sparkSession) // (2 * BYTES_PER_VALUE)
        self._words = None
        if max_words > 0:
            self._digest = (
                f"xxhash64({', '.join(quote_columns(keys.columns))}) AS _digest"
            )
            self._place = f"shiftrightunsigned(_digest, 24) % {min(max_words, 1 + keys.count() // KEYS_PER_WORD)}"
            self._mask = " | ".join(
                f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
                for shift in (0, 6, 12, 18)
            )
            hashes_by_word = keys.selectExpr(self._digest).groupBy(
                F.expr(f"{self._place} AS _place")
            )
            self._words = hashes_by_word.agg(
                F.expr(f"bit_or({self._mask}) AS _word")
            ).hint("broadcast")

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return df if self._words is None else self._with_unset_bits(df, "= 0")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.limit(0) if self._words is None else self._with_unset_bits(df, "<> 0")

    def _with_unset_bits(self, df: DataFrame, comparison: str) -> DataFrame:
        return (
            df.selectExpr("*", self._digest)
            .join(self._words, F.expr(f"{self._place} = _place"), "left")
            .filter(f"(({self._mask}) & ~coalesce(_word, 0L)) {comparison}")
            .drop("_digest", "_place", "_word")
        )


def should_use_bloom_filter(spark: SparkSession, value_count: int) -> bool:
    """Return whether shuffling ``value_count`` values costs more than an extra scan with a :class:`KeyBloomFilter`."""
    return 0 < get_broadcast_limit(spark) < value_count * BYTES_PER_VALUE


def bloom_filter_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a selective inner join that avoids shuffling unmatched ``left`` rows, even if ``right`` cannot be broadcast."""
    checkpointed, is_small = checkpoint_and_check_size(right)
    if is_small:
        return left.join(checkpointed.hint("broadcast"), list(keys))
    return (
        KeyBloomFilter(checkpointed.select(*keys))
        .passing(left)
        .join(checkpointed.hint("merge"), list(keys))
    )
