"""Tests that Bloom filters prune rows before a join without dropping any matches."""

import pytest

from crewledger.operators.joins import BROADCAST_LIMIT_SETTING
from crewledger.operators.sieves import KeyBloomFilter, bloom_filter_join
from tests.explaining import get_shuffle_stats
from tests.sessions import configured


@pytest.mark.parametrize(
    ("limit", "most_passing"), [("1000000", 600), ("64", 5000), ("-1", 5000)]
)
def test_bloom_filter_splits_all_rows_without_false_negatives(
    spark, limit, most_passing
):
    df = spark.range(5000).selectExpr(
        "id", "nullif(id, 10) AS number", "IF(id % 3 = 0, NULL, 'x') AS word"
    )
    with configured(spark, {BROADCAST_LIMIT_SETTING: limit}):
        bloom_filter = KeyBloomFilter(df.filter("id % 10 = 0").select("number", "word"))
    candidate_ids, excluded_ids = (
        [row.id for row in filter_fn(df).collect()]
        for filter_fn in (bloom_filter.passing, bloom_filter.ruled_out)
    )
    assert sorted(candidate_ids + excluded_ids) == list(range(5000))
    assert (
        set(range(0, 5000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_passing
    )


def test_empty_bloom_filter_excludes_all_rows(spark):
    bloom_filter = KeyBloomFilter(spark.range(0))
    assert (
        bloom_filter.passing(spark.range(9)).count(),
        bloom_filter.ruled_out(spark.range(9)).count(),
    ) == (0, 9)


def test_bloom_filter_join_shuffles_few_unmatched_rows(spark):
    right_df = spark.range(400).selectExpr("id div 2 * 50 AS id", "id AS place")
    with configured(spark, {BROADCAST_LIMIT_SETTING: "4000"}):
        joined_df = bloom_filter_join(spark.range(10_000), right_df, ["id"])
    assert max(count for _, count, _ in get_shuffle_stats(joined_df)) <= 400
    assert sorted(joined_df.collect()) == sorted(right_df.collect())
