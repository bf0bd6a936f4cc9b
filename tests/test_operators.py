"""Compare the DataFrame operators with brute-force references on random rows with a hot key, ties and nulls."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from crewledger.config import OPEN_END_DATE
from crewledger.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_with_multiplicity,
    skew_join,
)
from crewledger.operators.ranks import rank_distinct_values, get_values_at_ranks
from crewledger.operators.rollups import roll_up
from crewledger.operators.sequences import with_previous_row
from crewledger.operators.temporal import (
    DateBins,
    flatten_intervals_by_max,
    point_in_time_join,
)
from tests.building import make_df
from tests.comparing import collect_rows
from tests.explaining import get_plan
from tests.sessions import configured

DAYS = [date(2024, 1, 1) + timedelta(offset) for offset in range(60)]
KEYS = ["hot", "hot", "hot", "a", "b", None]

# Bins covering the full date range, bins with most dates out of range, and a single bin.
BINNINGS = [
    DateBins(DAYS[0], DAYS[-1], 8),
    DateBins(DAYS[25], DAYS[33], 3),
    DateBins(DAYS[0], DAYS[0], 1),
]


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def intervals(rng):
    end_dates = [*DAYS, OPEN_END_DATE, None]
    column_choices = (KEYS, [*DAYS, None], end_dates, [None, *range(9)])
    return [tuple(map(rng.choice, column_choices)) for _ in range(50)]


def make_intervals_df(spark, intervals):
    return make_df(
        spark, "key string, valid_from date, valid_to date, value int", intervals
    )


def reference_interval_lookup(intervals, key, day):
    return [
        value
        for interval_key, start, end, value in intervals
        if interval_key == key and start and end and start <= day <= end
    ]


@pytest.mark.parametrize("bins", BINNINGS)
def test_point_in_time_join_returns_each_match_once(spark, intervals, bins):
    facts = [
        (key, day)
        for key in dict.fromkeys(KEYS)
        for day in (*DAYS, OPEN_END_DATE, None)
    ]
    facts_df = make_df(spark, "key string, day date", facts)
    joined_df = point_in_time_join(
        facts_df, make_intervals_df(spark, intervals), ["key"], "day", bins
    )
    matches = {
        (key, day): (
            reference_interval_lookup(intervals, key, day) if key and day else []
        )
        for key, day in facts
    }
    expected = [
        (*fact, value) for fact, values in matches.items() for value in values or [None]
    ]
    assert Counter(collect_rows(joined_df)) == Counter(expected)


@pytest.mark.parametrize("bins", BINNINGS)
def test_flatten_intervals_keeps_max_value_per_day(spark, intervals, bins):
    flattened = collect_rows(
        flatten_intervals_by_max(
            make_intervals_df(spark, intervals), ["key"], "value", bins
        )
    )
    for key in KEYS:
        for day in (*DAYS, OPEN_END_DATE):
            expected = sorted(
                reference_interval_lookup(intervals, key, day),
                key=lambda value: -1 if value is None else value,
            )[-1:]
            assert reference_interval_lookup(flattened, key, day) == expected


@pytest.fixture
def measurements(rng):
    magnitudes = [0, 1, 1.001, 1.002, 250, 1e9]
    rows = [
        (rng.choice(KEYS), rng.choice(magnitudes) * rng.randint(-3, 9))
        for _ in range(400)
    ]
    return [*rows, ("a", None), ("one", 5.0)]


def group_sorted_values(measurements):
    values_by_key = defaultdict(list)
    for key, value in measurements:
        if value is not None:
            values_by_key[key].append(value)
    return {key: sorted(values) for key, values in values_by_key.items()}


def test_ranks_match_full_sort(spark, measurements):
    ranked_df = rank_distinct_values(
        make_df(spark, "key string, value double", measurements), ["key"], "value"
    )
    assert set(collect_rows(ranked_df)) == {
        (
            key,
            value,
            values.index(value) + 1,
            values.index(value) + values.count(value),
            len(values),
        )
        for key, values in group_sorted_values(measurements).items()
        for value in values
    }


def test_values_at_ranks_match_full_sort(spark, measurements):
    rank_exprs = {
        "lowest": "1",
        "median": "(group_rows + 1) div 2",
        "highest": "group_rows",
    }
    result_df = get_values_at_ranks(
        make_df(spark, "key string, value double", measurements),
        ["key"],
        "value",
        rank_exprs,
    )
    assert set(collect_rows(result_df)) == {
        (key, len(values), values[0], values[(len(values) - 1) // 2], values[-1])
        for key, values in group_sorted_values(measurements).items()
    }


def test_previous_row_is_found_across_partition_boundaries(spark, rng):
    rows = [
        (rng.choice(KEYS[:-1]), position) for position in rng.sample(range(1000), 120)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lagged_df = with_previous_row(
            make_df(spark, "key string, place int", rows), ["key"], ["place"]
        )
        actual = collect_rows(
            lagged_df.selectExpr("key", "place", "previous.place AS before")
        )
    preceding_positions = {
        (key, position): [p for k, p in rows if k == key and p < position]
        for key, position in rows
    }
    assert Counter(actual) == Counter(
        (*row, max(positions, default=None))
        for row, positions in preceding_positions.items()
    )


def test_roll_up_counts_member_of_multiple_leaves_once_per_node(spark, rng):
    leaves = ["a", "ab", "abc", "abd", "x"]
    rows = [
        (rng.choice([None, 0, 0, 0, *range(40)]), rng.choice(leaves), rng.randint(0, 5))
        for _ in range(90)
    ]
    prefixes_expr = "transform(sequence(1, len(leaf)), n -> left(leaf, n))"
    rollup_df = roll_up(
        make_df(spark, "person int, leaf string, hours int", rows),
        member="person",
        leaf=["leaf"],
        to_nodes=lambda df: df.selectExpr("*", f"explode({prefixes_expr}) AS node"),
        node=["node"],
        sums=["hours"],
    )
    rows_by_node = {
        node: [row for row in rows if row[1].startswith(node)] for node in leaves
    }
    assert set(collect_rows(rollup_df)) == {
        (
            node,
            len({person for person, _, _ in subtree_rows} - {None}),
            sum(hours for _, _, hours in subtree_rows),
        )
        for node, subtree_rows in rows_by_node.items()
    }


def test_join_multiplicity_matches_inner_join_row_counts(spark, rng):
    left_df, right_df = (
        make_df(
            spark,
            f"key string, {col_name} int",
            [(rng.choice(KEYS), rng.randint(0, 2)) for _ in range(30)],
        )
        for col_name in "ab"
    )
    multiplicities = {
        row[:-1]: row[-1]
        for row in collect_rows(join_with_multiplicity(left_df, right_df, ["key"]))
    }
    assert multiplicities == Counter(collect_rows(left_df.join(right_df, "key")))


def test_skew_join_splits_hot_key_when_plain_join_to_aggregate_does_not(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    counts_df = skewed_df.groupBy("key").count()
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    skew_join_df = skew_join(skewed_df, counts_df, ["key"])
    plain_join_df = skewed_df.join(counts_df, "key")
    with configured(spark, skew_settings):
        assert Counter(collect_rows(skew_join_df)) == Counter(
            collect_rows(plain_join_df)
        )
    assert ["skew=true" in get_plan(df) for df in (skew_join_df, plain_join_df)] == [
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [("100000", "BroadcastHashJoin"), ("10000", "SortMergeJoin")]
)
def test_broadcast_depends_on_measured_size(spark, limit, join):
    lookup_df = spark.range(50).withColumn("text", F.repeat(F.lit("x"), 1000))
    with configured(spark, {BROADCAST_LIMIT_SETTING: limit}):
        assert join in get_plan(
            spark.range(100).join(broadcast_if_small(lookup_df), "id")
        )
