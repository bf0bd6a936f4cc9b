"""Compare MAD outlier detection with a full-sort reference on distributions that stress its bounds."""

import random
from collections import Counter
from decimal import Decimal
from statistics import median_low

import pytest

from crewledger.operators.outliers import find_mad_outliers
from tests.comparing import collect_rows
from tests.explaining import intermediate_sizes
from tests.sessions import NO_BROADCAST_SETTINGS, configured

COLUMNS = "key string, value decimal(18,2)"

# One sampler per distribution, each returning an amount in cents.
DISTRIBUTIONS = {
    "skewed": lambda rng: round(rng.lognormvariate(10, 2)),
    "both signs": lambda rng: round(rng.gauss(0, 1) ** 3 * 1000),
    "mostly one band": lambda rng: 10**9 + round(rng.gauss(0, 1) ** 5 * 50),
    "few values": lambda rng: rng.choice([100] * 4 + [101] * 3 + [99, 5000]),
    "half equal": lambda rng: rng.choice([777, rng.randrange(10**6)]),
    "mostly equal": lambda rng: rng.choice([5] * 9 + [10**7]),
    "two humps": lambda rng: rng.choice([10**3, 10**8]) + rng.randrange(50),
    "extremes": lambda rng: rng.choice([1 - 10**18, 10**18 - 1, *range(8)]),
}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(5)
    samples = {
        f"{name} {size}": [Decimal(sampler(rng)) / 100 for _ in range(size)]
        for name, sampler in DISTRIBUTIONS.items()
        for size in (4, 5, 6, 31, 200, 1001)
    }
    return {**samples, None: samples["skewed 200"]}


def reference_outliers(groups, factor, min_group_rows):
    for key, values in groups.items():
        median = median_low(values)
        mad = median_low(abs(value - median) for value in values)
        if len(values) >= min_group_rows and mad:
            yield from (
                (key, value, median, mad)
                for value in values
                if abs(value - median) > factor * mad
            )


@pytest.mark.parametrize(("factor", "settings"), [(20, {}), (1, NO_BROADCAST_SETTINGS)])
def test_outliers_median_and_mad_match_full_sort(spark, groups, factor, settings):
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in (*values, None)],
        COLUMNS,
    )
    with configured(spark, settings):
        actual = collect_rows(
            find_mad_outliers(df, ["key"], "value", factor, min_group_rows=5)
        )
    assert actual and Counter(actual) == Counter(
        reference_outliers(groups, factor, min_group_rows=5)
    )


def test_hot_key_with_distinct_values_materializes_few_rows(spark):
    df = spark.range(200_000).selectExpr(
        "'hot' AS key", "CAST(IF(id = 0, 1e9, id) AS DECIMAL(18,2)) AS value"
    )
    with intermediate_sizes() as row_counts:
        actual = collect_rows(
            find_mad_outliers(df, ["key"], "value", 20, min_group_rows=30)
        )
    assert actual == [("hot", 10**9, 100_000, 50_000)]
    assert max(row_counts) < 200_000 // 40


def test_empty_input_has_no_outliers(spark):
    assert find_mad_outliers(
        spark.createDataFrame([], COLUMNS), ["key"], "value", 20, min_group_rows=1
    ).isEmpty()
