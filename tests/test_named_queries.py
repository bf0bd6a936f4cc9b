"""Compare each named query with its reference SQL on the sample dataset with the most data quality issues."""

import re

import pytest

from crewledger.catalog import NAMED_QUERIES
from crewledger.statements import SqlStatements
from tests.comparing import assert_matches_sql
from tests.explaining import intermediate_plans, get_plan
from tests.sessions import NO_BROADCAST_SETTINGS, configured, get_dirty_sample_dir

STATEMENTS = SqlStatements()
QUERIES_WITH_SQL = [name for name in NAMED_QUERIES if name in STATEMENTS]
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


def assert_matches_and_get_plans(spark, query_name):
    with intermediate_plans() as plans:
        result_df = NAMED_QUERIES[query_name](spark, get_dirty_sample_dir())
    assert (
        assert_matches_sql(result_df, STATEMENTS[query_name], get_dirty_sample_dir())
        > 0
    )
    return "\n".join([*plans, get_plan(result_df)])


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_without_cross_joins_or_python_udfs(spark, name):
    assert not UNSCALABLE_OPERATORS.findall(assert_matches_and_get_plans(spark, name))


@pytest.mark.parametrize(
    "name",
    ["movement_ledger", "snapshot_load", "compensation_report", "payment_outliers"],
)
def test_query_matches_reference_sql_with_broadcast_disabled(spark, name):
    with configured(spark, NO_BROADCAST_SETTINGS):
        assert not re.findall(
            "BroadcastExchange", assert_matches_and_get_plans(spark, name)
        )


def test_only_exempt_queries_lack_reference_sql():
    assert set(NAMED_QUERIES) - set(QUERIES_WITH_SQL) == {
        "approx_payment_quantiles",
        "approx_people_by_unit",
        "attrition_risk",
        "compensation_report_publish",
        "pay_mix_segments",
        "rule_change_impact",
        "salary_benchmark_model",
    }
