"""Query plan tests for pruning, pushdown and pre-shuffle reduction, which determine cost on large tables."""

import re

import pytest

from crewledger.catalog import NAMED_QUERIES
from crewledger.operators.joins import BROADCAST_LIMIT_SETTING
from crewledger.plans.compensation import queries as compensation
from crewledger.plans.ledger import queries as ledger
from crewledger.plans.ledger.snapshots import filter_periods
from crewledger.plans.pay import queries as pay
from crewledger.sources.schemas import INT, TEXT, record
from crewledger.sources.stores import PartitionedStore
from tests.building import make_df
from tests.explaining import counted_jobs, intermediate_plans, get_plan
from tests.sessions import NO_BROADCAST_SETTINGS, configured, sample


def find_plan_nodes(plan, node_type, containing=""):
    """Return the descriptions of a formatted plan's nodes of the given type, optionally filtered by substring."""
    nodes = re.findall(
        rf"^\(\d+\) {node_type}.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL
    )
    return [node for node in nodes if containing in node]


def test_top_earners_pushes_down_filters_prunes_columns_and_scans_each_fact_table_once(
    spark,
):
    plan = get_plan(pay.top_earners(spark, sample("sf0.001")))
    (payments_scan,) = find_plan_nodes(plan, "Scan parquet", "payments.parquet")
    (salaries_scan,) = find_plan_nodes(plan, "Scan parquet", "salary_details.parquet")
    assert "GreaterThanOrEqual(payment_day_dt,2023-07-01)" in payments_scan
    assert "EqualTo(element_group_name_ru" in payments_scan
    assert "GreaterThanOrEqual(mth_id,202307)" in salaries_scan
    assert (
        "ReadSchema: struct<login:string,mth_id:int,salary_amount:decimal(18,2)>"
        in salaries_scan
    )
    assert find_plan_nodes(plan, "WindowGroupLimit", "Partial")


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("movement_ledger", ["headcount_snapshots"]),
        ("compensation_report", ["salary_details", "assignments"]),
        ("payment_outliers", ["payments"]),
    ],
)
def test_large_tables_are_scanned_twice(spark, name, tables):
    with intermediate_plans() as plans:
        plans.append(get_plan(NAMED_QUERIES[name](spark, sample("sf0.001"))))
    for table in tables:
        assert (
            len(
                find_plan_nodes("\n\n".join(plans), "Scan parquet", f"/{table}.parquet")
            )
            == 2
        )


def test_report_runs_fewer_than_eighty_jobs(spark):
    with counted_jobs(spark) as jobs:
        compensation.compensation_report(spark, sample("sf0.01")).write.format(
            "noop"
        ).mode("overwrite").save()
    assert 40 < len(jobs) < 80


def test_ledger_shuffles_full_rows_once_and_never_materializes_them(spark):
    with configured(
        spark, NO_BROADCAST_SETTINGS
    ), intermediate_plans() as materialized_plans:
        final_plan = get_plan(ledger.movement_ledger(spark, sample("sf0.001")))
    assert len(
        find_plan_nodes(final_plan, "Exchange", "first#")
    ) == 1 and not find_plan_nodes(final_plan, "Exchange", "row#")
    assert not any(
        "department_concat_hier" in node
        for plan in materialized_plans
        for node in find_plan_nodes(plan, "AdaptiveSparkPlan")
    )


def test_earliest_contract_version_is_selected_before_shuffle(spark):
    assert find_plan_nodes(
        get_plan(compensation.contract_labels(spark, sample("sf0.001"))),
        "WindowGroupLimit",
        "Partial",
    )


def test_movement_causes_does_not_shuffle_descriptive_columns_with_broadcast_disabled(
    spark,
):
    with configured(
        spark, {BROADCAST_LIMIT_SETTING: "-1"}
    ), intermediate_plans() as plans:
        plans.append(get_plan(ledger.movement_causes(spark, sample("sf0.001"))))
    shuffles = find_plan_nodes("\n\n".join(plans), "Exchange")
    assert shuffles
    assert not any("department_concat_hier" in shuffle for shuffle in shuffles)


def test_period_filter_prunes_store_partitions(spark, tmp_path):
    store = PartitionedStore(
        spark, str(tmp_path), record(period_name=TEXT, value=INT), ["period_name"]
    )
    store.overwrite(
        make_df(spark, "period_name string, value int", [("JAN", 1), ("FEB", 2)])
    )
    assert re.search(
        r"PartitionFilters: \[.*FEB", get_plan(filter_periods(store.read(), ["FEB"]))
    )
