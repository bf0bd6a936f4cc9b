"""Test how the base pay reconciliation is partitioned across tasks."""

from crewledger.plans.audits import payments
from crewledger.plans.audits.queries import base_pay_reconciliation
from crewledger.statements import SqlStatements
from tests.building import make_payment, make_salary, write_sources
from tests.comparing import assert_matches_sql
from tests.explaining import get_shuffle_stats


def test_partition_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    salary_rows = [make_salary(i, None, "2025-01") for i in range(200)]
    base_pay = {"element_group_name_ru": payments.BASE_PAY_GROUP}
    payment_rows = [
        make_payment(i % 150 + 100, "2025-01-20", 500, **base_pay) for i in range(200)
    ]
    source_dir = write_sources(
        tmp_path, salary_details=salary_rows, payments=payment_rows
    )
    monkeypatch.setattr(payments, "AMOUNTS_PER_TASK", 10)
    discrepancies = base_pay_reconciliation(spark, source_dir)
    assert (
        min(
            num_tasks
            for schema, _, num_tasks in get_shuffle_stats(discrepancies)
            if "assignment_id" in schema
        )
        >= 40
    )
    assert (
        assert_matches_sql(
            discrepancies, SqlStatements()["base_pay_reconciliation"], source_dir
        )
        == 200
    )
