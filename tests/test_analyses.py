"""Test analyses and audits on boundary cases small enough to verify by hand."""

from datetime import date

import pytest

from crewledger.config import OPEN_END_DATE
from crewledger.plans.audits import queries as audits
from crewledger.plans.models import queries as models
from crewledger.plans.pay import income
from crewledger.plans.pay import queries as pay
from crewledger.plans.workforce import queries as workforce
from tests.building import (
    make_assignment,
    make_df,
    make_lookup,
    month_range,
    make_payment,
    period,
    make_fx_rate,
    snapshot,
    write_sources,
)
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_rows(
        query(spark, write_sources(tmp_path, **tables))
    )


def version(start, end, assignment_id=1, **columns):
    return make_assignment(
        assignment_id,
        "anna",
        effective_start_date=start,
        effective_end_date=end,
        **columns
    )


def test_trailing_year_window_spans_365_days(run):
    payments = [
        make_payment(1, "2023-01-01", 1),
        make_payment(1, "2023-12-31", 10),
        make_payment(1, "2024-01-01", 100),
    ]
    pay_elements = [make_lookup(1, "PAY_BONUS", description="Annual bonus")]
    rows = run(pay.trailing_variable_pay, payments=payments, lookups=pay_elements)
    assert [row[-2:] for row in sorted(rows)] == [(1, 1), (11, 2), (110, 2)]


def test_payment_joins_to_latest_started_version_and_highest_fx_rate(run):
    versions = [
        version("2020-01-01", OPEN_END_DATE, department_id=1),
        version("2024-03-10", "2024-03-20", department_id=2),
    ]
    payment_dates = ("2024-03-09", "2024-03-20", "2024-03-21", "2019-12-31")
    rates = [
        make_fx_rate("USD", "2024-01-01", OPEN_END_DATE, 2),
        make_fx_rate("USD", "2024-03-21", "2024-03-21", 5),
    ]
    payments = [
        make_payment(1, payment_date, 10, currency_id="USD")
        for payment_date in payment_dates
    ]
    rows = run(
        pay.payroll_cost_by_department,
        assignments=versions,
        payments=payments,
        fx_rates=rates,
    )
    assert_same_rows(
        rows, [(202403, 1, 2, 0, 70), (202403, 2, 1, 0, 20), (201912, None, 1, 1, 0)]
    )


def test_income_distribution(spark):
    amounts = {"equal": [5, 5, 5], "spread": [1, 1, 2, 6, 0]}
    rows = [
        ("eff", 1, currency, amount)
        for currency in amounts
        for amount in amounts[currency]
    ]
    incomes = make_df(
        spark,
        "basis string, year_nr int, main_currency string, income decimal(18,2)",
        rows,
    )
    expected = [("equal", 1, 3, 15, 5, 1 / 3, 0.0), ("spread", 1, 4, 10, 1, 0.6, 0.4)]
    assert_same_rows(
        collect_rows(income.compute_income_distribution(incomes)), expected
    )


def test_outlier_must_exceed_twenty_deviations_in_a_group_of_thirty(run):
    amounts = [99, 100, 101] * 9 + [120, 121, 79]
    payments = [make_payment(1, "2024-01-01", amount) for amount in amounts]
    payments += [
        make_payment(1, "2024-01-01", amount, currency_id="USD")
        for amount in amounts[1:]
    ]
    rows = run(audits.payment_outliers, payments=payments)
    assert sorted((row[1], *row[-3:]) for row in rows) == [
        ("RUB", 79, 100, 1),
        ("RUB", 121, 100, 1),
    ]


def test_timeline_audit_merges_adjacent_intervals_and_ignores_duplicates(run):
    versions = [
        *[version("2024-01-01", "2024-01-10")] * 2,
        version("2024-01-11", "2024-01-20"),
        version("2024-01-25", OPEN_END_DATE),
        version("2024-02-01", "2024-02-10"),
        version("2024-02-11", OPEN_END_DATE),
        version("2023-05-02", "2023-05-01"),
    ]
    assert sorted(run(audits.assignment_timeline_audit, assignments=versions)) == [
        (1, "gap", date(2024, 1, 21), date(2024, 1, 24)),
        (1, "inverted", date(2023, 5, 2), date(2023, 5, 1)),
        (1, "overlap", date(2024, 2, 1), OPEN_END_DATE),
    ]


def test_employment_spells_split_at_missing_month_but_not_at_year_boundary(run):
    rows = [
        snapshot("2023-12", 1),
        snapshot("2024-01", 1, is_maternity=1),
        snapshot("2024-04", 1),
    ]
    assert sorted(
        run(
            workforce.employment_spells,
            headcount_snapshots=[snapshot("2023-11", None), *rows, *rows],
        )
    ) == [
        (1, 1, 202312, 202401, 2, 1, 0, None, False, False),
        (1, 2, 202404, 202404, 1, 0, 0, 2, False, True),
    ]


def test_vacancy_chain_and_swap(run):
    def make_tenure(position_id, party_id, start, end=OPEN_END_DATE):
        return version(start, end, position_id=position_id, party_id=party_id)

    chain = [
        make_tenure(1, 1, "2020-01-01", "2023-12-31"),
        make_tenure(1, 2, "2024-02-01"),
    ]
    chain += [
        make_tenure(2, 2, "2020-01-01", "2024-01-31"),
        make_tenure(2, 3, "2024-03-01"),
    ]
    swap = [make_tenure(n, n, "2020-01-01", "2024-04-30") for n in (8, 9)]
    swap += [make_tenure(n, 17 - n, "2024-05-01") for n in (8, 9)]
    assert sorted(run(workforce.vacancy_chains, assignments=chain + swap)) == [
        (1, 2, 2, date(2024, 3, 1), True),
        (2, 3, 1, date(2024, 3, 1), False),
        (8, 9, 2, date(2024, 5, 1), False),
        (9, 8, 2, date(2024, 5, 1), False),
    ]


def test_departments_in_a_cycle_have_totals_but_no_root(run):
    parents = {1: 404, 2: 1, 3: 4, 4: 3}
    departments = [
        make_lookup(dept_id, "DEPARTMENT", parent_id=parent)
        for dept_id, parent in parents.items()
    ]
    assignments = [
        make_assignment(assignment_id, None, department_id=dept_id)
        for assignment_id, dept_id in ((1, 1), (1, 2), (2, 2), (3, 3))
    ]
    rows = run(
        workforce.department_tree_rollup, lookups=departments, assignments=assignments
    )
    assert sorted(rows) == [
        (1, 1, 0, 1, 2),
        (2, 1, 1, 2, 2),
        (3, None, None, 1, 1),
        (4, None, None, 0, 1),
    ]


def test_unit_with_full_outflow_projects_zero_headcount_and_transfers_to_next_unit(run):
    rows = [snapshot("2024-01", 1, bo_id=1), snapshot("2024-01", 2, bo_id=1)]
    rows += [snapshot("2024-02", 1, bo_id=2), snapshot("2024-02", 3, bo_id=1)]
    expected = [
        (unit, horizon, headcount)
        for unit, headcount in ((1, 0.0), (2, 1.5))
        for horizon in range(1, 13)
    ]
    assert_same_rows(
        run(models.workforce_flow_projection, headcount_snapshots=rows), expected
    )


def test_trend_fills_missing_months_with_zero_and_clamps_forecast_at_zero(run):
    months = month_range("2024-10", 3)
    rows = [snapshot(months[0], 1, 7, bo_id=1), snapshot(months[2], 1, 5, bo_id=1)]
    actual = run(
        models.headcount_trend_forecast,
        headcount_snapshots=rows,
        gl_periods=map(period, months),
    )
    assert_same_rows(
        actual,
        [
            (1, 202501 + n, -1.0, forecast)
            for n, forecast in enumerate([2.0, 1.0, 0, 0, 0, 0])
        ],
    )
