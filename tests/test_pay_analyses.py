"""Tests for the pay analysis and audit queries on a three-employee dataset with hand-computed expected rows."""

from datetime import date
from decimal import Decimal

import pytest

from crewledger.catalog import NAMED_QUERIES
from crewledger.config import OPEN_END_DATE
from tests.building import (
    RATE_TYPE,
    make_assignment,
    make_grant,
    make_loan,
    make_lookup,
    make_payment,
    period,
    make_fx_rate,
    make_review,
    make_salary,
    snapshot,
    write_sources,
)
from tests.comparing import assert_same_rows, collect_rows

SIGNUP, MORTGAGE = 4, 5
ORG_IDS = {"business_group_id": 1, "legal_entity_id": 2, "department_id": 3}

SOURCE_TABLES = {
    "lookups": [
        make_lookup(1, "BUSINESS_GROUP"),
        make_lookup(2, "LEGAL_ENTITY"),
        make_lookup(3, "DEPARTMENT"),
        make_lookup(SIGNUP, "LOAN_TYPE", meaning="Sign up"),
        make_lookup(MORTGAGE, "LOAN_TYPE", meaning="Mortgage"),
        make_lookup(6, "PAY_BONUS", description="Annual bonus"),
        make_lookup(
            7,
            "GRANT_PRICE",
            attribute1="listed",
            start_date_active="2024-01-01",
            description="8",
        ),
        make_lookup(
            8,
            "GRANT_PRICE",
            attribute1="listed",
            start_date_active="2025-09-01",
            description="10",
        ),
    ],
    "fx_rates": [
        make_fx_rate("USD", "2024-01-01", "2024-12-31", 2),
        make_fx_rate("USD", "2025-02-01", OPEN_END_DATE, 3),
    ],
    "assignments": [
        make_assignment(1, "anna", **ORG_IDS),
        *[make_assignment(2, "boris", **ORG_IDS)] * 2,
        make_assignment(3, "vera", main_asg_flag="N"),
    ],
    "salary_details": [
        make_salary(1, "anna", "2024-06", 600),
        make_salary(1, "anna", "2025-06", 840),
        *(
            make_salary(1, "anna", month, 1000)
            for month in ("2025-07", "2025-08", "2025-09")
        ),
        make_salary(2, "boris", "2025-06", 1200),
        make_salary(2, "boris", "2025-09", 500),
    ],
    "reviews": [
        make_review("anna", "2025-06-01", salary_after_review_val=1500),
        make_review("anna", "2025-07-01"),
    ],
    "payments": [
        make_payment(1, "2024-09-10", 100, currency_id="USD"),
        make_payment(1, "2024-09-10", 1, element_group_name_ru=None),
        make_payment(1, "2024-09-10", 2, tax="A"),
        make_payment(1, "2025-07-01", 3),
        make_payment(1, "2024-09-10", 4, element_name_ru=" Anual  Bonus"),
        make_payment(3, "2024-09-10", 5),
        make_payment(None, "2024-09-11", 6, element_name_ru="Anual Bonus"),
        make_payment(1, "2024-09-10", 7, currency_id="EUR"),
    ],
    "equity_grants": [
        make_grant("anna", 10, "2024-10-01"),
        make_grant("anna", 4, "2025-09-01", grant_id="future"),
        make_grant("boris", 1, "2025-01-15", class_code="unpriced"),
        make_grant("anna", declared="N"),
        make_grant("anna", grant_status="NOT AGREED"),
        make_grant("anna", deals=[{"grant_id_to": "future"}]),
        make_grant("stranger"),
        make_grant("vera", 1, "2026-07-01"),
    ],
    "loans": [
        make_loan(1, SIGNUP, "2025-01-15", 1, currency_id="USD"),
        make_loan(2, SIGNUP, "2025-01-15", 2, currency_id="USD"),
        make_loan(1, SIGNUP, "2021-06-30", 3, loan_id=1),
        make_loan(1, MORTGAGE, "2025-01-15", 4),
        make_loan(1, SIGNUP, "2025-01-15", 5, [1, None], loan_id=2),
        make_loan(3, SIGNUP, "2025-01-15", 6),
    ],
}

EXPECTED = {
    "monthly_salary_forecast": [
        ("anna", 202406, None, 600, 600),
        ("anna", 202506, None, 840, 840),
        ("anna", 202507, None, 1000, 1000),
        ("anna", 202508, 202508, 1000, 1500),
        ("anna", 202509, 202508, 1000, 1500),
        ("anna", 202509, 202509, 1000, 1200),
        ("boris", 202506, None, 1200, 1200),
        ("boris", 202509, None, 500, 500),
    ],
    # Anna ties with Boris's 1200 salary: 840 salary + 100 bonus * FX rate 3 + 10 vested units * gain 3 * FX rate 2.
    "top_earners": [
        ("anna", "RUB", 1, 1200, 600, 2.0, 0.05),
        ("boris", "RUB", 1, 1200, 0, None, 0.0),
    ],
    "review_budget_impact": [
        (202507, "RUB", 1, 0, 1000, 1000, 0),
        (202508, "RUB", 1, 1, 1000, 1500, 500),
        (202509, "RUB", 2, 1, 1500, 1700, 200),
    ],
    "fx_revaluation_gap": [(2024, "USD", "RUB", RATE_TYPE, 100, 300, 200, 100)],
    "vesting_price_scenarios": [
        (percent, 202509, None, "USD", 1, underwater, value)
        for percent, underwater, value in [
            (50, 1, 0),
            (75, 0, 10),
            (100, 0, 20),
            (125, 0, 30),
            (150, 0, 40),
        ]
    ],
    "dropped_payment_audit": [
        ("counted", "USD", 1, 100),
        ("other_group", "RUB", 1, 1),
        ("tax", "RUB", 1, 2),
        ("outside_horizon", "RUB", 1, 3),
        ("unmapped_element", "RUB", 2, 10),
        ("no_owner", "RUB", 1, 5),
        ("no_rate", "EUR", 1, 7),
    ],
    "unmapped_pay_elements": [
        ("Anual Bonus", 2, 1, date(2024, 9, 11), "Annual bonus", 2)
    ],
    "report_fanout_audit": [
        ("anna", 1, 1, 1, 2, 1, "several_reviews"),
        ("boris", 2, 1, 2, 0, 1, "repeated_assignment,several_mains"),
        ("vera", 1, 1, 0, 0, 0, "no_main"),
    ],
    "fx_coverage_audit": [
        ("USD", "RUB", RATE_TYPE, date(2025, 1, 15), "missing", 0, 2)
    ],
    "price_coverage_audit": [
        ("listed", date(2025, 9, 1), "ambiguous", 2, 1),
        ("unpriced", date(2025, 1, 15), "missing", 0, 1),
    ],
    "dropped_grant_audit": [
        ("vesting", "listed", 2),
        ("vesting", "unpriced", 1),
        *(
            (reason, "listed", 1)
            for reason in (
                "undeclared",
                "void",
                "exchanged",
                "holder_not_covered",
                "nothing_vests",
            )
        ),
    ],
    "dropped_loan_audit": [
        ("registered", "USD", 2, 3),
        ("before_horizon", "RUB", 1, 3),
        ("other_type", "RUB", 1, 4),
        ("no_balance", "RUB", 1, 5),
        ("no_borrower", "RUB", 1, 6),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: collect_rows(
        NAMED_QUERIES[name](spark, write_sources(tmp_path, **tables))
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert_same_rows(run(name, **SOURCE_TABLES), EXPECTED[name])


def test_heavy_hitter_assignments_exceed_payment_share_threshold(run):
    assignment_ids = [1] * 1000 + [2] * 5 + [None] * 3000 + list(range(3, 998))
    actual = run(
        "heavy_payment_assignments",
        payments=[
            make_payment(assignment_id, "2024-01-01", 1)
            for assignment_id in assignment_ids
        ],
    )
    assert sorted(actual) == [(1, 1000), (2, 5)]


def test_base_pay_reconciliation_allows_ten_percent_tolerance(run):
    def make_base_payment(assignment_id, amount, currency="RUB"):
        return make_payment(
            assignment_id,
            "2024-01-10",
            amount,
            element_group_name_ru="Base Pay",
            currency_id=currency,
        )

    actual = run(
        "base_pay_reconciliation",
        salary_details=[
            *(
                make_salary(assignment_id, None, "2024-01", 100)
                for assignment_id in range(5)
            ),
            make_salary(0, None, "2025-07"),
        ],
        payments=[
            make_base_payment(0, 90),
            make_base_payment(1, 89.99),
            make_base_payment(2, 20, "USD"),
            make_base_payment(3, 1, None),
            make_base_payment(5, 7),
        ],
        fx_rates=[
            make_fx_rate("USD", "2024-01-01", OPEN_END_DATE, 1),
            make_fx_rate("USD", "2024-01-31", "2024-01-31", 5),
        ],
    )
    assert sorted(actual) == [
        (1, 202401, 100, Decimal("89.99"), "mismatch"),
        (3, 202401, 100, None, "unconverted"),
        (4, 202401, 100, 0, "unpaid"),
        (5, 202401, 0, 7, "unearned"),
    ]


def test_residual_cents_are_allocated_by_largest_remainder_then_product_order(run):
    product_shares = [
        (1, "b", 1),
        (1, "a", 1),
        (1, "c", 1),
        (2, "a", 0.1),
        (2, "c", 0.2),
        (3, "a", -1),
    ]
    rows = [
        snapshot("2024-01", party_id, share, concat_key=product, product_value=product)
        for party_id, product, share in product_shares
    ]
    actual = run(
        "product_cost_allocation",
        gl_periods=[period("2024-01")],
        headcount_snapshots=rows,
        payments=[
            make_payment(1, "2024-01-10", 1),
            make_payment(2, "2024-01-10", -0.01),
            make_payment(3, "2024-01-10", 9),
        ],
    )
    expected_costs = [
        ("a", 2, "0.34"),
        ("b", 1, "0.33"),
        ("c", 2, "0.32"),
        (None, 1, "9"),
    ]
    assert_same_rows(
        actual,
        [
            (202401, product, "RUB", count, Decimal(cost))
            for product, count, cost in expected_costs
        ],
    )
