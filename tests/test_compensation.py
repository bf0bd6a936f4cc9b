"""Tests for the compensation report, using a hand-calculated baseline employee and variants that each differ in one way.

All employees earn 1,000 roubles a month from January 2024. The USD rate is 2 roubles in 2024 and 3 afterwards.
"""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger import Rules, Warehouse
from crewledger.config import DEFAULT_RULES, DEFAULT_RUN_DATE, OPEN_END_DATE
from crewledger.plans.compensation import queries
from crewledger.plans.compensation.report import INCOME_COMPONENTS, CompensationRun
from crewledger.plans.compensation.windows import ReportCalendar, build_report_windows
from crewledger.plans.pay.queries import income_without_double_counts
from tests.building import (
    make_assignment,
    make_df,
    make_grant,
    make_loan,
    make_lookup,
    month_range,
    make_payment,
    make_fx_rate,
    make_review,
    make_salary,
    write_sources,
)

SIGNUP, TWO_YEAR_SIGNUP, RETENTION = 11, 12, 13
ORG_IDS = {"business_group_id": 1, "legal_entity_id": 3, "department_id": 4}
LOOKUPS = [
    make_lookup(1, "BUSINESS_GROUP", attribute1=" 5 "),
    make_lookup(2, "BUSINESS_GROUP", attribute1="first"),
    make_lookup(3, "LEGAL_ENTITY", meaning="Head office"),
    make_lookup(4, "DEPARTMENT", meaning="Search"),
    make_lookup(5, "PAY_BONUS", description="Annual bonus"),
    make_lookup(6, "EXCLUDED_LOGIN", lookup_code="excluded", attribute1="all"),
    make_lookup(7, "VEST_ENTITY", language="US", lookup_code="P", meaning="Parent"),
    make_lookup(8, "VEST_ENTITY", language="US", lookup_code="S", meaning="Subsidiary"),
    make_lookup(SIGNUP, "LOAN_TYPE", meaning=DEFAULT_RULES.signup_loan),
    make_lookup(
        TWO_YEAR_SIGNUP, "LOAN_TYPE", meaning=DEFAULT_RULES.two_year_signup_loan
    ),
    make_lookup(RETENTION, "LOAN_TYPE", meaning=DEFAULT_RULES.retention_loan),
    make_lookup(
        20, "SHARE_CLASS", language="US", lookup_code="listed", attribute1="202"
    ),
    make_lookup(
        21, "SHARE_CLASS", language="US", lookup_code="priced twice", attribute1="202"
    ),
    make_lookup(22, "SHARE_CLOSE", start_date_active="2024-09-27", description="8,0"),
    make_lookup(23, "SHARE_CLOSE", start_date_active="2024-10-02", description="4"),
    make_lookup(
        24,
        "GRANT_PRICE",
        attribute1="priced twice",
        start_date_active="2024-01-01",
        description=" 8 ",
    ),
]
RATES = [
    make_fx_rate("USD", "2020-01-01", "2024-12-31", 2),
    *[make_fx_rate("USD", "2025-01-01", OPEN_END_DATE, 3)] * 2,
]


def make_employee_tables(number, login):
    return {
        "assignments": [
            make_assignment(number, login, hire_date="2023-08-03", **ORG_IDS)
        ],
        "salary_details": [
            make_salary(number, login, month) for month in month_range("2024-01", 30)
        ],
        "reviews": [make_review(login)],
        "payments": [
            make_payment(
                number,
                "2024-09-10",
                100,
                currency_id="USD",
                element_name_ru=" Annual   bonus ",
            )
        ],
        "equity_grants": [make_grant(login)],
        "loans": [
            make_loan(number, SIGNUP, "2025-02-01", 870),
            make_loan(
                number,
                TWO_YEAR_SIGNUP,
                "2024-08-01",
                435,
                additional_agreement_day_dt="2024-09-01",
            ),
            make_loan(number, RETENTION, "2025-07-05", 87),
        ],
    }


def second_job(number, login, **columns):
    tables = make_employee_tables(number, login)
    return {
        "assignments": [
            *tables["assignments"],
            make_assignment(number + 500, login, **(ORG_IDS | columns)),
        ],
        "salary_details": [
            *tables["salary_details"],
            make_salary(number + 500, login, "2025-06", 0),
        ],
    }


def make_deferred_loan_tables(number, day):
    return {
        "loans": [
            make_loan(number, TWO_YEAR_SIGNUP, day, 87, additional_agreement_day_dt=day)
        ]
    }


def make_tiny_grant_tables(login):
    return {
        "equity_grants": [
            make_grant(login, 0.005, grant_price=7, grant_currency="RUB", entity_id=e)
            for e in "PS"
        ]
    }


EXCHANGE = {"grant_id_to": "another"}
SALE = {"grant_id_to": None}

# Maps each login to (function of employee number and login that returns table overrides, expected report values).
EMPLOYEE_CASES = {
    "plain": (
        lambda n, login: {},
        {
            "salary": 1000,
            "vest_legal_entity_name": "Parent",
            "asg_job_name": "Нет данных",
        },
    ),
    "tied mains": (
        second_job,
        {"bonus_eff_sum_1": 600, "bonus_eff_sum_01": 500, "vest_eff_sum_1": 120},
    ),
    "outranked main": (
        lambda n, login: second_job(n, login, business_group_id=2),
        {"bonus_eff_sum_1": 300},
    ),
    "no main": (
        lambda n, login: {
            "assignments": [make_assignment(n, login, main_asg_flag="N", **ORG_IDS)]
        },
        {"income_eff_sum_1": 12000, "bonus_eff_sum_01": 500},
    ),
    "no rate": (
        lambda n, login: {
            "payments": [make_payment(n, "2024-09-10", 100, currency_id="CHF")],
            "equity_grants": [make_grant(login, grant_currency="CHF")],
        },
        {"bonus_eff_sum_1": 0, "vest_eff_sum_1": 0, "vest_legal_entity_name": None},
    ),
    "two reviews": (
        lambda n, login: {"reviews": [make_review(login)] * 2},
        {"salary_eff_sum_01": 26000, "bonus_eff_sum_01": 1000},
    ),
    "stock bonus": (
        lambda n, login: {
            "reviews": [make_review(login, bonus_rsu=1, salary_after_review_val=None)]
        },
        {"salary_eff_sum_01": 12000, "bonus_eff_sum_01": 0},
    ),
    "paid this month": (
        lambda n, login: {"payments": [make_payment(n, "2025-07-01", 100)]},
        {"bonus_eff_sum_01": 500},
    ),
    "two prices": (
        lambda n, login: {
            "equity_grants": [make_grant(login, class_code="priced twice")]
        },
        {"vest_eff_sum_1": 120},
    ),
    "under water": (
        lambda n, login: {"equity_grants": [make_grant(login, day="2024-10-02")]},
        {"vest_eff_sum_1": 0},
    ),
    "no grant price": (
        lambda n, login: {"equity_grants": [make_grant(login, grant_price=None)]},
        {"vest_eff_sum_1": 0},
    ),
    "void grant": (
        lambda n, login: {
            "equity_grants": [make_grant(login, grant_status="NOT AGREED")]
        },
        {"vest_eff_sum_1": 0},
    ),
    "exchanged": (
        lambda n, login: {"equity_grants": [make_grant(login, deals=[EXCHANGE])]},
        {"vest_eff_sum_1": 0},
    ),
    "partly sold": (
        lambda n, login: {
            "equity_grants": [make_grant(login, deals=[EXCHANGE, SALE, SALE])]
        },
        {"vest_eff_sum_1": 60},
    ),
    "half cents": (
        lambda n, login: make_tiny_grant_tables(login),
        {"vest_le_eff_sum_1": Decimal("0.01"), "vest_eff_sum_1": Decimal("0.02")},
    ),
    "two jobs and issuers": (
        lambda n, login: second_job(n, login, main_asg_flag="N")
        | make_tiny_grant_tables(login),
        {},
    ),
    "old loan": (
        lambda n, login: make_deferred_loan_tables(n, "2021-06-30"),
        {"signup2_eff_sum_4": 0},
    ),
    "leap loan": (
        lambda n, login: make_deferred_loan_tables(n, "2023-02-28"),
        {"signup2_cal_sum_2": 100},
    ),
    "no agreement": (
        lambda n, login: {"loans": [make_loan(n, TWO_YEAR_SIGNUP, "2024-08-01", 435)]},
        {"signup_eff_sum_1": 500},
    ),
    "past retention": (
        lambda n, login: {"loans": [make_loan(n, RETENTION, "2025-06-30", 87)]},
        {"retention_cal_sum_1": 100},
    ),
    "unknown balance": (
        lambda n, login: {
            "loans": [make_loan(n, SIGNUP, "2025-02-01", 870, (5, None))]
        },
        {"signup_eff_sum_1": 0},
    ),
    "never repaid": (
        lambda n, login: {"loans": [make_loan(n, SIGNUP, "2025-02-01", 870, ())]},
        {"signup_eff_sum_1": 0},
    ),
}

WINDOWS = (
    "eff_sum_01",
    "eff_sum_1",
    "eff_sum_2",
    "cal_sum_01",
    "cal_sum_1",
    "cal_sum_2",
)
BASELINE_SUMS = {
    "salary": (14000, 12000, 6000, 6800, 6000, 12000),
    "bonus": (500, 300, 0, 500, 0, 300),
    "vest": (0, 60, 0, 0, 0, 60),
    "vest_le": (0, 60, 0, 0, 0, 60),
    "signup": (0, 1000, 0, 0, 1000, 0),
    "signup2": (500, 0, 0, 500, 0, 0),
    "income": (15000, 13360, 6000, 7800, 7000, 12360),
}


@pytest.fixture(scope="module")
def company(tmp_path_factory):
    tables = defaultdict(
        list, lookups=LOOKUPS, fx_rates=RATES, **make_employee_tables(99, "excluded")
    )
    for number, (login, (make_overrides, _)) in enumerate(
        EMPLOYEE_CASES.items(), start=1
    ):
        for table, rows in (
            make_employee_tables(number, login) | make_overrides(number, login)
        ).items():
            tables[table] += rows
    return write_sources(tmp_path_factory.mktemp("company"), **tables)


def index_by_login(df):
    rows_by_login = defaultdict(list)
    for row in df.collect():
        rows_by_login[row.login].append(row.asDict())
    return dict(rows_by_login)


@pytest.fixture(scope="module")
def report(spark, company):
    return index_by_login(queries.compensation_report(spark, company))


def test_baseline_employee_has_only_expected_nonzero_sums(report):
    (row,) = report["plain"]
    expected = {
        f"{name}_{w}": total
        for name, sums in BASELINE_SUMS.items()
        for w, total in zip(WINDOWS, sums)
        if total
    }
    assert {
        name: total for name, total in row.items() if "_sum_" in name and total != 0
    } == expected
    assert len(row) == 131


@pytest.mark.parametrize("login", EMPLOYEE_CASES)
def test_employee_case_matches_expected_values(report, login):
    expected = EMPLOYEE_CASES[login][1]
    for row in report[login]:
        assert {name: row[name] for name in expected} == expected
        assert all(
            row[f"income_{w}"] == sum(row[f"{part}_{w}"] for part in INCOME_COMPONENTS)
            for w in WINDOWS
        )


def test_report_has_one_row_per_assignment_and_issuer_and_omits_excluded_logins(report):
    assert len(report["two jobs and issuers"]) == 4
    assert sorted(row["main_asg_flag"] for row in report["outranked main"]) == [
        "N",
        "Y",
    ]
    assert "excluded" not in report


def test_report_applies_optional_rules(spark, company):
    rules = Rules(
        break_main_ties=True, keep_unconverted=True, net_factor=Decimal("0.5")
    )
    run = CompensationRun(
        Warehouse.from_folder(spark, company),
        ReportCalendar.at(DEFAULT_RUN_DATE),
        rules,
    )
    report = index_by_login(run.report())
    assert report["tied mains"][0]["bonus_eff_sum_1"] == 300
    assert report["no rate"][0]["vest_legal_entity_name"] == "Parent"
    assert report["plain"][0]["signup_eff_sum_1"] == 1740


def test_deduplication_removes_only_double_counted_amounts(spark, company):
    differences = {
        row.login: row.difference
        for row in income_without_double_counts(spark, company).collect()
    }
    assert {login: amount for login, amount in differences.items() if amount} == {
        "tied mains": 1360,
        "two prices": 60,
    }


def test_loan_register_preserves_month_ends_and_computes_tenure(spark, company):
    register = index_by_login(queries.loan_register(spark, company))
    assert [row["income_date"] for row in register["leap loan"]] == [date(2024, 2, 29)]
    assert [
        (row["tenure_years"], row["balance"])
        for row in register["plain"]
        if row["kind"] == "signup"
    ] == [(1.5, 0)]


def test_exclusion_with_null_login_excludes_all_employees(spark, tmp_path):
    null_login_exclusion = make_lookup(
        1, "EXCLUDED_LOGIN", lookup_code=None, attribute1="all"
    )
    folder = write_sources(
        tmp_path,
        assignments=[make_assignment(1, "anna")],
        lookups=[null_login_exclusion],
    )
    assert queries.active_population(spark, folder).isEmpty()


@pytest.mark.parametrize(
    ("run_date", "starts"), [(date(2025, 3, 1), [12, 1, 3]), (date(2025, 3, 2), [1, 3])]
)
def test_review_is_active_through_first_day_of_third_month_after_start(
    spark, tmp_path, run_date, starts
):
    start_dates = (
        "2024-11-30",
        "2024-12-01",
        "2025-01-31",
        "2025-03-01",
        "2025-03-03",
        None,
    )
    folder = write_sources(
        tmp_path, reviews=[make_review("anna", day) for day in start_dates]
    )
    assert [
        row.review_start_date.month
        for row in queries.active_reviews(spark, folder, run_date).collect()
    ] == starts


def test_contract_label_uses_earliest_version(spark, tmp_path):
    def version(contract_id, start_date, number, signed_date, category="TD"):
        attributes = {
            "effective_start_date": start_date,
            "attribute_category": category,
            "attribute1": signed_date,
        }
        return {"contract_id": contract_id, "reference": number} | attributes

    versions = [
        version(1, "2024-06-01", "later", "2024-05-20"),
        version(1, "2024-03-05", "b", "2024-03-02"),
        version(1, "2024-03-05", "a", " 2024-03-01 "),
        version(2, "2024-03-05", None, "2024-02-30"),
        version(3, "2024-03-05", "7", "2024-03-01", category="GPH"),
    ]
    labels_df = queries.contract_labels(
        spark, write_sources(tmp_path, contract_versions=versions)
    )
    assert dict(labels_df.select("contract_id", "contract_number").collect()) == {
        1: "№ a от 01.03.2024",
        2: "№  от 05.03.2024",
        3: "№ 7 от 05.03.2024",
    }


def get_window_ranges(calendar):
    return {
        (window.basis, window.year_nr): (window.start, window.end)
        for window in calendar.windows
        if window.start
    }


def test_january_run_has_no_year_one_window_unless_numbered_from_report_date():
    last_year = (date(2024, 1, 1), date(2024, 12, 31))
    by_run_date = get_window_ranges(ReportCalendar.at(date(2025, 1, 15)))
    by_report_date = get_window_ranges(
        ReportCalendar.at(date(2025, 1, 15), Rules(number_years_from_report_date=True))
    )
    assert ("eff", 1) not in by_run_date
    assert (
        by_run_date["eff", 2]
        == by_run_date["cal", 2]
        == by_report_date["cal", 1]
        == last_year
    )


@settings(database=None)
@given(st.dates(date(1990, 1, 1), date(2100, 12, 31)))
def test_rolling_windows_cover_horizon_without_gaps_or_overlaps(run_date):
    calendar = ReportCalendar.at(run_date, Rules(number_years_from_report_date=True))
    starts, ends = zip(*sorted(get_window_ranges(calendar.only("eff")).values()))
    assert [*starts, calendar.last_day + timedelta(1)] == [
        calendar.horizon_start,
        *(end + timedelta(1) for end in ends),
    ]


def test_report_windows_match_report_calendar(spark):
    run_dates = [date(2023, 12, 31) + timedelta(days) for days in range(0, 500, 13)]
    windows = (
        build_report_windows(make_df(spark, "run_date date", zip(run_dates)))
        .filter("year_nr <= 4")
        .collect()
    )
    assert {
        (w.run_date, (w.basis, w.year_nr), (w.window_start, w.window_end))
        for w in windows
    } == {
        (run_date, *window)
        for run_date in run_dates
        for window in get_window_ranges(ReportCalendar.at(run_date)).items()
    }
