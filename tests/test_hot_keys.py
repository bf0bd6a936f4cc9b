"""Tests that query results stay correct when one hot key holds a third of the rows. The data skew is synthetic."""

import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from crewledger.catalog import NAMED_QUERIES
from crewledger.sources.schemas import SCHEMAS
from crewledger.statements import SqlStatements
from tests.building import (
    make_assignment,
    make_grant,
    make_loan,
    make_lookup,
    month_range,
    period,
    make_fx_rate,
    make_salary,
    snapshot,
    write_sources,
)
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.explaining import intermediate_sizes, get_max_output_rows
from tests.sessions import NO_BROADCAST_SETTINGS, configured, sample

STATEMENTS = SqlStatements()
LOGINS, LOAN_DAYS, TERMINATIONS = 4000, 1400, 30


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    source_dir = sample("sf0.001")
    skewed_dir = tmp_path_factory.mktemp("skewed")
    with connect_duckdb(source_dir) as conn:
        login, assignment_id = min(
            row[:2]
            for row in conn.sql(STATEMENTS["main_assignment_profiles"]).fetchall()
        )
        [(person_id,)] = conn.sql(
            f"SELECT min(person_id) FROM assignments WHERE login = '{login}'"
        ).fetchall()
    hot_keys = {
        "assignments": {"login": login, "position_id": 1},
        "salary_details": {"login": login},
        "reviews": {"subject_login": login},
        "equity_grants": {"holder_login": login},
        "payments": {"assignment_id": assignment_id},
        "loans": {"assignment_id": assignment_id, "person_id": person_id},
        "headcount_snapshots": {"party_id": 1},
    }
    for table_name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        hot_mask = pa.array(i % 3 == 0 for i in range(len(table)))
        for column, value in hot_keys.get(table_name, {}).items():
            table = table.set_column(
                table.column_names.index(column),
                column,
                pc.if_else(hot_mask, value, table[column]),
            )
        pq.write_table(table, skewed_dir / f"{table_name}.parquet")
    return str(skewed_dir)


@pytest.mark.parametrize(
    "name",
    [
        "total_income",
        "monthly_salary_forecast",
        "trailing_variable_pay",
        "movement_causes",
        "position_backfill_times",
        "person_identity_clusters",
    ],
)
def test_query_matches_reference_sql_on_skewed_tables(spark, skewed, name):
    assert (
        assert_matches_sql(NAMED_QUERIES[name](spark, skewed), STATEMENTS[name], skewed)
        > 0
    )


@pytest.fixture(scope="module")
def one_busy_person(tmp_path_factory):
    """Write sources with thousands of logins on one assignment, a daily $1 loan, and a termination every other month."""
    logins = [f"user{i}" for i in range(LOGINS)]
    loan_dates = [date(2021, 7, 1) + timedelta(offset) for offset in range(LOAN_DAYS)]
    months = month_range("2019-01", 2 * TERMINATIONS)
    lookup_types = ("BUSINESS_GROUP", "LEGAL_ENTITY", "DEPARTMENT", "LOAN_TYPE")
    org_ids = {"business_group_id": 0, "legal_entity_id": 1, "department_id": 2}
    return write_sources(
        tmp_path_factory.mktemp("busy"),
        lookups=[
            make_lookup(i, lookup_type, meaning="Sign up")
            for i, lookup_type in enumerate(lookup_types)
        ],
        assignments=[make_assignment(1, login, **org_ids) for login in logins],
        salary_details=[make_salary(1, None, "2025-06")],
        loans=[
            make_loan(1, 3, loan_date, 1, loan_id=i, currency_id="USD")
            for i, loan_date in enumerate(loan_dates)
        ],
        fx_rates=[make_fx_rate("USD", "2024-01-01", "2024-12-31", 0.87)],
        equity_grants=[make_grant(login, 1) for login in logins],
        gl_periods=map(period, months),
        headcount_snapshots=[
            snapshot(month, 1 + i % 2) for i, month in enumerate(months)
        ],
    )


@pytest.mark.parametrize(
    ("name", "test", "count"),
    [
        ("loan_window_sums", "signup_cal_sum_2 = 366", LOGINS),
        ("fx_coverage_audit", f"login_count = {LOGINS}", LOAN_DAYS - 366),
        ("leaver_exposure", f"unvested_units = {LOGINS}", TERMINATIONS),
    ],
)
def test_no_join_fan_out_of_logins_by_loan_days_or_terminations(
    spark, one_busy_person, name, test, count
):
    with configured(spark, NO_BROADCAST_SETTINGS), intermediate_sizes() as sizes:
        result_df = NAMED_QUERIES[name](spark, one_busy_person)
        assert max(get_max_output_rows(result_df), *sizes) <= 20 * LOGINS
        assert result_df.filter(test).count() == count


def write_shared_borrower_sources(folder, borrower_logins, borrower_days):
    """Write an assignment per (borrower, login number) pair and a $1 loan per (borrower, day offset) pair."""
    lookup_types = ("BUSINESS_GROUP", "LEGAL_ENTITY", "DEPARTMENT", "LOAN_TYPE")
    org_ids = {"business_group_id": 0, "legal_entity_id": 1, "department_id": 2}
    loan_args = (
        (borrower, 3, date(2021, 7, 1) + timedelta(offset), 1)
        for borrower, offset in borrower_days
    )
    return write_sources(
        folder,
        lookups=[
            make_lookup(i, lookup_type, meaning="Sign up")
            for i, lookup_type in enumerate(lookup_types)
        ],
        assignments=[
            make_assignment(borrower, f"user{number}", **org_ids)
            for borrower, number in borrower_logins
        ],
        salary_details=[
            make_salary(borrower, None, "2025-06") for borrower in dict(borrower_logins)
        ],
        loans=[
            make_loan(*args, loan_id=i, currency_id="USD")
            for i, args in enumerate(loan_args)
        ],
    )


def test_no_join_fan_out_by_loan_days_when_logins_share_borrowers(spark, tmp_path):
    borrower_logins = [
        (borrower, number) for borrower in (1, 2, 3) for number in range(LOGINS)
    ]
    source_dir = write_shared_borrower_sources(
        tmp_path, borrower_logins, [(1 + day % 3, day) for day in range(LOAN_DAYS)]
    )
    with configured(spark, NO_BROADCAST_SETTINGS), intermediate_sizes() as sizes:
        result_df = NAMED_QUERIES["fx_coverage_audit"](spark, source_dir)
        assert max(get_max_output_rows(result_df), *sizes) <= 20 * LOGINS
        assert result_df.filter(f"login_count = {LOGINS}").count() == LOAN_DAYS


def test_logins_with_overlapping_borrowers_are_counted_once_per_day(spark, tmp_path):
    rng = random.Random(2)
    borrower_logins, borrower_days = (
        [(rng.randint(1, 5), rng.randrange(40)) for _ in range(90)] for _ in range(2)
    )
    source_dir = write_shared_borrower_sources(tmp_path, borrower_logins, borrower_days)
    result_df = NAMED_QUERIES["fx_coverage_audit"](spark, source_dir)
    assert (
        assert_matches_sql(result_df, STATEMENTS["fx_coverage_audit"], source_dir) > 30
    )
