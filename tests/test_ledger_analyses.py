"""Tests for the ledger analysis queries on a small dataset with hand-computed expected rows.

From January to February, person 1 stays, 2 leaves, 3 is hired, 4 transfers with their budget, 5 goes half time,
6 starts leave, 7 changes unit and becomes an intern under the same key, and a manual entry's headcount increases.
"""

from datetime import date
from decimal import Decimal

import pytest

from crewledger.catalog import NAMED_QUERIES
from tests.building import (
    make_assignment,
    make_grant,
    make_loan,
    month_range,
    period,
    make_salary,
    snapshot,
    write_sources,
)
from tests.comparing import assert_same_rows, collect_rows

JAN, FEB, MAR, APR, MAY = MONTHS = month_range("2024-01", 5)
LEAP_DAY = "2024-02-29"
HALF = Decimal("0.5")

SOURCE_TABLES = {
    "gl_periods": [
        period(JAN),
        period(FEB),
        period(MAR),
        period(APR, adjustment_period_flag="Y"),
    ],
    "headcount_snapshots": [
        *(snapshot(JAN, party_id, bo_id=10) for party_id in (1, 2, 4, 5, 6, 7)),
        snapshot(JAN, None, 2, bp_list=None),
        snapshot(FEB, 1, bo_id=10, bp_list="B1;;A;B1"),
        snapshot(FEB, 3, bo_id=20),
        snapshot(FEB, 4, bo_id=20, concat_key="B"),
        snapshot(FEB, 5, 0.5, bo_id=10),
        snapshot(FEB, 6, 0, bo_id=10, is_maternity=1),
        snapshot(FEB, 7, bo_id=20, is_intern=1),
        snapshot(FEB, None, 5, bp_list=None),
    ],
    "position_statuses": [
        {
            "assignment_id": 3,
            "position_id": 3,
            "bp_status_code": "New",
            "date_from": LEAP_DAY,
            "date_to": LEAP_DAY,
        }
    ],
    "salary_details": [
        make_salary(2, "b", JAN, 100),
        make_salary(2, "b", FEB),
        make_salary(5, "e", JAN, 80),
        make_salary(5, "e", FEB, 40),
    ],
    "assignments": [
        make_assignment(2, "boris"),
        make_assignment(2, "boris"),
        make_assignment(22, "b2", party_id=2),
    ],
    "equity_grants": [
        make_grant("boris", 1, LEAP_DAY),
        make_grant("boris", 10, "2024-03-01", grant_id="x"),
        make_grant("b2", 100),
    ],
    "loans": [
        make_loan(2, 1, LEAP_DAY, 5, [9, 1]),
        make_loan(22, 2, "2024-03-01", 5, [1]),
        make_loan(22, 3, "2023-01-01", 5),
    ],
}

EXPECTED = {
    "period_predecessors": [
        (
            JAN,
            None,
            202401,
            "January 2024",
            date(2024, 1, 1),
            date(2024, 1, 31),
            2024,
            7,
            False,
        ),
        (
            FEB,
            JAN,
            202402,
            "February 2024",
            date(2024, 2, 1),
            date(2024, 2, 29),
            2024,
            7,
            True,
        ),
        (
            MAR,
            FEB,
            202403,
            "March 2024",
            date(2024, 3, 1),
            date(2024, 3, 31),
            2024,
            0,
            True,
        ),
    ],
    "person_month_profiles": [
        *(
            (JAN, party_id, 1, 0, 0, 0, 1, f"B{party_id}")
            for party_id in (1, 2, 4, 5, 6, 7)
        ),
        (FEB, 1, 1, 0, 0, 0, 1, "A;B1"),
        (FEB, 3, 1, 0, 0, 0, 1, "B3"),
        (FEB, 4, 1, 0, 0, 0, 1, "B4"),
        (FEB, 5, 1, 0, 0, 0, HALF, "B5"),
        (FEB, 6, 1, 0, 1, 0, 0, "B6"),
        (FEB, 7, 1, 1, 0, 0, 1, "B7"),
    ],
    "cause_label_summary": [
        (FEB, "termination", "увольнение", 1, 0, -1),
        (FEB, "hire new", "найм новый", 1, 1, 0),
        (FEB, "transfer_with_budget", "перевод c бюджетом", 1, 1, -1),
        (FEB, "headcount_change", "изменение численности", 1, 0, -HALF),
        (FEB, "leave_start", "уход в декрет", 1, 0, -1),
    ],
    "headcount_bridge": [
        (FEB, 10, 6, 0, -1, -1, -HALF, -1, 0, -1, 1 + HALF),
        (FEB, 20, 0, 1, 0, 1, 0, 0, 0, 1, 3),
        (FEB, None, 2, 0, 0, 0, 0, 0, 3, 0, 5),
    ],
    "transfer_flows": [(2024, 10, 20, 1, 1, 1)],
    "movement_salary_impact": [
        (FEB, "termination", "RUB", 1, 100, 0, -100),
        (FEB, "headcount_change", "RUB", 1, 80, 40, -40),
    ],
    "leaver_exposure": [(FEB, 2, 110, 1)],
    "budget_position_occupancy": [
        ("A", 1, 1, 1, 0.5),
        ("B1", 2, 1, 1, 1.5),
        ("B2", 1, 1, 1, 1.0),
        ("B3", 1, 1, 1, 1.0),
        ("B4", 2, 1, 1, 2.0),
        ("B5", 2, 1, 1, 1.5),
        ("B6", 2, 1, 1, 1.0),
        ("B7", 2, 1, 1, 2.0),
    ],
    "silent_status_changes": [(FEB, 7, "is_intern", "set")],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: collect_rows(
        NAMED_QUERIES[name](spark, write_sources(tmp_path, **tables))
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert_same_rows(run(name, **SOURCE_TABLES), EXPECTED[name])


def test_late_arriving_rows_restate_their_period_and_the_next(run):
    late_insert = {"insert_date": "2024-04-01 00:00:01"}
    rows = [snapshot(month, 1) for month in (JAN, FEB, MAR)] + [
        snapshot(JAN, 2),
        snapshot(MAR, 2),
        snapshot(MAR, 4),
    ]
    rows += [
        snapshot(FEB, 2, **late_insert),
        snapshot(MAR, 3, **late_insert),
        snapshot(MAR, 4, 0.5, **late_insert),
        snapshot(APR, 1),
    ]
    periods = [period(month, loaded_at="2024-04-01") for month in MONTHS]
    assert sorted(
        run("late_row_restatements", gl_periods=periods, headcount_snapshots=rows)
    ) == [
        (FEB, 2, "A", "changed", 0, 1, -1, 0, "termination", None),
        (MAR, 2, "A", "changed", 1, 1, 1, 0, "hire", None),
        (MAR, 3, "A", "added", None, 1, None, 1, None, "hire"),
        (MAR, 4, "A", "removed", 1, None, 1, None, "hire", None),
    ]


def test_conflicts_are_counted_per_differing_column(run):
    rows = [snapshot(JAN, party_id) for party_id in (1, 1, 2, 3)] + [
        snapshot(JAN, 2, 0.5),
        snapshot(JAN, 3, 2, login="c"),
    ]
    actual = run(
        "snapshot_conflict_audit", gl_periods=[period(JAN)], headcount_snapshots=rows
    )
    assert sorted(actual) == [(JAN, "actual_headcount", 2), (JAN, "login", 1)]


def test_version_closes_on_attribute_change_or_period_gap(run):
    changed_columns = {"bo_id": 5, "segment10": "x", "segment1_name": "y"}
    rows = [
        snapshot(JAN, 1),
        snapshot(FEB, 1),
        snapshot(FEB, 1),
        snapshot(MAR, 1, **changed_columns),
        snapshot(MAY, 1, **changed_columns),
    ]
    assert sorted(
        run(
            "snapshot_version_history",
            gl_periods=map(period, MONTHS),
            headcount_snapshots=rows,
        )
    ) == [
        (1, "A", 1, date(2024, 1, 1), date(2024, 2, 29), 2, None, 1, 1, None, 1),
        (
            1,
            "A",
            2,
            date(2024, 3, 1),
            date(2024, 3, 31),
            1,
            "bo_id,segment10,segment1_name",
            1,
            1,
            5,
            1,
        ),
        (1, "A", 3, date(2024, 5, 1), date(2024, 5, 31), 1, None, 1, 1, 5, 1),
    ]


def test_month_end_population_counts_each_assignment_once_at_its_max_rate(run):
    def make_dated_assignment(assignment_id, end_date, **overrides):
        return make_assignment(
            assignment_id,
            "anna",
            effective_start_date="2024-01-31",
            effective_end_date=end_date,
            **overrides,
        )

    assignments = [
        make_dated_assignment(1, "2024-02-29", rep_salary_rate=0.5),
        make_dated_assignment(1, "2024-02-28"),
        make_dated_assignment(2, "2024-01-31", rep_salary_rate=None),
    ]
    assignments.append(
        make_dated_assignment(3, "2024-12-31", assignment_status_type_id=3)
    )
    actual = run(
        "month_end_population", gl_periods=map(period, MONTHS), assignments=assignments
    )
    assert sorted(actual) == [
        (date(2024, 1, 31), None, 2, 1, 1),
        (date(2024, 2, 29), None, 1, 1, HALF),
    ]


def test_turnover_uses_twelve_month_window_and_ignores_division_changes(run):
    months = month_range(JAN, 13)
    rows = [
        snapshot(month, 1, dep_name_l2="A" if month < "2024-07" else "B")
        for month in months
    ]
    rows += [snapshot(month, 2, dep_name_l2="A") for month in (JAN, FEB, FEB)]
    actual = run("rolling_turnover", headcount_snapshots=rows)
    assert sorted(actual) == [(202501, "A", 8, 1, 1.5), (202501, "B", 6, 0, 0.0)]


def test_rehire_is_assigned_to_a_new_cohort(run):
    months_by_party_id = {1: (JAN, FEB, MAR, APR), 2: (FEB, APR), 3: (FEB, MAR)}
    rows = [
        snapshot(month, party_id)
        for party_id, months in months_by_party_id.items()
        for month in months
    ]
    expected = [
        (202402, 0, 2, 2, 1.0),
        (202402, 1, 2, 1, 0.5),
        (202402, 2, 2, 0, 0.0),
        (202404, 0, 1, 1, 1.0),
    ]
    assert sorted(run("hire_cohort_retention", headcount_snapshots=rows)) == expected


def test_snapshots_are_reconciled_with_assignments_effective_at_month_end(run):
    assignments = [
        make_assignment(1, "a", effective_end_date="2024-01-31"),
        make_assignment(2, "b", effective_end_date="2024-01-30"),
    ]
    assignments += [make_assignment(3, "c", party_id=None), make_assignment(4, "d")]
    rows = [snapshot(JAN, party_id) for party_id in (None, 0, 1, 2, 3)]
    actual = run(
        "snapshot_assignment_reconciliation",
        assignments=assignments,
        headcount_snapshots=rows,
    )
    expected_mismatches = {
        2: "missing_in_history",
        3: "party_mismatch",
        4: "missing_in_snapshot",
    }
    assert sorted(actual) == [
        (date(2024, 1, 31), *mismatch) for mismatch in expected_mismatches.items()
    ]
