"""Example-based and property-based tests for the headcount movement ledger."""

from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crewledger import Rules, Warehouse
from crewledger.config import REVERSAL_TYPE
from crewledger.plans.ledger import queries
from crewledger.plans.ledger.causes import cause_label
from crewledger.plans.ledger.movements import movement_ledger
from crewledger.plans.ledger.snapshots import SnapshotValidation
from crewledger.statements import SqlStatements
from tests.building import (
    make_df,
    month_range,
    period,
    snapshot,
    make_period_status,
    write_sources,
)
from tests.comparing import assert_matches_sql

JAN, FEB, MAR, APR = MONTHS = month_range("2024-01", 4)
CALENDAR = [period(month) for month in MONTHS]

# One person per case: (January rows, February rows, expected February deltas, expected cause on every February row).
CASES = {
    "unchanged": ([{}], [{}], [0], None),
    "joins": ([], [{}], [1], "hire"),
    "leaves": ([{}], [], [-1], "termination"),
    "leaves without headcount": ([{"headcount": 0}], [], [], None),
    "intern is taken on": (
        [{"headcount": 0, "is_intern": 1}],
        [{}],
        [1],
        "intern_to_staff",
    ),
    "becomes an intern": (
        [{}],
        [{"headcount": 0, "is_intern": 1}],
        [-1],
        "staff_to_intern",
    ),
    "goes on leave": ([{}], [{"headcount": 0, "is_maternity": 1}], [-1], "leave_start"),
    "returns from leave": (
        [{"headcount": 0, "is_maternity": 1}],
        [{}],
        [1],
        "leave_return",
    ),
    "contractor is taken on": (
        [{"headcount": 0, "is_outstaff": 1}],
        [{}],
        [1],
        "outstaff_to_staff",
    ),
    "becomes a contractor": (
        [{}],
        [{"headcount": 0, "is_outstaff": 1}],
        [-1],
        "staff_to_outstaff",
    ),
    "earlier rule wins": (
        [{"is_intern": 1}],
        [{"headcount": 0, "is_maternity": 1}],
        [-1],
        "intern_to_staff",
    ),
    "goes part time": ([{}], [{"headcount": 0.5}], [-0.5], "headcount_change"),
    "takes a second job": (
        [{}],
        [{}, {"headcount": 0.25, "assignment_id": -1}],
        [0, 0.25],
        "headcount_change",
    ),
    "moves with budget": ([{}], [{"concat_key": "Z"}], [-1, 1], "transfer_with_budget"),
    "is split": (
        [{}],
        [{"headcount": 0.5}, {"headcount": 0.5, "concat_key": "Z"}],
        [-0.5, 0.5],
        "transfer_with_budget",
    ),
    "list is reordered": (
        [{"bp_list": "1;2"}],
        [{"concat_key": "Z", "bp_list": "2;;1;2"}],
        [-1, 1],
        "transfer_with_budget",
    ),
    "list loses a prefix": (
        [{"bp_list": "1;12"}],
        [{"concat_key": "Z", "bp_list": "12"}],
        [-1, 1],
        "transfer_without_budget",
    ),
    "has no list": (
        [{"bp_list": None}],
        [{"concat_key": "Z", "bp_list": None}],
        [-1, 1],
        "transfer_without_budget",
    ),
    "flag changes without a delta": ([{}], [{"is_intern": 1}], [0], None),
    "null flag skips its rule": (
        [{"is_intern": None}],
        [{"headcount": 0, "is_intern": 1}],
        [-1],
        "headcount_change",
    ),
    "headcount was unknown": ([{"headcount": None}], [{}], [1], "transfer_with_budget"),
    "headcount is unknown": ([{}], [{"headcount": None}], [None], None),
    "untyped row is not live": ([], [{"data_type": None}], [1], "termination"),
}
PARTY_ID_BY_CASE = {case: party_id for party_id, case in enumerate(CASES, start=1)}

# February hires by party ID: (position status codes, expected cause suffix).
SUFFIX_CASES = {
    101: (["New"], "new"),
    102: (["New", "rePlacement 2"], "replacement"),
    103: ([None], "replacement"),
}
LEAVER_WITH_STATUS, EXPIRED_STATUS = 104, 105


def make_position_status(party_id, code, date_to="2024-02-29"):
    ids = {"assignment_id": party_id, "position_id": party_id}
    return ids | {"bp_status_code": code, "date_from": "2024-02-10", "date_to": date_to}


@pytest.fixture(scope="module")
def worked_cases(tmp_path_factory):
    rows = [
        snapshot(month, PARTY_ID_BY_CASE[case], **overrides)
        for case, (jan_rows, feb_rows, _, _) in CASES.items()
        for month, month_rows in ((JAN, jan_rows), (FEB, feb_rows))
        for overrides in month_rows
    ]
    rows += [snapshot(FEB, party_id) for party_id in (*SUFFIX_CASES, EXPIRED_STATUS)]
    rows += [snapshot(JAN, LEAVER_WITH_STATUS, product_name="Maps")]
    rows += [
        snapshot(JAN, None, 1, concat_key=None),
        snapshot(FEB, None, 3, assignment_id=0, concat_key=" "),
    ]
    statuses = [
        make_position_status(party_id, code)
        for party_id, (codes, _) in SUFFIX_CASES.items()
        for code in codes
    ]
    statuses += [
        make_position_status(LEAVER_WITH_STATUS, "New"),
        make_position_status(EXPIRED_STATUS, "New", "2024-02-28"),
    ]
    source_dir = tmp_path_factory.mktemp("ledger")
    return write_sources(
        source_dir,
        gl_periods=CALENDAR,
        headcount_snapshots=rows,
        position_statuses=statuses,
    )


@pytest.fixture(scope="module")
def ledger(spark, worked_cases):
    return queries.movement_ledger(spark, worked_cases).collect()


def get_february_rows(ledger, party_id):
    return [
        row for row in ledger if row.period_name == FEB and row.party_id == party_id
    ]


@pytest.mark.parametrize("case", CASES)
def test_deltas_and_cause(ledger, case):
    _, _, expected_deltas, expected_cause = CASES[case]
    rows = get_february_rows(ledger, PARTY_ID_BY_CASE[case])
    assert Counter(row.gl_actual_headcount_delta for row in rows) == Counter(
        expected_deltas
    )
    assert all(row.cause == expected_cause for row in rows)


@pytest.mark.parametrize("party_id", SUFFIX_CASES)
def test_position_status_determines_cause_suffix(ledger, party_id):
    assert [row.cause for row in get_february_rows(ledger, party_id)] == [
        f"hire {SUFFIX_CASES[party_id][1]}"
    ]


def test_status_expired_before_month_end_adds_no_suffix(ledger):
    assert [row.cause for row in get_february_rows(ledger, EXPIRED_STATUS)] == ["hire"]


def test_reversal_copies_previous_row_into_current_period(ledger):
    (row,) = get_february_rows(ledger, LEAVER_WITH_STATUS)
    assert (row.data_type, row.actual_headcount, row.cause) == (
        REVERSAL_TYPE,
        0,
        "termination new",
    )
    assert (row.mth_id, row.mth_desc_us, row.mth_end_dt) == (
        202402,
        "February 2024",
        date(2024, 2, 29),
    )
    assert (row.product_name, row.insert_date) == ("Maps", datetime(2024, 1, 31))
    assert len(row) == 92


def test_no_deltas_in_first_period_and_no_terminations_after_last_period(ledger):
    assert {row.period_name for row in ledger} == {JAN, FEB}
    assert {
        (row.gl_actual_headcount_delta, row.cause)
        for row in ledger
        if row.period_name == JAN
    } == {(None, None)}


def test_manual_entries_match_on_normalized_null_keys(ledger):
    assert [
        (row.gl_actual_headcount_delta, row.cause)
        for row in get_february_rows(ledger, None)
    ] == [(2, None)]


def test_manual_entries_get_cause_when_labeling_is_enabled(spark, worked_cases):
    warehouse = Warehouse.from_folder(spark, worked_cases)
    rules = Rules(label_manual_loads=True)
    ledger_df = movement_ledger(
        SnapshotValidation.of_warehouse(warehouse),
        warehouse["position_statuses"],
        rules=rules,
    )
    assert [row.cause for row in get_february_rows(ledger_df.collect(), None)] == [
        "manual_load"
    ]


def test_cause_labels_preserve_latin_homoglyphs(spark):
    causes_df = make_df(
        spark,
        "cause string",
        [("transfer_with_budget",), ("transfer_without_budget new",), (None,)],
    )
    labels = [label for (label,) in causes_df.select(cause_label("cause")).collect()]
    assert labels == ["перевод c бюджетом", "перевод без бюджетa новый", None]


def test_validation_distinguishes_exact_duplicates_from_key_conflicts(spark, tmp_path):
    rows = [
        *[snapshot(JAN, 1)] * 3,
        *[snapshot(JAN, 2, level1_name="x")] * 2,
        snapshot(JAN, 2, level2_name="x"),
        snapshot(JAN, 3),
        snapshot(JAN, 3, data_type=REVERSAL_TYPE),
        snapshot(JAN, 4, period_name="ADJ", data_type=REVERSAL_TYPE),
    ]
    source_dir = write_sources(tmp_path, gl_periods=CALENDAR, headcount_snapshots=rows)
    validation = SnapshotValidation.of_warehouse(
        Warehouse.from_folder(spark, source_dir)
    )
    assert sorted(row.party_id for row in validation.accepted().collect()) == [1, 3]
    assert sorted(
        validation.rejected().select("party_id", "reject_reason", "copies").collect()
    ) == [
        (2, "repeated_key", 1),
        (2, "repeated_key", 2),
        (3, "reversal_input", 1),
        (4, "unknown_period", 1),
    ]


def test_refresh_plan_selects_stale_periods_and_their_successors(spark, tmp_path):
    periods = [
        period(
            "2024-01",
            statuses=[
                make_period_status("C", "2024-02-05"),
                make_period_status("O", "2024-09-01", 200),
            ],
            loaded_at="2024-02-06",
        ),
        period(
            "2024-02",
            statuses=[make_period_status("C", "2024-04-10")],
            loaded_at="2024-03-06",
        ),
        period("2024-03", statuses=[make_period_status("P", "2024-04-05")]),
        period(
            "2024-04",
            statuses=[make_period_status("C", "2024-05-05")],
            loaded_at="2024-05-06",
        ),
        period(
            "2024-05",
            statuses=[make_period_status("C", "2024-06-05")],
            loaded_at="2024-06-06",
        ),
        period(
            "2024-06",
            statuses=[
                make_period_status("C", None),
                make_period_status("O", "2024-07-05", 801),
            ],
            loaded_at="2024-07-06",
        ),
        period(
            "2024-07",
            statuses=[
                make_period_status("C", "2024-08-05"),
                make_period_status("O", "2024-08-05", 801),
            ],
            loaded_at="2024-08-06",
        ),
        period("2024-08", statuses=[make_period_status("O", "2024-08-01")]),
    ]
    plan_df = queries.refresh_plan(
        spark, write_sources(tmp_path, gl_periods=periods), datetime(2024, 8, 15)
    )
    assert plan_df.select("run_order", "period_name", "reason").collect() == [
        (1, "2024-02", "changed"),
        (2, "2024-04", "successor"),
        (3, "2024-06", "changed"),
        (4, "2024-07", "open"),
    ]


SNAPSHOT_ROWS_STRATEGY = st.lists(
    st.builds(
        snapshot,
        st.sampled_from(MONTHS),
        st.sampled_from([None, 1, 2, 3, 4]),
        st.sampled_from([-1, 0, 0.5, 1]),
        assignment_id=st.sampled_from([None, *range(8)]),
        concat_key=st.sampled_from([None, " ", "", "A", "B"]),
        bp_list=st.sampled_from([None, "", "1", "1;2", "2;1;"]),
        data_type=st.sampled_from(["actual", "actual", "actual", None, REVERSAL_TYPE]),
        is_intern=st.sampled_from([0, 0, 1, None]),
    ),
    min_size=40,
    max_size=80,
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rows=SNAPSHOT_ROWS_STRATEGY)
def test_ledger_invariants(spark, tmp_path_factory, rows):
    source_dir = write_sources(
        tmp_path_factory.mktemp("laws"), gl_periods=CALENDAR, headcount_snapshots=rows
    )
    ledger_df = queries.movement_ledger(spark, source_dir)
    assert_matches_sql(ledger_df, SqlStatements()["movement_ledger"], source_dir)

    rows_by_period = defaultdict(list)
    for row in ledger_df.collect():
        rows_by_period[row.period_name].append(row)
    for previous, current in zip(MONTHS, MONTHS[1:]):
        if rows_by_period[previous] and rows_by_period[current]:
            opening, closing = (
                sum(row.actual_headcount for row in rows_by_period[month])
                for month in (previous, current)
            )
            assert (
                sum(row.gl_actual_headcount_delta for row in rows_by_period[current])
                == closing - opening
            )
        party_ids = {row.party_id for row in rows_by_period[current]}
        assert len(
            {(row.party_id, row.cause) for row in rows_by_period[current]}
        ) == len(party_ids)
        assert all(
            row.actual_headcount == 0
            for row in rows_by_period[current]
            if row.data_type == REVERSAL_TYPE
        )
