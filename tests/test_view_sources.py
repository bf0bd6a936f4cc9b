"""Tests for loading and refreshing directly from views and non-Parquet tables. All names are synthetic."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from crewledger import Rules, Warehouse
from crewledger.cli import main
from crewledger.jobs.loading import SnapshotStore
from crewledger.jobs.nightly import create_catalog_refresh_job
from crewledger.jobs.refresh import LedgerRefresh, SourceChangedError
from crewledger.plans.ledger.movements import movement_ledger
from crewledger.plans.ledger.periods import load_months
from crewledger.plans.ledger.snapshots import SnapshotValidation
from crewledger.sources import workspace
from crewledger.sources.schemas import SchemaMismatchError
from tests.building import (
    month_range,
    period,
    snapshot,
    make_period_status,
    write_sources,
    write_table,
)
from tests.comparing import collect_rows
from tests.sessions import leaving_no_scratch

JAN, FEB, MAR = MONTHS = month_range("2024-01", 3)
RUN_TIME = datetime(2024, 5, 10)


def make_named_snapshot(month, party_id, headcount=1, **columns):
    return snapshot(
        month,
        party_id,
        headcount,
        **{"login": f"user{party_id}", "full_name": f"Name {party_id}"} | columns,
    )


# Person 1 is duplicated across the tables, person 2 is terminated, and person 3 has conflicting rows across the tables.
EARLY_ROWS = [
    make_named_snapshot(JAN, 1),
    make_named_snapshot(FEB, 1),
    make_named_snapshot(JAN, 2),
    make_named_snapshot(JAN, 2),
    make_named_snapshot(JAN, 3),
    snapshot(JAN, None, 2),
]
LATE_ROWS = [
    make_named_snapshot(FEB, 1),
    make_named_snapshot(MAR, 1),
    make_named_snapshot(JAN, 3, full_name="Other 3"),
    snapshot(FEB, None, 2),
]
STATUSES = [
    dict(
        assignment_id=2,
        position_id=2,
        bp_status_code="New",
        date_from="2024-01-01",
        date_to="2024-12-31",
    )
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Source tables, with the snapshots in the view ``feeds.snapshots`` and again with opening values."""
    root = tmp_path_factory.mktemp("views")
    spark.sql("CREATE NAMESPACE feeds")
    for name, rows, file_format in (
        ("early", EARLY_ROWS, "orc"),
        ("late", LATE_ROWS, "parquet"),
    ):
        write_table(root / name, "headcount_snapshots", rows)
        spark.read.parquet(str(root / name)).write.saveAsTable(
            f"feeds.{name}", file_format
        )
    spark.sql(
        "CREATE VIEW feeds.snapshots AS SELECT * FROM feeds.early UNION ALL SELECT * FROM feeds.late"
    )
    opening_exprs = "'opening' AS cause, actual_headcount AS gl_actual_headcount_delta"
    spark.sql(
        f"CREATE VIEW feeds.opening AS SELECT *, {opening_exprs} FROM feeds.snapshots"
    )
    periods = [
        period(month, statuses=[make_period_status("C", "2024-05-05")])
        for month in MONTHS
    ]
    return write_sources(
        root,
        gl_periods=periods,
        position_statuses=STATUSES,
        headcount_snapshots=EARLY_ROWS + LATE_ROWS,
    )


@pytest.fixture
def scratch_columns(spark, monkeypatch):
    """Record each scratch table's column names before it is deleted, and assert that all are cleaned up."""
    columns = set()
    original_remove = workspace._remove_own

    def record_columns_and_remove(session, path):
        files = Path(urlparse(path).path).rglob("*.parquet")
        columns.update(
            column.name for file in files for column in pq.ParquetFile(file).schema
        )
        original_remove(session, path)

    monkeypatch.setattr(workspace, "_remove_own", record_columns_and_remove)
    with leaving_no_scratch(spark):
        yield columns


def build_view_warehouse(spark, source_dir, view_name):
    return Warehouse.from_folder(spark, source_dir).with_named(
        spark, headcount_snapshots=view_name
    )


def collect_ledger_rows(job):
    return set(
        collect_rows(
            job.ledger.read().select(
                "period_name", "party_id", "gl_actual_headcount_delta", "cause"
            )
        )
    )


@pytest.mark.parametrize(
    ("source", "accepted", "rejected"),
    [("feeds.snapshots", 6, 2), ("feeds.early", 5, 0)],
)
def test_load_validates_view_or_orc_table_without_staging_a_copy(
    spark, folder, tmp_path, scratch_columns, source, accepted, rejected
):
    tables = build_view_warehouse(spark, folder, source)
    store = SnapshotStore(spark, str(tmp_path))
    store.load(tables["headcount_snapshots"], load_months(tables["gl_periods"]))
    assert (store.accepted.read().count(), store.quarantine.read().count()) == (
        accepted,
        rejected,
    )
    assert scratch_columns == {
        "assignment_key",
        "segment_key",
        "period_name",
        "shared_fault",
    }


def test_initial_load_keeps_supplied_values_only_without_a_prior_period(
    spark, folder, tmp_path, scratch_columns
):
    source_args = ["--source", folder, "--snapshots", "feeds.opening"]
    main(["refresh", *source_args, "--store", str(tmp_path), "--at", "2024-05-10"])
    job = LedgerRefresh(spark, Warehouse.from_folder(spark, folder), str(tmp_path))
    opening_rows = {
        (JAN, 1, 1, "opening"),
        (JAN, 2, 1, "opening new"),
        (JAN, None, 2, "opening"),
    }
    derived_rows = {
        (FEB, 1, 0, None),
        (FEB, 2, -1, "termination new"),
        (FEB, None, 0, None),
    }
    expected = opening_rows | derived_rows | {(MAR, 1, 0, None), (MAR, None, -2, None)}
    assert collect_ledger_rows(job) == expected and job.ledger.read().count() == len(
        expected
    )
    assert sorted(collect_rows(job.log.read())) == [
        (month, RUN_TIME) for month in MONTHS
    ]
    assert (
        collect_rows(job.quarantine.read().select("party_id", "reject_reason"))
        == [(3, "repeated_key")] * 2
    )
    job.recompute(MONTHS)
    assert collect_ledger_rows(job) == expected
    assert "party_id" in scratch_columns and not scratch_columns & {
        "login",
        "full_name",
        "department_concat_hier",
    }


def test_reload_from_view_does_not_write_erased_names_to_disk(
    spark, folder, tmp_path, scratch_columns
):
    def read_names_on_disk():
        tables = (pq.ParquetFile(file).read() for file in tmp_path.rglob("*.parquet"))
        return {row.get("full_name") for table in tables for row in table.to_pylist()}

    spark.sql(f"CREATE NAMESPACE erased LOCATION '{tmp_path}'")
    job = create_catalog_refresh_job(
        spark,
        build_view_warehouse(spark, folder, "feeds.opening"),
        "erased",
        Rules(cause_labels=True),
    )
    job.refresh_stale(RUN_TIME)
    rows_before = Counter(collect_rows(job.ledger.read().drop("login", "full_name")))
    job.erase_leavers(date(2024, 2, 1))
    # Person 3 was never loaded into the ledger, so is not due for erasure.
    assert read_names_on_disk() == {None, "Name 1", "Name 3", "Other 3"}
    job.refresh([FEB], RUN_TIME)
    assert read_names_on_disk() == {
        None,
        "Name 1",
        "Name 3",
        "Other 3",
    } and not scratch_columns & {"login", "full_name"}
    assert (
        Counter(collect_rows(job.ledger.read().drop("login", "full_name")))
        == rows_before
    )
    assert (JAN, 2, 1, "opening новый") in collect_ledger_rows(job)


def test_ledger_from_view_without_duplicates_can_be_filtered_on_passthrough_column(
    spark, folder
):
    spark.sql(
        "CREATE VIEW feeds.clean AS SELECT * FROM feeds.opening WHERE party_id IS NULL"
    )
    tables = build_view_warehouse(spark, folder, "feeds.clean")
    ledger_df = movement_ledger(
        SnapshotValidation.of_warehouse(tables), tables["position_statuses"]
    )
    filtered_df = ledger_df.filter("concat_key = 'A'").select(
        "period_name", "cause", "gl_actual_headcount_delta"
    )
    assert sorted(collect_rows(filtered_df)) == [(JAN, "opening", 2), (FEB, None, 0)]


def test_refresh_fails_and_is_not_logged_when_source_changes_between_scans(
    spark, folder, tmp_path
):
    # Each scan re-evaluates current_timestamp(), which simulates a table being updated concurrently.
    changing_df = (
        spark.table("feeds.late")
        .drop("bp_list")
        .selectExpr("*", "string(current_timestamp()) AS bp_list")
    )
    job = LedgerRefresh(
        spark,
        Warehouse.from_folder(spark, folder).replacing(headcount_snapshots=changing_df),
        str(tmp_path),
    )
    with leaving_no_scratch(spark), pytest.raises(SourceChangedError):
        job.refresh([MAR], RUN_TIME)
    assert job.log.read().isEmpty()


def test_supplied_column_with_wrong_type_raises_schema_mismatch(spark, folder):
    spark.sql("CREATE VIEW feeds.mistyped AS SELECT *, 1 AS cause FROM feeds.snapshots")
    with pytest.raises(SchemaMismatchError, match="cause is int, expected string"):
        build_view_warehouse(spark, folder, "feeds.mistyped")
