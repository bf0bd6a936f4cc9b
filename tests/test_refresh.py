"""Tests for incremental ledger refreshes, late-arriving rows and failure recovery."""

import shutil
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crewledger import Warehouse
from crewledger.jobs.refresh import LedgerRefresh
from crewledger.jobs.refresh_log import RefreshLog
from crewledger.sources.stores import PartitionedStore
from tests.building import (
    month_range,
    period,
    snapshot,
    make_period_status,
    write_sources,
)
from tests.comparing import collect_rows

JAN, FEB, MAR, APR = MONTHS = month_range("2024-01", 4)
FIRST_RUN = datetime(2024, 5, 10)
SECOND_RUN = datetime(2024, 5, 20)

# Person 1 is in every period. Person 2 looks like a February termination and a March rehire until their late row arrives.
EARLY_ROWS = [snapshot(month, 1) for month in MONTHS] + [
    snapshot(month, 2) for month in (JAN, MAR, APR)
]
LATE_ROWS = [
    snapshot(FEB, 2),
    snapshot(JAN, 3),
    snapshot(FEB, 4),
    snapshot(FEB, 4, 0.5),
]


def build_warehouse(spark, folder, rows, reopened=()):
    close_dates = {
        month: "2024-05-15" if month in reopened else "2024-05-05" for month in MONTHS
    }
    periods = [
        period(month, statuses=[make_period_status("C", day)])
        for month, day in close_dates.items()
    ]
    return Warehouse.from_folder(
        spark, write_sources(folder, gl_periods=periods, headcount_snapshots=rows)
    )


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("refresh")
    job = LedgerRefresh(
        spark,
        build_warehouse(spark, folder / "sources", EARLY_ROWS),
        str(folder / "store"),
    )
    assert job.refresh_stale(FIRST_RUN) == set(MONTHS)
    return folder / "store"


@pytest.fixture(scope="module")
def new_job(spark, first_load, tmp_path_factory):
    """Return a factory for jobs that each use their own copy of the initial load, with February re-closed after it."""

    def make_job(rows=(*EARLY_ROWS, *LATE_ROWS)):
        folder = tmp_path_factory.mktemp("refresh")
        shutil.copytree(first_load, folder / "store")
        return LedgerRefresh(
            spark,
            build_warehouse(spark, folder / "sources", rows, reopened=[FEB]),
            str(folder / "store"),
        )

    return make_job


@pytest.fixture(scope="module")
def refreshed(new_job):
    job = new_job()
    unaffected_files = {
        file for file in job.ledger.read().inputFiles() if JAN in file or APR in file
    }
    assert job.refresh_stale(SECOND_RUN) == {FEB, MAR}
    assert unaffected_files < set(job.ledger.read().inputFiles())
    return job


def causes(job):
    return set(
        collect_rows(
            job.ledger.read()
            .filter("cause IS NOT NULL")
            .select("period_name", "party_id", "cause")
        )
    )


def contents(job):
    return Counter(collect_rows(job.rows()))


def test_late_row_removes_termination_and_subsequent_rehire(new_job, refreshed):
    assert causes(new_job()) == {(FEB, 2, "termination"), (MAR, 2, "hire")}
    assert causes(refreshed) == set()


def test_previous_period_is_read_from_ledger_not_from_changed_source(refreshed):
    assert refreshed.ledger.read().filter("party_id = 3").isEmpty()


def test_conflicting_rows_are_quarantined(refreshed):
    assert (
        collect_rows(refreshed.quarantine.read().select("party_id", "reject_reason"))
        == [(4, "repeated_key")] * 2
    )


def test_log_has_one_row_per_period_and_no_stale_periods_remain(refreshed):
    assert sorted(collect_rows(refreshed.log.read())) == list(
        zip(MONTHS, [FIRST_RUN, SECOND_RUN, SECOND_RUN, FIRST_RUN])
    )
    assert refreshed.refresh_stale(SECOND_RUN) == set()


def test_per_period_refresh_is_idempotent_and_matches_batch_refresh(new_job, refreshed):
    job = new_job()
    for period_name in (FEB, MAR, MAR):
        job.refresh([period_name], SECOND_RUN)
    assert contents(job) == contents(refreshed)


def test_recompute_uses_updated_previous_period_without_reloading(new_job):
    job = new_job([*EARLY_ROWS, *LATE_ROWS, snapshot(MAR, 5)])
    job.refresh([FEB], SECOND_RUN)
    assert causes(job) == {(MAR, 2, "hire")}
    job.recompute([MAR])
    assert causes(job) == set()
    assert dict(collect_rows(job.log.read()))[MAR] == FIRST_RUN


def test_emptied_period_produces_terminations_and_next_period_hires(new_job):
    job = new_job([row for row in EARLY_ROWS if row["period_name"] != FEB])
    job.refresh_stale(SECOND_RUN)
    assert causes(job) == {
        (FEB, 1, "termination"),
        (FEB, 2, "termination"),
        (MAR, 1, "hire"),
        (MAR, 2, "hire"),
    }


def test_period_has_no_deltas_when_previous_period_is_not_loaded(spark, tmp_path):
    job = LedgerRefresh(
        spark,
        build_warehouse(spark, tmp_path / "sources", EARLY_ROWS),
        str(tmp_path / "store"),
    )
    job.refresh([MAR], FIRST_RUN)
    assert collect_rows(job.control_totals()) == [(MAR, None, 2, 0, 2, None, FIRST_RUN)]


def test_recompute_rejects_unloaded_period(spark, tmp_path):
    job = LedgerRefresh(
        spark,
        build_warehouse(spark, tmp_path / "sources", EARLY_ROWS),
        str(tmp_path / "store"),
    )
    job.refresh([JAN], FIRST_RUN)
    with pytest.raises(ValueError, match=f"Not a loaded period: {FEB}"):
        job.recompute([FEB])
    assert causes(job) == set()


def test_next_run_recovers_recompute_that_failed_after_deleting_partition(
    new_job, monkeypatch
):
    job = new_job([])
    original_rows = contents(job)

    def delete_partition_then_fail(store, df, periods):
        shutil.rmtree(store.folder_of(MAR))
        raise OSError("lost between removing the old files and adding the new")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedStore, "replace", delete_partition_then_fail)
        job.recompute([MAR])
    assert contents(job) != original_rows
    job.refresh([], SECOND_RUN)
    assert contents(job) == original_rows


def test_refresh_does_not_list_unrelated_partitions(new_job):
    job = new_job()
    # Add a conflicting partition directory so that partition discovery over the whole store fails.
    invalid_partition = Path(job.ledger.folder_of(APR), "other=1")
    invalid_partition.mkdir()
    (invalid_partition / "part.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="(?i)conflicting"):
        job.ledger.read()
    job.refresh([FEB], SECOND_RUN)
    assert sorted(row.party_id for row in job.ledger.read([FEB]).collect()) == [1, 2]


def test_erased_names_are_removed_from_all_files_and_not_restored_by_reload(
    spark, tmp_path
):
    def named(month, party_id, **columns):
        return snapshot(
            month,
            party_id,
            **{"login": f"user{party_id}", "full_name": f"Name {party_id}"} | columns,
        )

    def read_names_on_disk():
        tables = (
            pq.ParquetFile(file).read()
            for file in (tmp_path / "store").rglob("*.parquet")
        )
        return {
            (row.get("login"), row.get("full_name"))
            for table in tables
            for row in table.to_pylist()
        }

    # Person 2 is absent from February onwards and has two rows with the same key that differ only in full_name.
    rows = [named(month, 1) for month in MONTHS] + [
        named(JAN, 2),
        named(JAN, 2, concat_key="B"),
    ]
    rows.append(named(JAN, 2, concat_key="B", full_name="Maiden name"))
    job = LedgerRefresh(
        spark,
        build_warehouse(spark, tmp_path / "sources", rows),
        str(tmp_path / "store"),
    )
    job.refresh_all(FIRST_RUN)
    rows_without_names = Counter(
        collect_rows(job.ledger.read().drop("login", "full_name"))
    )
    unaffected_files = set(job.ledger.read([MAR, APR]).inputFiles())

    job.erase_leavers(date(2024, 2, 1))
    files = set(job.ledger.read().inputFiles())
    assert unaffected_files < files and read_names_on_disk() == {
        ("user1", "Name 1"),
        (None, None),
    }
    job.erase_leavers(date(2024, 2, 1))
    assert files == set(job.ledger.read().inputFiles()) and collect_rows(
        job.erased.ids.read()
    ) == [(2,)]
    job.refresh([JAN, FEB], SECOND_RUN)
    assert read_names_on_disk() == {("user1", "Name 1"), (None, None)}
    assert (
        Counter(collect_rows(job.ledger.read().drop("login", "full_name")))
        == rows_without_names
    )


def test_refresh_rejects_unknown_period(refreshed):
    with pytest.raises(ValueError, match="ADJ-24"):
        refreshed.refresh(["ADJ-24"], SECOND_RUN)


@pytest.mark.parametrize("stop", ["between periods", "before the log"])
def test_restart_after_failure_matches_uninterrupted_run(
    new_job, refreshed, monkeypatch, stop
):
    job = new_job()
    original_replace = PartitionedStore.replace

    def fail(*_):
        raise OSError("storage went away")

    def replace_february_then_fail(store, df, periods):
        original_replace(store, df, [FEB] if store is job.ledger else periods)
        if store is job.ledger:
            fail()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        if stop == "between periods":
            patch.setattr(PartitionedStore, "replace", replace_february_then_fail)
        else:
            patch.setattr(RefreshLog, "upsert", fail)
        job.refresh_stale(SECOND_RUN)

    assert job.refresh_stale(SECOND_RUN) == {FEB, MAR}
    assert contents(job) == contents(refreshed)
