"""Tests for the ledger write lock, crash recovery and run history."""

import time
from datetime import date, datetime, timedelta
from threading import Barrier

import pytest

from crewledger import Warehouse
from crewledger.cli import main
from crewledger.jobs.refresh import LedgerRefresh
from crewledger.jobs.runs import LedgerBusy, RunJournal
from crewledger.sources.workspace import run_concurrently
from tests.building import (
    month_range,
    period,
    snapshot,
    make_period_status,
    write_sources,
)
from tests.comparing import collect_rows

JAN, FEB, MAR = MONTHS = month_range("2024-01", 3)
RUN_TIME = datetime(2024, 5, 10)
NEXT_NIGHT = datetime(2024, 5, 11)
SHORT_LEASE = timedelta(seconds=1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write source tables for three closed months, with one hire in each."""
    rows = [
        snapshot(month, party_id)
        for party_id in (1, 2, 3)
        for month in MONTHS[party_id - 1 :]
    ]
    periods = [
        period(month, statuses=[make_period_status("C", "2024-04-05")])
        for month in MONTHS
    ]
    return write_sources(
        tmp_path_factory.mktemp("sources"), gl_periods=periods, headcount_snapshots=rows
    )


@pytest.fixture
def job(spark, folder, tmp_path):
    return LedgerRefresh(spark, Warehouse.from_folder(spark, folder), str(tmp_path))


def get_run_outcomes(journal):
    return collect_rows(journal.history().select("action", "outcome", "error"))


def wait_for_lease_expiry():
    time.sleep(1.5 * SHORT_LEASE.total_seconds())


def test_exactly_one_concurrent_writer_acquires_lock(spark, tmp_path):
    def try_acquire_lock():
        barrier.wait(timeout=30)
        try:
            with RunJournal(spark, str(tmp_path)).turn("refresh"):
                barrier.wait(timeout=30)
                return True
        except LedgerBusy:
            barrier.wait(timeout=30)
            return False

    barrier = Barrier(6)
    assert [
        sum(run_concurrently(spark, *[try_acquire_lock] * 6)) for _ in range(5)
    ] == [1] * 5
    assert (
        get_run_outcomes(RunJournal(spark, str(tmp_path)))
        == [("refresh", "succeeded", None)] * 5
    )


def test_all_operations_fail_before_writing_while_lock_is_held(job, tmp_path):
    operations = (
        lambda: job.refresh_stale(RUN_TIME),
        lambda: job.refresh([FEB], RUN_TIME),
        lambda: job.recompute([]),
        lambda: job.erase_leavers(date(2024, 3, 1)),
        lambda: job.reword(labels=True),
        job.recompute_drifted,
    )
    with job.runs.turn("maintenance"):
        for operation in operations:
            with pytest.raises(LedgerBusy, match="maintenance"):
                operation()
    assert [entry.name for entry in tmp_path.iterdir()] == ["runs"]


def test_active_run_holds_lock_beyond_lease_duration(spark, tmp_path):
    journal = RunJournal(spark, str(tmp_path), SHORT_LEASE)
    with journal.turn("refresh") as run:
        wait_for_lease_expiry()
        with pytest.raises(LedgerBusy), journal.turn("erase"):
            pass
        run.require_turn()
        assert get_run_outcomes(journal) == [("refresh", "running", None)]


def test_stalled_refresh_loses_lock_and_writes_nothing(
    spark, job, tmp_path, monkeypatch
):
    def stalled_compare(*args):
        wait_for_lease_expiry()
        assert get_run_outcomes(job.runs) == [("refresh", "abandoned", None)]
        with job.runs.turn("erase"):
            return original_compare(*args)

    job.runs, original_compare = (
        RunJournal(spark, f"{tmp_path}/runs", SHORT_LEASE),
        job._compare,
    )
    monkeypatch.setattr(job.runs, "_renew", lambda *_: None)
    monkeypatch.setattr(job, "_compare", stalled_compare)
    with pytest.raises(LedgerBusy, match="taken over"):
        job.refresh([FEB], RUN_TIME)
    assert job.ledger.read().isEmpty() and job.log.version() == 0
    assert get_run_outcomes(job.runs) == [
        ("refresh", "failed", "LedgerBusy"),
        ("erase", "succeeded", None),
    ]


def test_scheduled_refresh_completes_failed_manual_refresh(
    job, folder, tmp_path, monkeypatch, capsys
):
    def fail(*_):
        raise OSError("storage went away")

    assert job.refresh_stale(RUN_TIME) == set(MONTHS)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(job.log, "upsert", fail)
        job.refresh([FEB], RUN_TIME)
    job.reword(labels=True)
    assert job.refresh_stale(NEXT_NIGHT) == {FEB}
    assert job.refresh_stale(NEXT_NIGHT) == set()
    assert dict(collect_rows(job.log.read())) == {
        JAN: RUN_TIME,
        FEB: NEXT_NIGHT,
        MAR: RUN_TIME,
    }
    assert [row.periods for row in job.runs.history().collect()] == [
        MONTHS,
        [FEB],
        [],
        [FEB],
        [],
    ]

    main(["runs", "--source", folder, "--store", str(tmp_path)])
    assert "OSError" in capsys.readouterr().out
