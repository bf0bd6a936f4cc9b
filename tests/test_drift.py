"""Tests for detecting and recomputing drifted periods, whose stored movements no longer match their snapshot rows."""

from datetime import datetime

import pytest

from crewledger import Rules, Warehouse
from crewledger.cli import main
from crewledger.jobs.refresh import LedgerRefresh
from tests.building import month_range, period, snapshot, write_sources
from tests.comparing import collect_rows

JAN, FEB, MAR, APR = MONTHS = month_range("2024-01", 4)
RUN_TIME = datetime(2024, 5, 10)


def write_drift_sources(folder, feb_headcounts):
    """Write sources with the given February headcounts, and persons 1 and 2 plus a manual entry in all other months."""
    default_headcounts = {1: 1, 2: 1, None: 5}
    rows = [
        snapshot(month, *entry)
        for month in MONTHS
        for entry in (feb_headcounts if month == FEB else default_headcounts).items()
    ]
    return write_sources(
        folder, gl_periods=map(period, MONTHS), headcount_snapshots=rows
    )


def list_files(folder):
    return {file for file in folder.rglob("*") if file.is_file()}


@pytest.fixture
def corrected(spark, tmp_path):
    """Build a ledger with cause labels, reload February from corrected sources, and return the path of those sources.

    The correction changes person 1 to half time, removes persons 2 and 3, and adds person 4.
    """
    initial_dir = write_drift_sources(tmp_path / "first", {1: 1, 2: 1, 3: 1, None: 5})
    corrected_dir = write_drift_sources(tmp_path / "later", {1: 0.5, 4: 2, None: 5})
    for source_dir, periods in ((initial_dir, MONTHS), (corrected_dir, [FEB])):
        job = LedgerRefresh(
            spark,
            Warehouse.from_folder(spark, source_dir),
            f"{tmp_path}/store",
            Rules(cause_labels=True),
        )
        job.refresh(periods, RUN_TIME)
    return corrected_dir


def test_only_period_after_reloaded_one_drifts_and_is_rewritten(
    spark, tmp_path, corrected
):
    store_dir = tmp_path / "store"
    job = LedgerRefresh(spark, Warehouse.from_folder(spark, corrected), str(store_dir))
    files_before = list_files(store_dir)
    path_args = ["--source", corrected, "--store", str(store_dir)]

    main(["verify", *path_args, "--output", f"{tmp_path}/findings"])
    assert sorted(collect_rows(spark.read.parquet(f"{tmp_path}/findings"))) == [
        (FEB, 4, 0, 0, 0, 0, 0, False),
        (MAR, 4, 1, 1, 2, 2, 0.5, True),
        (APR, 3, 0, 0, 0, 0, 0, False),
    ]
    assert list_files(store_dir) == files_before

    main(["recompute", "--drifted", *path_args])
    assert {file.parent.name for file in files_before - list_files(store_dir)} == {
        f"period_name={MAR}"
    }
    march_df = (
        job.ledger.read([MAR])
        .select("party_id", "gl_actual_headcount_delta", "cause")
        .dropna()
    )
    assert sorted(collect_rows(march_df)) == [
        (1, 0.5, "изменение численности"),
        (2, 1, "найм"),
        (4, -2, "увольнение"),
    ]
    assert job.recompute_drifted() == set()


def test_empty_ledger_has_no_drift(spark, tmp_path):
    job = LedgerRefresh(
        spark,
        Warehouse.from_folder(spark, write_drift_sources(tmp_path / "sources", {})),
        f"{tmp_path}/store",
    )
    assert job.drift().isEmpty() and job.recompute_drifted() == set()
