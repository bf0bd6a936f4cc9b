"""Tests for erasing names from snapshot stores and verifying that no file still contains them. All names are synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from crewledger import Rules, Warehouse
from crewledger.cli import main
from crewledger.jobs.loading import SnapshotStore
from crewledger.jobs.nightly import create_catalog_refresh_job
from crewledger.plans.ledger.periods import UNKNOWN_PERIOD_PARTITION, load_months
from crewledger.sources.stores import PartitionedStore
from tests.building import make_df, month_range, period, snapshot, write_sources
from tests.comparing import collect_rows
from tests.sessions import leaving_no_scratch

JAN, FEB = MONTHS = month_range("2024-01", 2)


def make_named_snapshot(month, party_id, **columns):
    return (
        snapshot(
            month, party_id, 1, login=f"user{party_id}", full_name=f"Name {party_id}"
        )
        | columns
    )


# Person 1 stays employed. Person 2 leaves and also has a row in an unknown period.
# Person 3 has two rows that differ only in full_name.
ROWS = [
    make_named_snapshot(JAN, 1),
    make_named_snapshot(FEB, 1),
    make_named_snapshot(JAN, 2),
    make_named_snapshot(JAN, 2, period_name="ADJ-24"),
    make_named_snapshot(JAN, 3),
    make_named_snapshot(JAN, 3, full_name="Other 3"),
    snapshot(JAN, None, 2),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    periods = [period(month) for month in MONTHS]
    return write_sources(
        tmp_path_factory.mktemp("erasure"), gl_periods=periods, headcount_snapshots=ROWS
    )


def build_loaded_store(spark, source_dir, store_dir):
    tables = Warehouse.from_folder(spark, source_dir)
    store = SnapshotStore(spark, str(store_dir))
    store.load(tables["headcount_snapshots"], load_months(tables["gl_periods"]))
    return store


def read_names_on_disk(root):
    return {
        row.get("full_name")
        for file in root.rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    }


def test_erasure_persists_across_reloads_and_preserves_rows(spark, folder, tmp_path):
    store = build_loaded_store(spark, folder, tmp_path)
    unaffected_files = set(tmp_path.glob(f"snapshots/period_name={FEB}/*"))
    with leaving_no_scratch(spark):
        store.erase(make_df(spark, "party_id long", [(2,), (2,), (3,), (None,)]))
        assert read_names_on_disk(tmp_path) == {None, "Name 1"}
        assert unaffected_files and all(file.exists() for file in unaffected_files)
        store = build_loaded_store(spark, folder, tmp_path)
    assert read_names_on_disk(tmp_path) == {None, "Name 1"}
    assert set(collect_rows(store.erased.audit())) == {
        ("snapshots", JAN, 3, 1, 0),
        ("snapshots", FEB, 1, 0, 0),
        ("quarantine", JAN, 2, 2, 0),
        ("quarantine", UNKNOWN_PERIOD_PARTITION, 1, 1, 0),
    }


def test_audit_reports_interrupted_erasure_until_rerun_completes_it(
    spark, folder, tmp_path
):
    def raise_outage(*_):
        raise OSError("made-up outage")

    store = build_loaded_store(spark, folder, tmp_path)
    leaver_df = make_df(spark, "party_id long", [(2,)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(PartitionedStore, "replace", raise_outage)
        store.erase(leaver_df)
    # January is counted twice: the original partition and the staged copy with the name erased.
    expected_exposed = {
        ("snapshots", JAN, 6, 2, 1),
        ("quarantine", UNKNOWN_PERIOD_PARTITION, 1, 1, 1),
    }
    assert (
        set(collect_rows(store.erased.audit().filter("named_rows > 0")))
        == expected_exposed
    )
    store.erase(leaver_df.limit(0))
    assert store.erased.audit().filter(
        "named_rows > 0"
    ).isEmpty() and "Name 2" not in read_names_on_disk(tmp_path)


def test_rerunning_interrupted_erasure_does_not_revert_later_load(
    spark, folder, tmp_path
):
    store = build_loaded_store(spark, folder, tmp_path)
    leaver_df = make_df(spark, "party_id long", [(2,)])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PartitionedStore, "recover", lambda _: None)
        store.erase(leaver_df)
    tables = Warehouse.from_folder(spark, folder)
    store.load(
        tables["headcount_snapshots"].filter("party_id = 2"),
        load_months(tables["gl_periods"]),
        [JAN],
    )
    store.erase(leaver_df)
    assert collect_rows(store.accepted.read([JAN]).select("party_id", "full_name")) == [
        (2, None)
    ]


def test_audit_of_catalog_ledger_includes_replaced_rows(spark, folder, tmp_path):
    spark.sql(f"CREATE NAMESPACE audited LOCATION '{tmp_path}'")
    job = create_catalog_refresh_job(
        spark, Warehouse.from_folder(spark, folder), "audited", Rules()
    )
    assert job.erased.audit().isEmpty()
    job.refresh([JAN], datetime(2024, 5, 10))
    job.ledger.replace(job.ledger.read().filter("party_id = 1"), [JAN])
    leaver_df = make_df(spark, "party_id long", [(2,)])
    assert collect_rows(job.erased.audit(leaver_df).filter("named_rows > 0")) == [
        ("ledger", JAN, 4, 1, 1)
    ]
    job.erased.add(leaver_df)
    assert collect_rows(job.erased.audit().filter("erased_rows > 0")) == [
        ("ledger", JAN, 4, 1, 0)
    ]


def test_cli_propagates_erasure_from_ledger_to_snapshot_store(spark, folder, tmp_path):
    ledger_args = ["--source", folder, "--store", str(tmp_path / "ledger")]
    snapshot_args = ["--snapshot-stores", str(tmp_path / "loaded")]
    cutoff_args = ["--cut-off", str(date(2024, 2, 1))]
    build_loaded_store(spark, folder, tmp_path / "loaded")
    main(["refresh", *ledger_args, "--all"])
    main(["erase", *ledger_args, *cutoff_args])
    main(["erased", *ledger_args, *snapshot_args, "--output", str(tmp_path / "audit")])
    exposed_df = (
        spark.read.parquet(str(tmp_path / "audit"))
        .filter("named_rows > 0")
        .select("place", "store")
    )
    assert set(collect_rows(exposed_df)) == {
        (snapshot_args[1], "snapshots"),
        (snapshot_args[1], "quarantine"),
    }
    main(["erase", *ledger_args, *cutoff_args, *snapshot_args])
    assert "Name 2" not in read_names_on_disk(tmp_path)
