"""Tests for the stored ledger's settings consistency, write conflict detection and reader isolation."""

from datetime import datetime
from threading import Barrier

import pytest

from crewledger import Rules, Warehouse
from crewledger.cli import main
from crewledger.jobs.nightly import create_catalog_refresh_job
from crewledger.jobs.refresh import LedgerRefresh
from crewledger.jobs.refresh_log import (
    ConcurrentWriteError,
    CatalogRefreshLog,
    RefreshLog,
)
from crewledger.jobs.settings import (
    SettingsConflictError,
    convert_causes,
    resolve_write_rules,
)
from crewledger.sources.schemas import TEXT, record
from crewledger.sources.stores import CatalogStore, PartitionedStore
from crewledger.sources.workspace import run_concurrently
from tests.building import make_df, month_range, period, snapshot, write_sources
from tests.comparing import collect_rows

JAN, FEB, MAR = MONTHS = month_range("2024-01", 3)
RUN_TIME = datetime(2024, 5, 10)
CAUSE_SCHEMA = record(period_name=TEXT, cause=TEXT)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write source tables with one hire in February and one in March."""
    rows = [
        snapshot(month, party_id)
        for party_id in (1, 2, 3)
        for month in MONTHS[party_id - 1 :]
    ]
    return write_sources(
        tmp_path_factory.mktemp("sources"),
        gl_periods=map(period, MONTHS),
        headcount_snapshots=rows,
    )


def causes(store):
    return sorted(
        cause for (cause,) in collect_rows(store.read().select("cause").dropna())
    )


def make_causes_df(spark, *rows):
    return make_df(spark, CAUSE_SCHEMA.toDDL(), rows)


def make_loads_df(spark, period_name):
    return make_df(
        spark,
        "period_name string, loaded_at timestamp_ntz",
        [(period_name, "2024-05-10")],
    )


def test_later_runs_cannot_mix_cause_codes_and_labels(spark, folder):
    spark.sql("CREATE NAMESPACE labelled")
    location_args = ["--source", folder, "--target", "labelled"]
    main(["refresh", "--all", "--labels", *location_args])
    main(["recompute", "--periods", FEB, *location_args])
    ledger = create_catalog_refresh_job(
        spark, Warehouse.from_folder(spark, folder), "labelled"
    ).ledger
    assert causes(ledger) == ["найм", "найм"]
    assert (
        dict(spark.sql("SHOW TBLPROPERTIES labelled.ledger").collect())[
            "crewledger.cause_labels"
        ]
        == "true"
    )

    main(["reword", "--to", "codes", *location_args])
    with pytest.raises(SettingsConflictError, match="cause_labels = False, not True"):
        main(["refresh", "--periods", MAR, "--labels", *location_args])
    assert causes(ledger) == ["hire", "hire"]


def test_write_rules_infer_missing_settings_inherit_stored_ones_and_reject_conflicts(
    spark, tmp_path
):
    ledger = PartitionedStore(spark, str(tmp_path), CAUSE_SCHEMA, ["period_name"])
    ledger.append(
        make_causes_df(spark, (JAN, "opening"), (FEB, None), (FEB, "найм замена"))
    )
    assert resolve_write_rules(ledger, Rules(label_manual_loads=True)).cause_labels
    expected_rules = Rules(
        cause_labels=True, label_manual_loads=True, default_priority=7
    )
    assert resolve_write_rules(ledger, Rules(default_priority=7)) == expected_rules
    with pytest.raises(SettingsConflictError, match="calendar_name"):
        resolve_write_rules(ledger, Rules(calendar_name="Fiscal"))


def test_next_run_completes_failed_cause_conversion(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("storage went away")

    ledger = PartitionedStore(spark, str(tmp_path), CAUSE_SCHEMA, ["period_name"])
    codes = ["hire replacement", "opening", "opening new", "transfer_with_budget"]
    ledger.append(make_causes_df(spark, (JAN, None), *((FEB, code) for code in codes)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedStore, "rewrite", fail)
        convert_causes(ledger, labels=True)
    assert resolve_write_rules(ledger, Rules()).cause_labels
    assert causes(ledger) == [
        "opening",
        "opening новый",
        "найм замена",
        "перевод c бюджетом",
    ]
    convert_causes(ledger, labels=False)
    assert causes(ledger) == codes


def test_only_one_concurrent_commit_of_same_version_succeeds(spark, tmp_path):
    def try_commit(period_name):
        loads_df = make_loads_df(spark, period_name)
        barrier.wait(timeout=30)
        try:
            RefreshLog(spark, str(tmp_path)).upsert(loads_df, version=0)
        except ConcurrentWriteError:
            return None
        return period_name

    barrier = Barrier(2)
    (committed_period,) = filter(
        None, run_concurrently(spark, lambda: try_commit(JAN), lambda: try_commit(FEB))
    )
    assert collect_rows(RefreshLog(spark, str(tmp_path)).read()) == [
        (committed_period, RUN_TIME)
    ]
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_catalog_log_migrates_existing_table_and_exposes_only_successful_commits(
    spark, tmp_path
):
    make_loads_df(spark, JAN).write.saveAsTable(
        "contested_log", path=f"{tmp_path}/earlier"
    )
    log = CatalogRefreshLog(spark, "contested_log", f"{tmp_path}/log")
    version = log.version()
    log.upsert(make_loads_df(spark, FEB), version)
    with pytest.raises(ConcurrentWriteError):
        CatalogRefreshLog(spark, "contested_log", f"{tmp_path}/log").upsert(
            make_loads_df(spark, MAR), version
        )
    assert sorted(collect_rows(spark.table("contested_log"))) == [
        (JAN, RUN_TIME),
        (FEB, RUN_TIME),
    ]


def test_refresh_aborts_before_writing_on_concurrent_commit(
    spark, folder, tmp_path, monkeypatch
):
    job = LedgerRefresh(spark, Warehouse.from_folder(spark, folder), str(tmp_path))
    original_compare = job._compare

    def commit_then_compare(*args):
        job.log.upsert(make_loads_df(spark, JAN))
        return original_compare(*args)

    monkeypatch.setattr(job, "_compare", commit_then_compare)
    with pytest.raises(ConcurrentWriteError):
        job.refresh([FEB], RUN_TIME)
    assert job.ledger.read().isEmpty() and collect_rows(job.log.read()) == [
        (JAN, RUN_TIME)
    ]


def test_catalog_store_replaces_each_partition_atomically_for_readers(
    spark, monkeypatch
):
    def make_version_df(cause, *periods):
        return make_causes_df(
            spark, *((name, cause) for name in periods for _ in range(3))
        ).repartition(3)

    def record_state_after(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            spark.catalog.refreshTable("switched")
            rows = collect_rows(spark.table("switched"))
            observed_states.update(
                tuple(cause for cause, row_period in rows if row_period == name)
                for name in (JAN, special_chars_period)
            )
            return result

        return wrapper

    special_chars_period = "ИЮН/25 = 100%"
    observed_states = set()
    store = CatalogStore.open(spark, "switched", CAUSE_SCHEMA, "period_name")
    make_version_df("old", JAN).select("cause", "period_name").write.insertInto(
        "switched"
    )
    store.replace(
        make_version_df("old", special_chars_period, MAR), [special_chars_period, MAR]
    )
    in_flight_reader = spark.table("switched").toLocalIterator()
    with monkeypatch.context() as patch:
        patch.setattr(
            PartitionedStore,
            "overwrite",
            record_state_after(PartitionedStore.overwrite),
        )
        patch.setattr(CatalogStore, "_sql", record_state_after(CatalogStore._sql))
        store.replace(
            make_version_df("new", JAN, special_chars_period),
            [JAN, special_chars_period],
        )
    assert observed_states == {("old",) * 3, ("new",) * 3}
    assert [row.cause for row in in_flight_reader] == ["old"] * 9

    with pytest.raises(Exception, match="task failed"):
        store.replace(
            store.read().selectExpr(
                "period_name", "string(raise_error('task failed')) AS cause"
            ),
            [JAN],
        )
    for _ in range(2):
        store.replace(make_version_df("newer", JAN), [JAN, special_chars_period, FEB])
        assert causes(store) == ["newer"] * 3 + ["old"] * 3
