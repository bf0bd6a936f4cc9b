"""Tests for streaming jobs across micro-batches, restarts and mid-batch failures."""

import shutil
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from crewledger import Warehouse
from crewledger.config import DEFAULT_RUN_DATE, OPEN_END_DATE
from crewledger.plans.compensation.report import CompensationRun
from crewledger.plans.ledger.queries import movement_ledger
from crewledger.sources.stores import PartitionedStore
from crewledger.streaming.assignments import CurrentAssignments
from crewledger.streaming.feeds import run_available_now, read_source_stream
from crewledger.streaming.ledger import StreamingLedger
from crewledger.streaming.payments import (
    LatePaymentMonitor,
    PaymentIngestion,
    VariablePayTotals,
)
from tests.building import (
    make_assignment,
    make_lookup,
    month_range,
    make_payment,
    period,
    make_fx_rate,
    make_salary,
    snapshot,
    write_sources,
    write_table,
)
from tests.comparing import collect_rows
from tests.explaining import intermediate_plans


class FeedHarness:
    """Write input files to a source directory and restart the streaming query after each one."""

    def __init__(self, spark, folder, table, writer_factory):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.writer_of = writer_factory
        self.deliveries = 0

    def deliver(self, *rows):
        self.deliveries += 1
        write_table(self.folder / f"{self.deliveries}.parquet", self.table, rows)
        self.restart()

    def restart(self):
        run_available_now(
            self.writer_of(read_source_stream(self.spark, str(self.folder), self.table))
        )


def test_streaming_ledger_recomputes_periods_affected_by_late_rows(spark, tmp_path):
    jan, feb, mar, apr = months = month_range("2024-01", 4)
    early_rows = [
        snapshot(month, party_id)
        for month in months
        for party_id in (1, 2, 3)
        if (month, party_id) != (feb, 2)
    ]
    late_rows = [
        snapshot(feb, 2),
        snapshot(feb, 1),
        snapshot(feb, 3, 0.5),
        snapshot(feb, 4, period_name="ADJ"),
    ]
    source_dir = write_sources(
        tmp_path / "sources",
        gl_periods=map(period, months),
        headcount_snapshots=early_rows + late_rows,
    )
    job = StreamingLedger(
        spark, Warehouse.from_folder(spark, source_dir), str(tmp_path / "store")
    )
    feed = FeedHarness(spark, tmp_path / "feed", "headcount_snapshots", job.writer)

    def collect_causes():
        return set(
            collect_rows(
                job.ledger.read()
                .filter("cause IS NOT NULL")
                .select("period_name", "party_id", "cause")
            )
        )

    feed.deliver(*early_rows)
    assert collect_causes() == {(feb, 2, "termination"), (mar, 2, "hire")}
    unaffected_files = {
        file for file in job.ledger.read().inputFiles() if jan in file or apr in file
    }
    feed.deliver(*late_rows)
    assert collect_causes() == {(feb, 3, "termination"), (mar, 3, "hire")}
    assert unaffected_files < set(job.ledger.read().inputFiles())
    assert Counter(collect_rows(job.ledger.read())) == Counter(
        collect_rows(movement_ledger(spark, source_dir))
    )


def test_ingestion_deduplicates_across_batches_including_replays(
    spark, tmp_path, monkeypatch
):
    job = PaymentIngestion(spark, str(tmp_path / "store"))
    feed = FeedHarness(spark, tmp_path / "feed", "payments", job.writer)
    valid_payment = make_payment(1, "2025-01-10", 100, tax=None)
    incomplete_payment = make_payment(None, "2025-01-10", 7)
    feed.deliver(valid_payment, valid_payment, incomplete_payment)
    original_land = job.land

    def ingest_then_fail(batch_df, batch_id):
        original_land(batch_df, batch_id)
        raise OSError("lost before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "land", ingest_then_fail)
        feed.deliver(
            valid_payment,
            incomplete_payment,
            valid_payment | {"insert_date": "2025-03-01"},
            make_payment(1, None, 5),
        )
    feed.restart()
    assert set(collect_rows(job.reconcile())) == {
        (202501, "RUB", 2, 2, 2, 200),
        (None, "RUB", 0, 0, 1, 0),
    }


def test_totals_are_rounded_once_across_all_batches(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources",
        assignments=[make_assignment(1, "anna")],
        salary_details=[make_salary(1, "anna", "2025-06")],
        lookups=[make_lookup(1, "PAY_BONUS", description="Annual bonus")],
        fx_rates=[make_fx_rate("KZT", "2025-01-01", OPEN_END_DATE, 0.4)],
    )
    job = VariablePayTotals(spark, str(tmp_path / "store"))
    run = CompensationRun.from_folder(spark, source_dir, DEFAULT_RUN_DATE)
    feed = FeedHarness(
        spark,
        tmp_path / "feed",
        "payments",
        lambda payments_df: job.writer(payments_df, run),
    )
    small_payment = make_payment(1, "2022-01-10", 0.01, currency_id="KZT")
    feed.deliver(
        small_payment,
        make_payment(1, "2025-06-10", 50),
        make_payment(2, "2025-06-10", 9),
    )
    assert set(collect_rows(job.read())) == {
        ("anna", 202201, "bonus", 0),
        ("anna", 202506, "bonus", 50),
    }
    with intermediate_plans() as plans:
        feed.deliver(small_payment)
    owners_plan, *batch_plans = plans
    assert (
        "assignments" in owners_plan
        and batch_plans
        and not any("/assignments" in plan for plan in batch_plans)
    )
    assert set(collect_rows(job.read())) == {
        ("anna", 202201, "bonus", Decimal("0.01")),
        ("anna", 202506, "bonus", 50),
    }


def test_late_payment_monitor_upserts_weekly_rows(spark, tmp_path):
    job = LatePaymentMonitor(spark, str(tmp_path / "store"))
    feed = FeedHarness(spark, tmp_path / "feed", "payments", job.writer)

    def make_payment_event(inserted_at, payment_date):
        return make_payment(
            1, payment_date, 1, insert_date=inserted_at, element_group_name_ru=None
        )

    feed.deliver(make_payment_event("2025-01-06 00:00:00", "2024-12-30"))
    feed.deliver(
        make_payment_event("2025-01-12 23:59:59", "2025-01-04"),
        make_payment_event("2025-01-13 00:00:00", None),
    )
    expected_weeks = [
        (date(2025, 1, 6), None, 2, 1, 8),
        (date(2025, 1, 13), None, 1, 0, None),
    ]
    assert sorted(collect_rows(job.table.read())) == expected_weeks


def test_current_assignments_recover_from_partition_loss_during_replace(
    spark, tmp_path, monkeypatch
):
    job = CurrentAssignments(spark, str(tmp_path / "store"), compact_every=2)
    feed = FeedHarness(
        spark,
        tmp_path / "feed",
        "assignments",
        lambda versions_df: job.writer(versions_df, DEFAULT_RUN_DATE),
    )
    newer_version = make_assignment(1, "newer", effective_start_date="2024-01-01")
    future_version = make_assignment(1, "future", effective_start_date="2026-01-01")
    feed.deliver(newer_version, make_assignment(2, "untouched"))
    feed.deliver(make_assignment(3, None))

    def delete_partition_then_fail(store, df, partitions):
        shutil.rmtree(f"{store.path}/part=0")
        raise OSError("lost between removing the old files and adding the new")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedStore, "replace", delete_partition_then_fail)
        feed.deliver(
            make_assignment(1, "older"), future_version, make_assignment(3, "tie")
        )
    feed.restart()
    logins_df = job.table.read().select("assignment_id", "login")
    assert sorted(collect_rows(logins_df)) == [
        (1, "newer"),
        (2, "untouched"),
        (3, "tie"),
    ]


def test_small_batch_does_not_rewrite_existing_files(spark, tmp_path):
    job = CurrentAssignments(spark, str(tmp_path / "store"))
    feed = FeedHarness(
        spark,
        tmp_path / "feed",
        "assignments",
        lambda versions_df: job.writer(versions_df, DEFAULT_RUN_DATE),
    )
    feed.deliver(
        *(make_assignment(assignment_id, "first") for assignment_id in range(2000))
    )
    existing_files = set(job.table.read().inputFiles())
    feed.deliver(
        *(make_assignment(assignment_id, "second") for assignment_id in range(40))
    )
    assert existing_files < set(job.table.read().inputFiles())
    assert (
        spark.read.parquet(*set(job.table.read().inputFiles()) - existing_files).count()
        == 40
    )
    assert dict(job.table.read().groupBy("login").count().collect()) == {
        "first": 1960,
        "second": 40,
    }


def test_compaction_merges_batch_partitions_and_preserves_rows(spark, tmp_path):
    job = PaymentIngestion(spark, str(tmp_path / "store"), compact_every=3)
    for batch_id in (0, 1, 2, 3, 3):
        rows = [
            make_payment(1, "2025-01-10", amount) for amount in (100, batch_id, None)
        ]
        write_table(tmp_path / f"{batch_id}.parquet", "payments", rows)
        job.land(spark.read.parquet(f"{tmp_path}/{batch_id}.parquet"), batch_id)
    batch_dirs = (tmp_path / "store" / "payments" / "mth_id=202501").glob("batch_id=*")
    assert sorted(batch_dir.name for batch_dir in batch_dirs) == [
        "batch_id=-1",
        "batch_id=3",
    ]
    assert collect_rows(job.reconcile()) == [(202501, "RUB", 5, 3, 4, 106)]
