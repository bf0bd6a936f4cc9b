"""Tests that large inputs avoid shuffling wide snapshot rows and still produce the same results."""

import shutil
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from crewledger import Warehouse
from crewledger.jobs.loading import SnapshotStore
from crewledger.jobs.nightly import create_catalog_refresh_job
from crewledger.jobs.queries import snapshot_load, snapshot_version_history
from crewledger.jobs.refresh import LedgerRefresh, SourceChangedError
from crewledger.jobs.refresh_log import RefreshLog
from crewledger.operators.joins import BROADCAST_LIMIT_SETTING
from crewledger.plans.ledger.movements import Movements, reset_movements
from crewledger.plans.ledger.queries import movement_ledger
from crewledger.plans.ledger.snapshots import SnapshotValidation, filter_periods
from crewledger.sources import stores, workspace
from crewledger.sources.schemas import LONG, TEXT, record
from crewledger.sources.workspace import get_shared_folder
from crewledger.statements import SqlStatements
from crewledger.streaming.ledger import StreamingLedger
from tests.building import (
    month_range,
    period,
    snapshot,
    make_period_status,
    write_sources,
)
from tests.comparing import assert_matches_sql, collect_rows
from tests.explaining import intermediate_plans, get_shuffle_stats, shuffling_fewer_than
from tests.sessions import configured

JAN, FEB, MAR, APR, MAY = MONTHS = month_range("2024-01", 5)
RUN_TIME = datetime(2024, 6, 10)
EMPLOYEE_COUNT = 200

# Synthetic employees, mostly unchanged, plus a termination, a hire, a headcount increase, duplicates,
# a key conflict, and rows with nulls.
ROWS = [
    *(
        snapshot(month, party_id)
        for month in MONTHS
        for party_id in range(10, 10 + EMPLOYEE_COUNT)
    ),
    *(snapshot(month, 1, full_name="Name 1") for month in (JAN, FEB, MAR)),
    *(snapshot(month, 2, 0.5 if month == FEB else 1) for month in MONTHS[1:]),
    *(snapshot(month, 3, None, data_type=None) for month in MONTHS),
    *(
        snapshot(month, None, 2 if month == MAY else 1, concat_key=None)
        for month in MONTHS
    ),
    *(snapshot(month, 10) for month in (JAN, MAR, MAR)),
    snapshot(MAR, 1, full_name="Name 1"),
    snapshot(APR, 11, profession="other"),
    snapshot(APR, 12, period_name="ADJ"),
]


def limit_wide_row_shuffles():
    return shuffling_fewer_than(EMPLOYEE_COUNT // 2, "department_concat_hier")


@contextmanager
def keeping_only_parquet_tables(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    yield
    assert {
        file.suffix
        for table_dir in set(shared_dir.iterdir()) - existing_paths
        for file in table_dir.glob("part-*")
    } == {".parquet"}


def outage(*_):
    raise OSError("made-up outage")


def contents(store):
    return Counter(collect_rows(store.read()))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    periods = [
        period(
            month,
            statuses=[make_period_status("O" if month == APR else "C", "2024-06-05")],
        )
        for month in MONTHS
    ]
    return write_sources(
        tmp_path_factory.mktemp("sources"), gl_periods=periods, headcount_snapshots=ROWS
    )


@pytest.fixture(scope="module")
def tables(spark, folder):
    return Warehouse.from_folder(spark, folder)


@pytest.fixture(scope="module")
def plain(spark, tables, tmp_path_factory):
    """Return a refresh job holding the baseline ledger, built with the small-input code path."""
    job = LedgerRefresh(spark, tables, str(tmp_path_factory.mktemp("plain")))
    job.refresh(MONTHS, RUN_TIME)
    return job


@pytest.fixture(autouse=True)
def rows_count_as_many(spark):
    with configured(spark, {BROADCAST_LIMIT_SETTING: "8000"}):
        yield


@pytest.fixture
def job(spark, tables, plain, tmp_path):
    """Return a refresh job with its own copy of the baseline ledger."""
    shutil.copytree(Path(plain.ledger.path).parent, tmp_path / "store")
    return LedgerRefresh(spark, tables, str(tmp_path / "store"))


def test_relabeling_causes_shuffles_no_wide_rows(job):
    with shuffling_fewer_than(1, "department_concat_hier"):
        job.reword(labels=True)
    assert collect_rows(
        job.ledger.read([APR]).filter("party_id = 1").select("cause")
    ) == [("увольнение",)]


@pytest.mark.parametrize("moves_before_the_stop", [0, 1, 3])
def test_recover_completes_rewrite_interrupted_while_moving_files(
    spark, tmp_path, monkeypatch, moves_before_the_stop
):
    store = stores.PartitionedStore(
        spark, str(tmp_path), record(name=TEXT, value=LONG), ["name"], wide=True
    )
    store.overwrite(
        spark.range(16, numPartitions=2).selectExpr(
            "'part/' || id % 4 AS name", "id AS value"
        )
    )
    doubled_df = (
        store.read(["part/0", "part/1"])
        .selectExpr("name", "2 * value AS value")
        .repartitionByRange(2, "value")
    )
    move_fns = iter([stores._move_file] * moves_before_the_stop + [outage])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(stores, "MOVED_FROM_BYTES", 1)
        patch.setattr(stores, "_move_file", lambda *args: next(move_fns)(*args))
        store.rewrite(doubled_df, ["part/0", "part/1", "part/2"])
    store.recover()
    expected = [
        (f"part/{n % 4}", n if n % 4 == 3 else 2 * n) for n in range(16) if n % 4 != 2
    ]
    assert (
        sorted(collect_rows(store.read()))
        == sorted(collect_rows(store.on_disk()))
        == sorted(expected)
    )


def test_wide_row_settings_respect_session_config_and_are_reset_on_exit(spark):
    codec_key = "spark.sql.parquet.compression.codec"
    writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    with configured(spark, {codec_key: "gzip"}):
        with stores.handling_wide_rows(spark):
            assert (
                spark.conf.get(codec_key) == "gzip"
                and int(spark.conf.get(writers_key)) > 0
            )
        assert (spark.conf.get(codec_key), spark.conf.get(writers_key)) == ("gzip", "0")


def test_restarted_refresh_shuffles_few_wide_rows(
    spark, tables, plain, tmp_path, monkeypatch
):
    job = LedgerRefresh(spark, tables, str(tmp_path))
    with limit_wide_row_shuffles():
        with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
            patch.setattr(RefreshLog, "upsert", outage)
            job.refresh_stale(RUN_TIME)
        job.refresh_stale(RUN_TIME)
    assert contents(job.ledger) == contents(plain.ledger)


def test_erasure_with_file_moves_shuffles_no_wide_rows_and_removes_names_from_disk(
    job, plain, monkeypatch
):
    monkeypatch.setattr(stores, "MOVED_FROM_BYTES", 1)
    with shuffling_fewer_than(1, "department_concat_hier"):
        job.erase_leavers(date(2024, 5, 1))
    redacted_df = plain.ledger.read().replace("Name 1", None)
    assert (
        Counter(collect_rows(job.ledger.on_disk()))
        == contents(job.ledger)
        == Counter(collect_rows(redacted_df))
    )


def test_streaming_ledger_shuffles_few_wide_rows(spark, tables, plain, tmp_path):
    streaming_job = StreamingLedger(spark, tables, str(tmp_path))
    with limit_wide_row_shuffles():
        streaming_job.absorb(tables["headcount_snapshots"], 0)
    assert contents(streaming_job.ledger) == contents(plain.ledger)


def test_loading_and_erasing_snapshots_shuffles_few_wide_rows(
    spark, tables, plain, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path))
    with limit_wide_row_shuffles():
        store.load(tables["headcount_snapshots"], plain.months)
        store.erase(spark.range(1, 2).toDF("party_id"))
    assert collect_rows(
        store.erased.audit().selectExpr("sum(erased_rows)", "sum(named_rows)")
    ) == [(3, 0)]


def test_catalog_ledger_shuffles_few_wide_rows(spark, tables, plain, tmp_path):
    spark.sql(f"CREATE NAMESPACE wide_rows LOCATION '{tmp_path}'")
    catalog_job = create_catalog_refresh_job(spark, tables, "wide_rows")
    with limit_wide_row_shuffles():
        catalog_job.refresh_stale(RUN_TIME)
    assert contents(catalog_job.ledger) == contents(plain.ledger)


def test_scheduled_refresh_shuffles_few_wide_rows(job, plain):
    with limit_wide_row_shuffles():
        assert job.refresh_stale(RUN_TIME) == {APR, MAY}
    assert contents(job.ledger) == contents(plain.ledger)


def test_recomputing_drifted_periods_shuffles_few_wide_rows(job, plain):
    job.ledger.replace(
        plain.ledger.read().replace({"hire": "stale", "termination": "stale"}), MONTHS
    )
    job.ledger.replace(plain.ledger.read().replace("headcount_change", "stale"), [MAR])
    with limit_wide_row_shuffles():
        assert job.recompute_drifted() == set(MONTHS[1:])
    assert contents(job.ledger) == contents(plain.ledger)


def test_drift_audit_joins_findings_without_shuffling_unchanged_rows(spark, plain):
    with configured(spark, {BROADCAST_LIMIT_SETTING: "256"}):
        drift_df = plain.drift()
    assert (
        sum(
            count
            for schema, count, _ in get_shuffle_stats(drift_df)
            if '"row"' in schema
        )
        < EMPLOYEE_COUNT // 2
    )
    assert sorted(collect_rows(drift_df.select("period_name", "drifted"))) == [
        (month, False) for month in MONTHS[1:]
    ]


def test_recomputing_shuffles_few_wide_rows(job, plain, monkeypatch):
    monkeypatch.setattr(stores, "MOVED_FROM_BYTES", 1)
    with limit_wide_row_shuffles():
        job.recompute(MONTHS[1:])
    assert contents(job.ledger) == contents(plain.ledger)


def test_single_period_refresh_shuffles_few_wide_rows(job, plain):
    with limit_wide_row_shuffles():
        job.refresh([MAR], RUN_TIME)
    assert contents(job.ledger) == contents(plain.ledger)


def test_initial_load_with_supplied_values_shuffles_few_wide_rows(
    spark, tables, plain, tmp_path
):
    opening_exprs = (
        "'opening' AS cause",
        "actual_headcount AS gl_actual_headcount_delta",
    )
    warehouse = tables.replacing(
        headcount_snapshots=tables["headcount_snapshots"].selectExpr(
            "*", *opening_exprs
        )
    )
    initial_job = LedgerRefresh(spark, warehouse, str(tmp_path))
    # The limit is higher because every row in the opening period needs a lookup of its person's flag.
    with shuffling_fewer_than(EMPLOYEE_COUNT * 3 // 2, "department_concat_hier"):
        initial_job.refresh_stale(RUN_TIME)
    opening_df = (
        plain.ledger.read([JAN])
        .drop("cause", "gl_actual_headcount_delta")
        .selectExpr("*", *opening_exprs)
    )
    assert contents(initial_job.ledger) == Counter(
        collect_rows(plain.ledger.read(MONTHS[1:]).unionByName(opening_df))
    )


def test_overwriting_periods_shuffles_few_wide_rows(spark, tables, plain, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    snapshots_df = tables["headcount_snapshots"]
    store.load(snapshots_df, plain.months, [MAR, APR, MAY])
    with limit_wide_row_shuffles():
        store.load(
            snapshots_df.filter("profession IS NULL AND mth_id < 202405"),
            plain.months,
            [APR, MAY],
        )
    row_counts_df = store.contents().select("period_name", "stored_rows")
    assert sorted(collect_rows(row_counts_df)) == [
        (MAR, EMPLOYEE_COUNT + 4),
        (APR, EMPLOYEE_COUNT + 3),
    ]


def test_snapshot_load_shuffles_few_wide_rows_and_matches_sql(spark, folder):
    with limit_wide_row_shuffles():
        loaded_df = snapshot_load(spark, folder)
    assert_matches_sql(loaded_df, SqlStatements()["snapshot_load"], folder)


@pytest.mark.parametrize("limit", ["256", "8000"])
def test_full_ledger_build_shuffles_few_wide_rows(spark, folder, limit):
    with configured(spark, {BROADCAST_LIMIT_SETTING: limit}), limit_wide_row_shuffles():
        ledger_df = movement_ledger(spark, folder)
        ledger_df.write.format("noop").mode("overwrite").save()
    assert_matches_sql(ledger_df, SqlStatements()["movement_ledger"], folder)


def test_version_history_shuffles_only_wide_rows_that_start_a_version(
    spark, folder, tables, tmp_path
):
    # Write roughly one file per month so that the rows of a version span multiple tasks.
    multi_file_dir = write_sources(tmp_path, gl_periods=map(period, MONTHS))
    writer = tables["headcount_snapshots"].write.option(
        "maxRecordsPerFile", EMPLOYEE_COUNT
    )
    writer.parquet(f"{multi_file_dir}/headcount_snapshots.parquet", "overwrite")
    with shuffling_fewer_than(3 * EMPLOYEE_COUNT, "department_concat_hier"):
        versions_df = snapshot_version_history(spark, multi_file_dir)
    assert_matches_sql(versions_df, SqlStatements()["snapshot_version_history"], folder)


def test_validation_compares_only_candidate_duplicates(spark, tables, plain):
    validation = SnapshotValidation(tables["headcount_snapshots"], plain.months)
    columns = ["period_name", "party_id + 1 AS next"]
    accepted_df = validation.accepted(columns)
    assert (
        0
        < sum(
            count
            for schema, count, _ in get_shuffle_stats(accepted_df)
            if "segment_key" in schema
        )
        < EMPLOYEE_COUNT // 10
    )
    with configured(spark, {BROADCAST_LIMIT_SETTING: "-1"}):
        assert Counter(collect_rows(accepted_df)) == Counter(
            collect_rows(validation.accepted(columns))
        )


def test_validation_handles_key_hash_collisions(tables, plain, monkeypatch):
    monkeypatch.setattr(
        "crewledger.plans.ledger.snapshots._KEY_DIGEST",
        "coalesce(assignment_id, 0) % 7",
    )
    accepted_df = SnapshotValidation(
        tables["headcount_snapshots"], plain.months
    ).accepted(["period_name", "party_id"])
    stored_df = reset_movements(plain.ledger.read()).select("period_name", "party_id")
    assert Counter(collect_rows(accepted_df)) == Counter(collect_rows(stored_df))


def test_wide_files_omit_string_min_max_stats_and_support_string_filters(
    job, monkeypatch
):
    monkeypatch.setattr(stores, "MOVED_FROM_BYTES", 1)
    job.erase_leavers(date(2024, 5, 1))
    footers = map(pq.read_metadata, Path(job.ledger.path).glob("period*/*.parquet"))
    row_groups = (footer.row_group(0) for footer in footers if footer.num_rows)
    chunks = (
        row_group.column(index)
        for row_group in row_groups
        for index in range(row_group.num_columns)
    )
    columns_with_stats = {
        chunk.path_in_schema
        for chunk in chunks
        if chunk.is_stats_set and chunk.statistics.has_min_max
    }
    assert {
        "party_id",
        "mth_end_dt",
    } <= columns_with_stats and not columns_with_stats & {"concat_key", "bp_list"}
    assert [
        job.ledger.read().filter(predicate).count()
        for predicate in ("bp_list = 'B3'", "data_type IS NULL")
    ] == [5, 5]


def test_scheduled_refresh_validates_without_shuffling_rows_with_unique_keys(
    job, plain
):
    with shuffling_fewer_than(EMPLOYEE_COUNT // 2, "bp_list"):
        assert job.refresh_stale(RUN_TIME) == {APR, MAY}
    assert contents(job.ledger) == contents(plain.ledger)


def test_refresh_fails_when_duplicates_arrive_after_keys_are_counted(
    job, tables, monkeypatch
):
    stale_counts = SnapshotValidation(
        filter_periods(tables["headcount_snapshots"], [MAR]).distinct(), job.months
    ).census()
    monkeypatch.setattr(SnapshotValidation, "census", lambda _: stale_counts)
    with pytest.raises(SourceChangedError):
        job.refresh([MAR], datetime(2024, 7, 1))
    assert sorted(collect_rows(job.log.read())) == [
        (month, RUN_TIME) for month in MONTHS
    ]


def test_drift_audit_compares_only_mismatched_periods_row_by_row(job, plain):
    job.ledger.replace(plain.ledger.read().replace("headcount_change", "stale"), [MAR])
    drift_df = job.drift()
    assert (
        EMPLOYEE_COUNT
        < sum(
            count
            for schema, count, _ in get_shuffle_stats(drift_df)
            if "segment_key" in schema
        )
        < 3 * EMPLOYEE_COUNT
    )
    row_counts = collect_rows(
        plain.ledger.read(MONTHS[1:]).groupBy("period_name").count()
    )
    expected = [
        (month, row_count, 0, 0, 0, int(month == MAR), 0, month == MAR)
        for month, row_count in row_counts
    ]
    assert sorted(collect_rows(drift_df)) == sorted(expected)


def test_drift_audit_writes_intermediate_tables_as_parquet(spark, plain):
    with keeping_only_parquet_tables(spark):
        drift_df = plain.drift()
    assert sorted(collect_rows(drift_df.select("period_name", "drifted"))) == [
        (month, False) for month in MONTHS[1:]
    ]


def test_stored_rows_are_compared_without_shuffling_calendar_columns(plain):
    validation = SnapshotValidation(
        reset_movements(plain.ledger.read([MAR, APR])), plain.months
    )
    deltas_df = Movements(validation, (), [APR], [MAR, APR]).deltas.select(
        "period_name", "party_id", "delta"
    )
    (full_shuffle_schema,) = (
        schema
        for schema, count, _ in get_shuffle_stats(deltas_df)
        if count > EMPLOYEE_COUNT
    )
    assert (
        "period_name" not in full_shuffle_schema
        and "compared" not in full_shuffle_schema
    )
    expected_df = plain.ledger.read([APR]).select(
        "period_name", "party_id", "gl_actual_headcount_delta"
    )
    assert Counter(collect_rows(deltas_df)) == Counter(collect_rows(expected_df))


def test_single_period_refresh_compresses_all_scratch_tables_with_zstd(
    job, plain, monkeypatch
):
    codecs = set()
    original_remove = workspace._remove_own

    def record_codecs_and_remove(spark, path):
        codecs.update(
            file.suffixes[-2] for file in Path(urlparse(path).path).rglob("*.parquet")
        )
        original_remove(spark, path)

    monkeypatch.setattr(workspace, "_remove_own", record_codecs_and_remove)
    job.refresh([MAR], RUN_TIME)
    assert codecs == {".zstd"} and contents(job.ledger) == contents(plain.ledger)


def test_initial_load_shuffles_only_flagged_opening_rows(spark, tables, tmp_path):
    position_status = dict(
        assignment_id=20,
        position_id=20,
        bp_status_code="New",
        date_from="2024-01-01",
        date_to="2024-12-31",
    )
    source_dir = write_sources(
        tmp_path / "sources",
        gl_periods=map(period, MONTHS),
        position_statuses=[position_status],
    )
    snapshots_df = tables["headcount_snapshots"].selectExpr("*", "'opening' AS cause")
    warehouse = Warehouse.from_folder(spark, source_dir).replacing(
        headcount_snapshots=snapshots_df
    )
    initial_job = LedgerRefresh(spark, warehouse, str(tmp_path / "store"))
    with limit_wide_row_shuffles():
        initial_job.refresh([JAN], RUN_TIME)
    causes_df = initial_job.ledger.read().selectExpr("party_id <=> 20", "cause")
    assert Counter(collect_rows(causes_df)) == {
        (True, "opening new"): 1,
        (False, "opening"): EMPLOYEE_COUNT + 2,
    }


def test_overwriting_periods_shuffles_only_candidate_duplicate_keys(
    spark, tables, plain, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path))
    with shuffling_fewer_than(EMPLOYEE_COUNT // 10, "segment_key"):
        store.load(tables["headcount_snapshots"], plain.months, [MAR, APR])
    assert contents(store.accepted) == Counter(
        collect_rows(reset_movements(plain.ledger.read([MAR, APR])))
    )
    assert (
        collect_rows(store.quarantine.read().select("party_id", "reject_reason"))
        == [(11, "repeated_key")] * 2
    )


def test_snapshot_load_compares_wide_rows_in_one_step_only(spark, folder):
    with configured(
        spark, {"spark.sql.debug.maxToStringFields": "500"}
    ), intermediate_plans() as plans:
        loaded_df = snapshot_load(spark, folder)
    assert sum("isnull(department_concat_hier" in plan for plan in plans) == 1
    assert_matches_sql(loaded_df, SqlStatements()["snapshot_load"], folder)


def test_full_ledger_build_writes_intermediate_tables_as_parquet(spark, folder):
    with keeping_only_parquet_tables(spark):
        ledger_df = movement_ledger(spark, folder)
    assert_matches_sql(ledger_df, SqlStatements()["movement_ledger"], folder)
