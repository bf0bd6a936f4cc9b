"""Jobs exposed as named queries. Each writes to a new directory in shared storage and reads the result back."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewledger.config import DEFAULT_RUN_DATE
from crewledger.jobs.backfill import backfill_income, get_income_store
from crewledger.jobs.editions import diff_table_versions
from crewledger.jobs.erasure import find_erasure_candidates
from crewledger.jobs.export import StatementExport
from crewledger.jobs.loading import SnapshotStore
from crewledger.jobs.publishing import publish_report, publish_table, profile_table
from crewledger.plans.compensation.descriptions import (
    COLUMN_DESCRIPTIONS,
    TABLE_DESCRIPTION,
)
from crewledger.plans.compensation.report import CompensationRun
from crewledger.plans.ledger.periods import load_months, collect_period_names
from crewledger.plans.ledger.snapshots import SnapshotValidation
from crewledger.plans.ledger.versions import build_version_history
from crewledger.sources.stores import handling_wide_rows
from crewledger.sources.warehouse import Warehouse
from crewledger.sources.workspace import (
    checkpoint,
    job_scratch,
    new_scratch_path,
    scratch_table,
)

# Covers a January run (which has no window 1), a first-of-month run and the default run date.
DEFAULT_BACKFILL_DATES = (date(2025, 1, 15), date(2025, 3, 1), DEFAULT_RUN_DATE)


def compensation_report_publish(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    table: str = "compensation_report_trial",
) -> DataFrame:
    """Publish the report twice to the same table and return its column profile with control totals."""
    base_path = new_scratch_path(spark, "report")
    with job_scratch(spark):
        report_df = checkpoint(
            CompensationRun.from_folder(spark, data_dir, run_date).report()
        )
        for _ in range(2):
            publish_table(
                report_df, table, base_path, TABLE_DESCRIPTION, COLUMN_DESCRIPTIONS
            )
    return profile_table(spark, table)


def report_edition_changes(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    table: str = "compensation_report_editions",
) -> DataFrame:
    """Publish the report as of the first of the month and then the run date, and return the diff by login."""
    base_path = new_scratch_path(spark, "report")
    for as_of_date in (run_date.replace(day=1), run_date):
        publish_report(
            CompensationRun.from_folder(spark, data_dir, as_of_date), table, base_path
        )
    return diff_table_versions(spark, table, ["login"])


def employee_statement_export(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Export a JSON statement per employee and return every job and pay line in the exported files."""
    export = StatementExport(spark, new_scratch_path(spark, "portal"))
    export.write(CompensationRun.from_folder(spark, data_dir, run_date))
    return export.entries()


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots into a store and reconcile row counts against the source for each period."""
    tables = Warehouse.from_folder(spark, data_dir)
    store = SnapshotStore(spark, new_scratch_path(spark, "snapshots"))
    store.load(tables["headcount_snapshots"], load_months(tables["gl_periods"]))
    return store.reconcile(tables["headcount_snapshots"])


def snapshot_erasure_audit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load the snapshots, erase people who left over a year ago, reload the oldest period and audit all files."""
    tables = Warehouse.from_folder(spark, data_dir)
    snapshots_df = tables["headcount_snapshots"]
    months_df = load_months(tables["gl_periods"])
    store = SnapshotStore(spark, new_scratch_path(spark, "snapshots"))
    store.load(snapshots_df, months_df)
    stored_df = store.accepted.read()
    oldest_period = collect_period_names(
        stored_df.select("period_name", "mth_id")
        .orderBy("mth_id", "period_name")
        .limit(1)
    )
    store.erase(
        find_erasure_candidates(
            stored_df, tables["assignments"], date(run_date.year - 1, run_date.month, 1)
        )
    )
    store.load(snapshots_df, months_df, oldest_period)
    return store.erased.audit()


def snapshot_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store SCD Type 2 snapshot history and return each version's validity range, changed columns and main columns."""
    with handling_wide_rows(spark):
        versions_df = scratch_table(
            build_version_history(
                SnapshotValidation.of_warehouse(Warehouse.from_folder(spark, data_dir))
            )
        )
    version_columns = (
        "version_nr",
        "valid_from",
        "valid_to",
        "period_count",
        "changed_columns",
    )
    main_columns = ("party_id", "position_id", "bo_id", "actual_headcount")
    return versions_df.select(
        "assignment_id", "concat_key", *version_columns, *main_columns
    )


def income_backfill(
    spark: SparkSession,
    data_dir: str,
    run_dates: Iterable[date] = DEFAULT_BACKFILL_DATES,
) -> DataFrame:
    """Backfill total income as of each run date, partitioned by run date, and return the stored rows."""
    store = get_income_store(spark, new_scratch_path(spark, "income"))
    backfill_income(Warehouse.from_folder(spark, data_dir), store, run_dates)
    return store.read()
