"""Entry points that run each audit as a named query over a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewledger.config import DEFAULT_RUN_DATE
from crewledger.plans.audits import history, ledger, payments, report, sources
from crewledger.plans.compensation.report import CompensationRun
from crewledger.plans.ledger.movements import Movements
from crewledger.plans.ledger.snapshots import SnapshotValidation
from crewledger.sources.warehouse import Warehouse


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and blanks per source column. Raises ``SchemaMismatchError`` if a table violates its schema."""
    return sources.profile_source_columns(Warehouse.from_folder(spark, data_dir))


def dropped_payment_audit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize all payments by outcome: included in the report, or the first rule that excludes them."""
    return payments.summarize_payment_outcomes(
        CompensationRun.from_folder(spark, data_dir, run_date)
    )


def unmapped_pay_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variable pay elements with no category mapping, with their usage counts and the closest mapped name."""
    return payments.find_unmapped_elements(
        CompensationRun.from_folder(spark, data_dir, DEFAULT_RUN_DATE)
    )


def base_pay_reconciliation(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    first_month: date = date(2021, 1, 1),
) -> DataFrame:
    """Return assignment months where base pay is unpaid, unearned, or differs from earned salary by more than 10%."""
    return payments.find_base_pay_mismatches(
        CompensationRun.from_folder(spark, data_dir, run_date), first_month
    )


def payment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that are outliers for their element and currency, such as mistyped amounts."""
    return payments.payment_outliers(Warehouse.from_folder(spark, data_dir)["payments"])


def report_fanout_audit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return employees whose amounts fan out or are dropped because of ties, duplicate rows or multiple reviews."""
    return report.find_fanout_issues(
        CompensationRun.from_folder(spark, data_dir, run_date)
    )


def fx_coverage_audit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return exchange rates required for vesting and loans that are missing, null or ambiguous."""
    return report.find_rate_issues(
        CompensationRun.from_folder(spark, data_dir, run_date)
    )


def price_coverage_audit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return share prices required for vesting that are missing, unparseable or ambiguous."""
    return report.find_price_issues(
        CompensationRun.from_folder(spark, data_dir, run_date)
    )


def dropped_grant_audit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize all equity grants by outcome: vesting, or the first rule that excludes them."""
    return report.summarize_grant_outcomes(
        CompensationRun.from_folder(spark, data_dir, run_date)
    )


def dropped_loan_audit(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize all loans by outcome: included in the loan register, or the first rule that excludes them."""
    return report.summarize_loan_outcomes(
        CompensationRun.from_folder(spark, data_dir, run_date)
    )


def snapshot_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicts per column among snapshot rows with the same key, so upstream owners know what to fix."""
    return ledger.count_column_conflicts(
        SnapshotValidation.of_warehouse(Warehouse.from_folder(spark, data_dir))
    )


def silent_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intern, leave or outstaff status changes that the ledger omits because they have no headcount delta."""
    return ledger.silent_status_changes(
        Movements.of(Warehouse.from_folder(spark, data_dir))
    )


def assignment_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps, overlaps and inverted date ranges in assignment histories."""
    return history.find_timeline_issues(
        Warehouse.from_folder(spark, data_dir)["assignments"]
    )


def snapshot_assignment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employment mismatches between the monthly snapshots and the assignment history."""
    tables = Warehouse.from_folder(spark, data_dir)
    return history.find_snapshot_mismatches(
        tables["assignments"], tables["headcount_snapshots"]
    )
