"""Named queries for the ledger and its intermediate steps, run against a directory of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crewledger.config import DEFAULT_RUN_TIME
from crewledger.plans.ledger import causes, movements, periods, summaries
from crewledger.plans.ledger.movements import Movements
from crewledger.plans.ledger.snapshots import SnapshotValidation
from crewledger.sources.warehouse import Warehouse


def movement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 92-column ledger for all periods: snapshot rows and reversals with their deltas and causes."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return movements.movement_ledger(
        SnapshotValidation.of_warehouse(warehouse), warehouse["position_statuses"]
    )


def period_predecessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounting months with their attributes and the period each is compared against."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return summaries.summarize_periods(
        warehouse["headcount_snapshots"],
        periods.get_accounting_months(warehouse["gl_periods"]),
    )


def refresh_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the periods that a refresh at ``run_time`` would reload, with the reason for each."""
    months = periods.get_accounting_months(
        Warehouse.from_folder(spark, data_dir)["gl_periods"]
    )
    return periods.refresh_plan(months, periods.get_recorded_loads(months), run_time)


def headcount_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot row's headcount delta from the previous period, plus reversals for removed rows."""
    return Movements.of(Warehouse.from_folder(spark, data_dir)).deltas.select(
        "period_name",
        "assignment_id",
        "concat_key",
        "party_id",
        "position_id",
        "is_reversal",
        "actual_headcount",
        "delta",
    )


def person_month_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status flags, headcount and budget positions per person and period."""
    validation = SnapshotValidation.of_warehouse(Warehouse.from_folder(spark, data_dir))
    return causes.build_person_profiles(
        validation.accepted([*causes.PERSON_PERIOD_KEY, *movements.PROFILE_COLUMNS])
    )


def movement_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movement cause per person and period: hire, termination, status or headcount change, or transfer."""
    return Movements.of(Warehouse.from_folder(spark, data_dir)).causes


def replacement_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each person's month-end position as new or replacement, whether or not they had a movement."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    headcount_movements = Movements.of(warehouse)
    return causes.compute_replacement_flags(
        headcount_movements.deltas,
        headcount_movements.months,
        warehouse["position_statuses"],
    )


def manual_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount changes on manually loaded rows, which have no associated person."""
    deltas = Movements.of(
        Warehouse.from_folder(spark, data_dir), carry=["bo_id"]
    ).deltas
    return (
        movements.label_manual_loads(
            deltas.selectExpr("*", "CAST(NULL AS STRING) AS cause")
        )
        .filter("cause IS NOT NULL")
        .select(
            "period_name",
            "assignment_id",
            "concat_key",
            "bo_id",
            "is_reversal",
            "delta",
            "cause",
        )
    )


def cause_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize people with a movement and headcount gained and lost by period and cause, using the Russian labels."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return summaries.summarize_by_cause(
        Movements.of(warehouse), warehouse["position_statuses"]
    )


def late_row_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to the published ledger if every loaded period were rebuilt with its late-arriving rows."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return summaries.find_restatements(
        SnapshotValidation.of_warehouse(warehouse), warehouse["position_statuses"]
    )
