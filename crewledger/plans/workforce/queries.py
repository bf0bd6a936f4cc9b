"""Named query entry points that run the workforce analyses on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewledger.config import DEFAULT_RUN_DATE
from crewledger.plans.compensation.people import get_active_assignments
from crewledger.plans.compensation.windows import ReportCalendar
from crewledger.plans.ledger.movements import Movements
from crewledger.plans.ledger.periods import load_months
from crewledger.plans.ledger.snapshots import SnapshotValidation
from crewledger.plans.workforce import flows, identity, structure, succession, tenure
from crewledger.sources.warehouse import Warehouse


def headcount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each budget unit's opening and closing headcount per period, broken down by cause."""
    return flows.headcount_bridge(
        Movements.of(Warehouse.from_folder(spark, data_dir), carry=["bo_id"])
    )


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly transfers between each pair of budget units, with and without budget."""
    return flows.transfer_flows(
        Movements.of(Warehouse.from_folder(spark, data_dir), carry=["bo_id"])
    )


def movement_salary_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary impact of each type of headcount movement, per period and currency."""
    tables = Warehouse.from_folder(spark, data_dir)
    return flows.compute_salary_impact(Movements.of(tables), tables["salary_details"])


def leaver_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unvested equity and outstanding loans at each termination."""
    tables = Warehouse.from_folder(spark, data_dir)
    return flows.leaver_exposure(
        Movements.of(tables),
        tables["assignments"],
        tables["equity_grants"],
        tables["loans"],
    )


def budget_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount, headcount delta and distinct people to all ten levels of both budget hierarchies."""
    tables = Warehouse.from_folder(spark, data_dir)
    return structure.roll_up_budget_hierarchies(
        tables["headcount_snapshots"], load_months(tables["gl_periods"])
    )


def department_tree_rollup(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the department tree with assignments active on the report date rolled up to every ancestor."""
    tables = Warehouse.from_folder(spark, data_dir)
    active_assignments = get_active_assignments(
        tables["assignments"], ReportCalendar.at(run_date).report_date
    )
    return structure.roll_up_departments(active_assignments, tables["lookups"])


def budget_position_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the periods, people and headcount funded by each budget position."""
    validation = SnapshotValidation.of_warehouse(Warehouse.from_folder(spark, data_dir))
    columns = ("period_name", "party_id", "actual_headcount", "bp_list")
    return structure.compute_position_occupancy(validation.accepted(columns))


def month_end_population(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count employees, assignments and full-time equivalents per legal entity at every past month end."""
    tables = Warehouse.from_folder(spark, data_dir)
    months = load_months(tables["gl_periods"])
    return structure.month_end_population(
        tables["assignments"], months, ReportCalendar.at(run_date).report_date
    )


def approx_people_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people in each budget unit, per year and overall."""
    return structure.estimate_people_by_unit(
        Warehouse.from_folder(spark, data_dir)["headcount_snapshots"]
    )


def rolling_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each division's rolling twelve-month staff turnover."""
    return tenure.rolling_turnover(
        Warehouse.from_folder(spark, data_dir)["headcount_snapshots"]
    )


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's spells of continuous employment."""
    return tenure.build_employment_spells(
        Warehouse.from_folder(spark, data_dir)["headcount_snapshots"]
    )


def hire_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly hire cohort by months since hire."""
    return tenure.compute_cohort_retention(
        Warehouse.from_folder(spark, data_dir)["headcount_snapshots"]
    )


def position_backfill_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position handover and the number of days the position was vacant."""
    return succession.find_handovers(
        Warehouse.from_folder(spark, data_dir)["assignments"]
    )


def vacancy_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chain of internal moves triggered by each handover."""
    return succession.compute_vacancy_chains(
        succession.find_handovers(Warehouse.from_folder(spark, data_dir)["assignments"])
    )


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster party IDs that belong to the same person, linking the ledger's person key to the report's."""
    return identity.resolve_identity_clusters(
        Warehouse.from_folder(spark, data_dir)["assignments"]
    )
