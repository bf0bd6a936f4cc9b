"""Named queries that run the models on a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewledger.config import DEFAULT_RUN_DATE
from crewledger.plans.compensation.people import get_active_assignments
from crewledger.plans.compensation.report import CompensationRun
from crewledger.plans.ledger.snapshots import SnapshotValidation
from crewledger.plans.models import attrition, benchmark, projections, segments
from crewledger.sources.warehouse import Warehouse

# Six months before the default report date, so that predictions can be compared with actual outcomes.
DEFAULT_SCORED_MONTH = date(2024, 12, 1)


def attrition_risk(
    spark: SparkSession, data_dir: str, scored_month: date = DEFAULT_SCORED_MONTH
) -> DataFrame:
    """Predict each employee's risk of having left six months after ``scored_month``, alongside the actual outcome."""
    return attrition.attrition_risk(
        Warehouse.from_folder(spark, data_dir)["headcount_snapshots"], scored_month
    )


def salary_benchmark_model(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare each assignment's full-time salary with the predicted salary for its job, grade and location."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    active_assignments = get_active_assignments(
        run.tables["assignments"], run.clock.report_date
    )
    return benchmark.predict_expected_salaries(
        active_assignments, run.tables["salary_details"], run.clock.report_date
    )


def pay_mix_segments(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Cluster employees into five segments by last year's mix of salary, variable pay, loans and equity."""
    incomes = (
        CompensationRun.from_folder(spark, data_dir, run_date)
        .only("eff", 1)
        .total_income()
    )
    return segments.segment_pay_mix(segments.compute_pay_mix(incomes))


def workforce_flow_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project current staff per unit over the next twelve months, assuming historical transition rates and no hiring."""
    snapshots = Warehouse.from_folder(spark, data_dir)["headcount_snapshots"]
    return projections.project_flows(projections.compute_transition_rates(snapshots))


def headcount_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each budget unit's headcount trend over the next six months."""
    validation = SnapshotValidation.of_warehouse(Warehouse.from_folder(spark, data_dir))
    columns = ("bo_id", "mth_end_dt", "actual_headcount")
    return projections.forecast_headcount_trend(validation.accepted(columns))
