"""Named query entry points that run the pay analyses on a directory of source tables."""

from collections.abc import Iterable
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RUN_DATE
from crewledger.plans.compensation.people import get_active_assignments
from crewledger.plans.compensation.report import (
    CompensationRun,
    DeduplicatedCompensationRun,
)
from crewledger.plans.compensation.variable_pay import aggregate_payments
from crewledger.plans.ledger.snapshots import SnapshotValidation
from crewledger.plans.pay import (
    allocation,
    bridge,
    grants,
    income,
    payroll,
    rule_changes,
    salaries,
)
from crewledger.sources.warehouse import Warehouse


def income_without_double_counts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare each employee's reported and deduplicated income for the last twelve months."""
    run = CompensationRun.from_folder(spark, data_dir, run_date).only("eff", 1)
    return income.measure_double_counting(
        run.total_income(), DeduplicatedCompensationRun(run).total_income()
    )


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    rule_files: Iterable[str | Path] = rule_changes.EXAMPLE_RULE_FILES,
) -> DataFrame:
    """For each rules file, list employees whose coverage, contracts or income would change from the default rules."""
    return rule_changes.rule_change_impact(
        Warehouse.from_folder(spark, data_dir), run_date, rule_files
    )


def product_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate monthly payroll to products by headcount, per currency, preserving totals to the cent."""
    tables = Warehouse.from_folder(spark, data_dir)
    charges = SnapshotValidation.of_warehouse(tables).accepted(
        allocation.CHARGE_COLUMNS
    )
    return allocation.allocate_cost_by_product(tables["payments"], charges)


def income_change_bridge(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Split each employee's twelve-month income change since last month's run into dropped, added and restated pay."""
    return bridge.build_income_change_bridge(
        Warehouse.from_folder(spark, data_dir), run_date
    )


def top_earners(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the twenty highest incomes of the last twelve months in each main currency."""
    return income.top_earners(
        CompensationRun.from_folder(spark, data_dir, run_date)
        .only("eff", 1, 2)
        .total_income()
    )


def income_distribution(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute income distribution statistics per main currency and rolling year."""
    return income.compute_income_distribution(
        CompensationRun.from_folder(spark, data_dir, run_date)
        .only("eff")
        .total_income()
    )


def pay_bands(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute quartiles of full-time monthly salary per job, grade and currency as of the report date."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    job_terms = salaries.get_job_terms(
        get_active_assignments(run.tables["assignments"], run.clock.report_date)
    )
    salary_terms = salaries.get_salary_terms(
        run.tables["salary_details"], run.clock.report_date
    )
    return salaries.compute_pay_bands(
        salaries.build_salary_points(job_terms, salary_terms)
    )


def review_budget_impact(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the increase in planned salaries from announced raises, per forecast month and currency."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    return salaries.review_budget_impact(
        run.tables["salary_details"], run.reviews, run.clock
    )


def payroll_cost_by_department(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute monthly payroll cost in the group currency, by each assignment's department as of the payment date."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    return payroll.compute_cost_by_department(
        run.tables["payments"], run.tables["assignments"], run.rates, run.clock
    )


def trailing_variable_pay(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each assignment's rolling 365-day variable pay as of each payment date."""
    return payroll.compute_trailing_pay(
        CompensationRun.from_folder(spark, data_dir, run_date).payments
    )


def fx_revaluation_gap(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the difference between past variable pay converted at report-date and at payment-date rates."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    daily_payments = aggregate_payments(run.payments, F.col("payment_day_dt"))
    return payroll.compute_revaluation_gap(
        daily_payments, run.owners, run.rates, run.clock
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of payments per element group, currency and year."""
    return payroll.estimate_payment_quantiles(
        Warehouse.from_folder(spark, data_dir)["payments"]
    )


def heavy_payment_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assignments, such as pooled accounts, with a disproportionate share of payment rows."""
    return payroll.find_heavy_hitter_assignments(
        Warehouse.from_folder(spark, data_dir)["payments"]
    )


def vesting_price_scenarios(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Value the equity vesting in the next twelve months under lower and higher share price scenarios."""
    run = CompensationRun.from_folder(spark, data_dir, run_date).only("eff", 0)
    return grants.compute_price_scenarios(run.tranches, run.prices, run.clock.bins)


def grant_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each exchanged equity grant through all its deals to its final replacement grants."""
    return grants.trace_grant_lineage(
        Warehouse.from_folder(spark, data_dir)["equity_grants"]
    )
