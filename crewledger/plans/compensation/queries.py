"""Named queries for the compensation report and its intermediate steps, run over a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RUN_DATE
from crewledger.plans.compensation import equity, loans, people, salary, variable_pay
from crewledger.plans.compensation.report import CompensationRun
from crewledger.plans.compensation.windows import (
    WINDOW_BASES,
    expand_window_columns,
    build_report_windows,
)
from crewledger.plans.ledger.periods import get_accounting_months
from crewledger.sources.warehouse import Warehouse


def compensation_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the 131-column total compensation report, with one row per active assignment and equity issuer."""
    return CompensationRun.from_folder(spark, data_dir, run_date).report()


def total_income(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return income and its eight components per employee and window; safe to sum across employees."""
    return CompensationRun.from_folder(spark, data_dir, run_date).total_income()


def report_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting windows and horizon for a run on the 15th of each accounting month."""
    months = get_accounting_months(Warehouse.from_folder(spark, data_dir)["gl_periods"])
    return build_report_windows(
        months.selectExpr("mth_start_dt + 14 AS run_date").distinct()
    )


def active_population(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the employees in scope for the report, with their active assignment counts."""
    active_assignments = CompensationRun.from_folder(spark, data_dir, run_date).covered
    return active_assignments.groupBy("login").agg(
        F.expr("count(DISTINCT assignment_id) AS active_assignments")
    )


def contract_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employment contract's display number and dates."""
    return people.get_contract_labels(
        Warehouse.from_folder(spark, data_dir)["contract_versions"]
    )


def assignment_roster(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return active assignments with contract, legal entity, job and main assignment flag."""
    return CompensationRun.from_folder(spark, data_dir, run_date).roster


def main_assignment_profiles(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each employee's reporting currency and rate type, keeping duplicates from ties and repeated rows."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    currency_terms = people.get_currency_terms(
        run.tables["salary_details"], run.clock.report_date
    )
    return (
        people.get_main_assignments(run.elected)
        .join(currency_terms, "main_assignment_id")
        .select(*people.MAIN_PROFILE_COLUMNS)
    )


def held_assignments(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return every assignment an active employee ever held, with the main assignment its pay is reported under."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    return people.join_held_assignments(
        run.tables["assignments"], run.profiles.select(*people.MAIN_PROFILE_COLUMNS)
    )


def assignment_salaries(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each assignment's salary, currency and working rate on the report date."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    return salary.get_assignment_salaries(
        run.tables["salary_details"], run.tables["assignments"], run.clock.report_date
    )


def current_salaries(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each employee's monthly salary on the report date across all assignments, in their main currency."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    return salary.compute_current_salaries(
        run.tables["salary_details"], run.clock.report_date
    )


def active_reviews(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the announced pay reviews used in the forecast, with their effective months."""
    return CompensationRun.from_folder(spark, data_dir, run_date).reviews


def monthly_salary_forecast(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each employee's past and future monthly salaries, with announced raises applied."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    return salary.apply_reviews(
        salary.compute_monthly_salaries(run.tables["salary_details"]), run.reviews
    )


def salary_window_sums(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return salary totals over the ten windows for every login with at least one salary row."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    sums = salary.sum_salaries_by_window(
        run.tables["salary_details"], run.reviews, run.clock
    )
    return sums.selectExpr("login", *expand_window_columns(["salary"], run.clock))


def daily_variable_pay(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return variable pay per assignment, day, category and currency, before currency conversion."""
    payments = CompensationRun.from_folder(spark, data_dir, run_date).payments
    return variable_pay.aggregate_payments(payments, F.col("payment_day_dt"))


def converted_variable_pay(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return unrounded variable pay and forecast bonuses per employee, day and category, in the main currency."""
    entries = CompensationRun.from_folder(
        spark, data_dir, run_date
    ).variable_pay_entries(F.col("payment_day_dt"))
    return entries.groupBy("login", "pay_date", "category").agg(
        F.expr("CAST(coalesce(sum(amount), 0) AS DECIMAL(28,10)) AS amount")
    )


def variable_pay_window_sums(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each employee's bonus, piece-rate and other pay totals over the ten windows."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    columns = (
        column
        for basis in WINDOW_BASES
        for column in expand_window_columns(variable_pay.CATEGORIES, run.clock, basis)
    )
    return run.variable_pay_sums.selectExpr("login", *columns)


def share_price_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price intervals of each share class, built from manual valuations and market closing prices."""
    return equity.build_price_book(Warehouse.from_folder(spark, data_dir)["lookups"])


def vesting_events(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return active employees' equity tranches that vest within the report horizon."""
    return CompensationRun.from_folder(spark, data_dir, run_date).tranches.select(
        "login",
        "grant_id",
        "class_code",
        "grant_price",
        "grant_currency",
        "vest_legal_entity_name",
        "schedule_date",
        "units",
    )


def daily_vesting_values(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the unrounded vesting value per employee, issuer and day, in the grant currency."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    return (
        equity.value_tranches(run.tranches, run.prices, run.clock.bins)
        .groupBy("login", "vest_legal_entity_name", "schedule_date", "grant_currency")
        .agg(F.expr("CAST(sum(amount) AS DECIMAL(28,12)) AS amount"))
    )


def vesting_window_sums(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return vesting totals over the ten windows per employee and issuer, along with each employee's overall totals."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    issuer_sums = run.vesting_sums.selectExpr("login", "vest", "inline(issuers)")
    return issuer_sums.selectExpr(
        "login",
        "vest_legal_entity_name",
        *expand_window_columns(["vest_le", "vest"], run.clock)
    )


def loan_register(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the loans treated as income, with department, grade, tenure and latest balance."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    return loans.build_loan_register(
        run.income_loans, run.borrowers, run.tables["lookups"]
    )


def loan_window_sums(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each borrower's sign-on and retention loan totals over the ten windows, grossed up for tax."""
    run = CompensationRun.from_folder(spark, data_dir, run_date)
    return run.loan_sums.selectExpr(
        "login", *expand_window_columns(loans.LOAN_KINDS, run.clock)
    )
