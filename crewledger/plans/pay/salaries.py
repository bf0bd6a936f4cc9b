"""Salary bands and the budget impact of announced raises."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.operators.ranks import get_values_at_ranks
from crewledger.plans.compensation.salary import (
    REVIEW_IN_EFFECT,
    get_salaries_between,
    get_salaries_on,
)
from crewledger.plans.compensation.windows import ReportCalendar
from crewledger.sources.workspace import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def get_job_terms(active_assignments: DataFrame) -> DataFrame:
    """Return the job, grade and FTE rate of each active assignment row with a positive rate."""
    return active_assignments.filter("rep_salary_rate > 0").select(
        "assignment_id", "job_id", "grade_id", "rep_salary_rate"
    )


def get_salary_terms(salary_details: DataFrame, as_of_date: date) -> DataFrame:
    """Return the currency and monthly salary of rows valid on ``as_of_date`` with a currency and a positive amount."""
    return (
        get_salaries_on(salary_details, as_of_date)
        .filter("universal_salary_amount > 0 AND rep_currency_id IS NOT NULL")
        .selectExpr(
            "assignment_id", "rep_currency_id AS currency_id", "universal_salary_amount"
        )
    )


def build_salary_points(job_terms: DataFrame, salary_terms: DataFrame) -> DataFrame:
    """Join each assignment's distinct job and salary terms and derive ``full_time_salary``."""
    salary_points = job_terms.distinct().join(salary_terms.distinct(), "assignment_id")
    return salary_points.selectExpr(
        "*",
        "double(universal_salary_amount) / double(rep_salary_rate) AS full_time_salary",
    )


def compute_pay_bands(salary_points: DataFrame) -> DataFrame:
    """Compute exact quartiles of full-time salary per job, grade and currency, using linear interpolation."""
    band_keys = ("job_id", "grade_id", "currency_id")
    positions = {
        name: f"(group_rows - 1) * {quantile}D" for name, quantile in QUARTILES.items()
    }
    ranks = {
        f"{name}_{round_fn}": f"{round_fn}({position}) + 1"
        for name, position in positions.items()
        for round_fn in ("floor", "ceil")
    }
    quartile_exprs = (
        f"{name}_floor + ({name}_ceil - {name}_floor) * ({position} % 1) AS {name}"
        for name, position in positions.items()
    )
    quartile_bounds = get_values_at_ranks(
        checkpoint(salary_points.select(*band_keys, "full_time_salary")),
        band_keys,
        "full_time_salary",
        ranks,
    )
    return quartile_bounds.selectExpr(
        *band_keys, "group_rows AS points", *quartile_exprs
    )


def review_budget_impact(
    salary_details: DataFrame, reviews: DataFrame, calendar: ReportCalendar
) -> DataFrame:
    """Sum planned salaries per forecast month and currency, before and after the announced raises.

    Only a person's latest review in effect applies, with ties broken by the highest new salary.
    """
    forecast_calendar = calendar.only("eff", 0)
    planned_salaries = (
        get_salaries_between(
            salary_details, forecast_calendar.first_day, forecast_calendar.last_day
        )
        .filter("login IS NOT NULL")
        .groupBy("login", "mth_id")
        .agg(
            F.expr("coalesce(sum(salary_amount), 0) AS planned"),
            F.expr("min(main_rep_currency_id) AS currency_id"),
        )
    )
    raises = (
        reviews.filter("new_salary IS NOT NULL")
        .groupBy(F.expr("login AS reviewed_login"), "look_mth_id")
        .agg(F.expr("max(new_salary) AS new_salary"))
        .selectExpr(
            "*",
            "lead(look_mth_id) OVER (PARTITION BY reviewed_login ORDER BY look_mth_id) AS superseded_in",
        )
    )
    is_in_effect = F.expr(
        f"{REVIEW_IN_EFFECT} AND (mth_id < superseded_in) IS NOT FALSE"
    )
    return (
        planned_salaries.join(raises, is_in_effect, "left")
        .groupBy("mth_id", "currency_id")
        .agg(
            F.expr("count(*) AS people"),
            F.expr("count(new_salary) AS reviewed_people"),
            F.expr("CAST(sum(planned) AS DECIMAL(28,2)) AS planned_total"),
            F.expr(
                "CAST(sum(coalesce(new_salary, planned)) AS DECIMAL(28,2)) AS reviewed_total"
            ),
        )
        .selectExpr(
            "*", "CAST(reviewed_total - planned_total AS DECIMAL(28,2)) AS uplift"
        )
    )
