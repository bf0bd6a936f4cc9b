"""Current salaries, and monthly salaries with announced raises applied."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.functions.dates import date_sql, month_id, month_start
from crewledger.functions.money import cents
from crewledger.operators.joins import fan_out_join
from crewledger.operators.temporal import filter_valid_at
from crewledger.plans.compensation.people import get_versions_on
from crewledger.plans.compensation.windows import ReportCalendar, sum_by_window

REVIEW_IN_EFFECT = "login = reviewed_login AND mth_id >= look_mth_id"


def get_salaries_on(salary_details: DataFrame, as_of_date: date) -> DataFrame:
    """Return the salary rows valid on ``as_of_date``."""
    return filter_valid_at(salary_details, as_of_date, "from_day_dt", "to_day_dt")


def get_salaries_between(
    salary_details: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the salary rows with a ``mth_id`` between the months of ``start_date`` and ``end_date``, inclusive."""
    return salary_details.filter(
        f"mth_id >= {start_date:%Y%m} AND mth_id <= {end_date:%Y%m}"
    )


def get_assignment_salaries(
    salary_details: DataFrame, assignments: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each assignment's salary, currency and working rate on ``as_of_date``, without currency conversion."""
    working_rates = (
        get_versions_on(assignments, as_of_date)
        .selectExpr("assignment_id", "rep_salary_rate AS asg_rate")
        .distinct()
    )
    salaries = get_salaries_on(salary_details, as_of_date).selectExpr(
        "assignment_id",
        "universal_salary_amount AS asg_salary",
        "rep_currency_id AS asg_currency",
    )
    return salaries.join(working_rates, "assignment_id")


def compute_current_salaries(salary_details: DataFrame, as_of_date: date) -> DataFrame:
    """Sum monthly salaries on ``as_of_date`` across assignments, per login and main currency.

    A null conversion rate means no conversion is needed.
    """
    converted_salary_sql = "universal_salary_amount * coalesce(conversion_rate, 1)"
    return (
        get_salaries_on(salary_details, as_of_date)
        .groupBy("login", F.expr("main_rep_currency_id AS main_asg_currency"))
        .agg(F.expr(f"{cents(f'sum({converted_salary_sql})')} AS salary"))
    )


def get_active_reviews(
    reviews: DataFrame, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the announced reviews that are not yet reflected in payroll, for use in the forecast.

    A review takes effect on ``look_date``, the first day of the second month after it starts, and stays
    active for one more month. ``cash_bonus`` is null if any of the bonus is paid in stock.
    """
    run_date_sql = date_sql(run_date)
    return (
        reviews.filter(F.col("status") == rules.announced_status)
        .filter(
            f"review_start_date <= {run_date_sql} AND review_start_date >= add_months(trunc({run_date_sql} - 1, 'MM'), -2)"
        )
        .selectExpr("*", "add_months(trunc(review_start_date, 'MM'), 2) AS look_date")
        .withColumn("look_mth_id", month_id("look_date"))
        .selectExpr(
            "subject_login AS login",
            "review_start_date",
            "look_date",
            "look_mth_id",
            "salary_after_review_val AS new_salary",
            "IF(bonus_rsu <> 0, NULL, bonus_absolute) AS cash_bonus",
        )
    )


def compute_monthly_salaries(salary_details: DataFrame) -> DataFrame:
    """Return the actual or planned ``base_salary`` per login and month."""
    return (
        salary_details.filter("login IS NOT NULL")
        .groupBy("login", "mth_id")
        .agg(F.expr("CAST(sum(salary_amount) AS DECIMAL(18,2)) AS base_salary"))
    )


def apply_reviews(monthly_salaries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left-join each month to every review in effect by then, producing one row per match.

    ``salary`` is the review's new salary, falling back to ``base_salary`` when there is none.
    """
    renamed_reviews = reviews.withColumnRenamed("login", "reviewed_login")
    joined = fan_out_join(
        monthly_salaries,
        renamed_reviews,
        F.expr(REVIEW_IN_EFFECT),
        ["reviewed_login", "look_mth_id"],
    )
    return joined.selectExpr(
        "login",
        "mth_id",
        "look_mth_id",
        "base_salary",
        "coalesce(new_salary, base_salary) AS salary",
    )


def sum_salaries_by_window(
    salary_details: DataFrame, reviews: DataFrame, calendar: ReportCalendar
) -> DataFrame:
    """Sum ``salary`` per login for each window; equivalent to aggregating the output of :func:`apply_reviews`.

    No active review takes effect before the report date's month, so earlier rows (the majority) are
    aggregated by window segment instead of by month. Reviews are pre-aggregated by effective month, so
    each month joins to at most four rows.
    """
    is_reviewable = F.col("month") >= calendar.report_date.replace(day=1)
    base_salaries = (
        salary_details.filter("login IS NOT NULL")
        .withColumn("month", month_start("mth_id"))
        .groupBy(
            "login",
            F.when(is_reviewable, F.col("month"))
            .otherwise(calendar.segment_start("month"))
            .alias("pay_date"),
        )
        .agg(F.expr("sum(salary_amount) AS base_salary"))
        .withColumn("mth_id", month_id("pay_date"))
        .repartition("login")
    )
    review_totals = reviews.groupBy(
        F.expr("login AS reviewed_login"), "look_mth_id"
    ).agg(
        F.expr("sum(new_salary) AS new_salary"),
        F.expr("count_if(new_salary IS NULL) AS unchanged"),
    )
    entries = base_salaries.join(
        review_totals, F.expr(REVIEW_IN_EFFECT), "left"
    ).selectExpr(
        "login",
        "'salary' AS measure",
        "pay_date",
        "coalesce(new_salary, 0) + coalesce(base_salary, 0) * coalesce(unchanged, 1) AS amount",
    )
    return sum_by_window(entries, ["salary"], calendar)
