"""Bonus, piece-rate and other variable pay, selected from payroll by element name.

Payments are the largest table and are heavily skewed toward a few pooled assignments. They are always
aggregated per assignment before joining to employees, so map-side aggregation shrinks those hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.functions.conditions import all_pass
from crewledger.functions.money import multiply_by_count, multiply_by_rate
from crewledger.functions.text import collapse_spaces
from crewledger.plans.compensation.currency import with_rate_on_day
from crewledger.plans.compensation.windows import ReportCalendar, sum_by_window

# Maps each category to the lookup type that lists its element names, in report column order.
CATEGORY_LISTS = {
    "bonus": "PAY_BONUS",
    "piecerate": "PAY_PIECERATE",
    "other": "PAY_OTHER",
}
CATEGORIES = tuple(CATEGORY_LISTS)


def get_pay_categories(lookups: DataFrame) -> DataFrame:
    """Return distinct ``element_name`` and ``category`` pairs. An element may belong to several categories."""
    when_clauses = " ".join(
        f"WHEN '{lookup_type}' THEN '{category}'"
        for category, lookup_type in CATEGORY_LISTS.items()
    )
    element_categories = lookups.selectExpr(
        "description AS element_name",
        f"CASE lookup_type {when_clauses} END AS category",
    )
    return element_categories.dropna().coalesce(1).distinct()


def payment_eligibility_checks(
    calendar: ReportCalendar, rules: Rules = DEFAULT_RULES
) -> dict[str, Column]:
    """Return the conditions a payment must meet, keyed by rejection reason.

    Payments made after the report date are excluded.
    """
    return {
        "other_group": F.col("element_group_name_ru").isin(
            list(rules.variable_pay_groups)
        ),
        "tax": F.col("tax") != rules.excluded_tax_code,
        "outside_horizon": F.col("payment_day_dt").between(
            calendar.first_day, min(calendar.last_day, calendar.report_date)
        ),
    }


def with_element_name(payments: DataFrame) -> DataFrame:
    """Add ``element_name``, the manually entered name with extra spaces removed."""
    return payments.withColumn("element_name", collapse_spaces("element_name_ru"))


def classify_payments(
    payments: DataFrame,
    categories: DataFrame,
    calendar: ReportCalendar,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Join eligible payments to their element's categories, producing one row per payment and ``category``."""
    eligible = payments.filter("assignment_id IS NOT NULL").filter(
        all_pass(payment_eligibility_checks(calendar, rules).values())
    )
    return with_element_name(eligible).join(categories, "element_name")


def aggregate_payments(classified_payments: DataFrame, date_col: Column) -> DataFrame:
    """Count and sum payments by assignment, ``date_col``, category and currency."""
    return classified_payments.groupBy(
        "assignment_id", date_col.alias("payment_day_dt"), "category", "currency_id"
    ).agg(
        F.expr("count(*) AS payment_count"),
        F.expr("CAST(sum(amount) AS DECIMAL(18,2)) AS amount"),
    )


def convert_payments(
    payments: DataFrame,
    assignment_owners: DataFrame,
    rates: DataFrame,
    calendar: ReportCalendar,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Join classified payments, or their totals, to employees and convert them to the main currency.

    Payments from all years are converted at the report date's exchange rate and multiplied by the
    employee's ``main_assignments`` count.
    """
    employee_payments = payments.join(assignment_owners, "assignment_id")
    return with_rate_on_day(
        employee_payments,
        rates,
        calendar.report_date,
        keep_unconverted=rules.keep_unconverted,
    ).selectExpr(
        "login",
        "payment_day_dt AS pay_date",
        "category",
        f"{multiply_by_rate(multiply_by_count('amount', 'main_assignments'), 'rate')} AS amount",
    )


def append_review_bonuses(
    converted_payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Append the cash bonus of each active review as a forecast payment; it is already in the main currency."""
    bonuses = reviews.filter("login IS NOT NULL AND cash_bonus IS NOT NULL").selectExpr(
        "login", "look_date AS pay_date", "'bonus' AS category", "cash_bonus AS amount"
    )
    return converted_payments.unionByName(bonuses)


def variable_pay_sums(entries: DataFrame, calendar: ReportCalendar) -> DataFrame:
    """Sum variable pay per login for each window, with one measure per category."""
    return sum_by_window(
        entries.withColumnRenamed("category", "measure"), CATEGORIES, calendar
    )
