"""Sign-on and retention loans, which are forgiven over time and therefore count as income."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.functions.dates import add_months_keeping_month_end, date_sql
from crewledger.functions.money import (
    cents,
    multiply_precise_by_count,
    gross_up,
    multiply_by_count,
    multiply_by_rate,
)
from crewledger.operators.joins import skew_join
from crewledger.plans.compensation.currency import with_rate_on_row_date
from crewledger.plans.compensation.people import get_versions_on
from crewledger.plans.compensation.windows import ReportCalendar, sum_by_window
from crewledger.sources.lookups import build_lookup_dimension

LOAN_KINDS = ("signup", "signup2", "retention")
BORROWER_KEY = ("assignment_id", "person_id")
BORROWER_CURRENCY_KEY = (*BORROWER_KEY, "main_currency", "rate_type")


def classify_loans(
    loans: DataFrame,
    lookups: DataFrame,
    calendar: ReportCalendar,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return loans issued within the horizon that count as income, with their ``kind`` and ``income_date``.

    A two-year sign-on loan is treated as a regular sign-on loan unless an additional agreement defers it by a year.
    """
    loan_type = F.col("loan_type")
    is_deferred = (loan_type == rules.two_year_signup_loan) & F.expr(
        "additional_agreement_day_dt IS NOT NULL"
    )
    kind = (
        F.when(is_deferred, "signup2")
        .when(loan_type.isin(rules.signup_loan, rules.two_year_signup_loan), "signup")
        .when(loan_type == rules.retention_loan, "retention")
    )
    deferred_date = add_months_keeping_month_end("loan_contr_day_dt", 12)
    return (
        loans.filter(f"loan_contr_day_dt >= {date_sql(calendar.horizon_start)}")
        .join(
            build_lookup_dimension(lookups, "LOAN_TYPE", "loan_type_id", "loan_type"),
            "loan_type_id",
        )
        .withColumns(
            {
                "kind": kind,
                "income_date": F.when(is_deferred, deferred_date).otherwise(
                    F.col("loan_contr_day_dt")
                ),
            }
        )
        .filter("kind IS NOT NULL")
    )


def with_latest_balances(loans: DataFrame) -> DataFrame:
    """Add ``balances``: the non-null balances after the loan's highest-numbered repayment, keeping ties."""
    return loans.selectExpr(
        "*", "array_max(repayments.payment_num) AS last_payment_num"
    ).selectExpr(
        "*",
        "array_compact(filter(repayments, r -> r.payment_num = last_payment_num).saldo_main_amount) AS balances",
    )


def borrowers(
    assignments: DataFrame,
    population: DataFrame,
    lookups: DataFrame,
    calendar: ReportCalendar,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the staff assignments whose loans are in scope, with their ``department``.

    Assignments are selected as of the run date, not the report date, so loans of employees who just left are excluded.
    """
    staff = (
        get_versions_on(assignments, calendar.run_date)
        .filter("irc_flag = 0")
        .filter(F.col("people_group_id").isin(*rules.staff_groups))
        .filter(F.col("assignment_status_name") != rules.ended_status_name)
        .join(
            build_lookup_dimension(lookups, "LEGAL_ENTITY", "legal_entity_id", "name"),
            "legal_entity_id",
            "left_semi",
        )
        .join(
            build_lookup_dimension(
                lookups, "BUSINESS_GROUP", "business_group_id", "name"
            ),
            "business_group_id",
            "left_semi",
        )
        .join(
            build_lookup_dimension(
                lookups, "DEPARTMENT", "department_id", "department"
            ),
            "department_id",
        )
        .select(*BORROWER_KEY, "login", "hire_date", "department", "grade_id")
    )
    return skew_join(staff, population, ["login"], "left_semi")


def build_loan_register(
    loans: DataFrame, staff: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Join classified loans to borrower details, producing one row per latest balance and matching assignment row."""
    staff_with_grade = staff.join(
        build_lookup_dimension(lookups, "GRADE", "grade_id", "grade"),
        "grade_id",
        "left",
    )
    return loans.join(staff_with_grade, list(BORROWER_KEY)).selectExpr(
        "login",
        "loan_id",
        "assignment_id",
        "kind",
        "income_date",
        "loan_amount",
        "currency_id",
        "explode(balances) AS balance",
        "CAST(round(datediff(loan_contr_day_dt, hire_date) / 365.0, 1) AS DECIMAL(6,1)) AS tenure_years",
        "department",
        "grade",
    )


def daily_loans(loans: DataFrame) -> DataFrame:
    """Sum loan amounts by borrower, kind, income date, currency and ``copies`` (the number of latest balances)."""
    return (
        loans.filter("array_size(balances) > 0")
        .groupBy(
            *BORROWER_KEY,
            "kind",
            "income_date",
            "currency_id",
            F.expr("array_size(balances) AS copies"),
        )
        .agg(F.expr("sum(loan_amount) AS loan_amount"))
    )


def borrower_logins(staff: DataFrame, conversion_targets: DataFrame) -> DataFrame:
    """Return each borrower's logins with their ``staff_rows`` count and currency conversion targets, if any."""
    staff_counts = staff.groupBy(*BORROWER_KEY, "login").agg(
        F.expr("count(*) AS staff_rows")
    )
    return skew_join(staff_counts, conversion_targets, ["login"], "left")


def loan_sums(
    daily_totals: DataFrame,
    logins: DataFrame,
    rates: DataFrame,
    calendar: ReportCalendar,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum loans per login, kind and reporting window, converted at the income date's rate and grossed up for tax.

    Each borrower's loans are converted once per distinct conversion target and pre-aggregated by window
    segment before the join to logins, which avoids a logins-by-dates join explosion. Retention loans are
    never forecast.
    """
    amounts = skew_join(
        daily_totals, logins.select(*BORROWER_CURRENCY_KEY).distinct(), BORROWER_KEY
    )
    net_amount = multiply_by_rate(multiply_by_count("loan_amount", "copies"), "rate")
    is_future_retention = (
        f"kind = 'retention' AND income_date > {date_sql(calendar.report_date)}"
    )
    segment_totals = (
        with_rate_on_row_date(
            amounts, rates, "income_date", calendar.bins, keep_unconverted=True
        )
        .groupBy(
            *BORROWER_CURRENCY_KEY,
            F.expr("kind AS measure"),
            calendar.segment_start("income_date").alias("pay_date"),
        )
        .agg(
            F.expr(
                f"CAST(sum(IF({is_future_retention}, NULL, {net_amount})) AS DECIMAL(28,10)) AS amount"
            )
        )
    )
    entries = skew_join(
        logins, segment_totals, BORROWER_CURRENCY_KEY, null_safe=True
    ).selectExpr(
        "login",
        "measure",
        "pay_date",
        f"{multiply_precise_by_count('amount', '(staff_rows * profile_rows)')} AS amount",
    )
    return sum_by_window(
        entries,
        LOAN_KINDS,
        calendar,
        finish=lambda net: cents(gross_up(net, rules.net_factor)),
    )
