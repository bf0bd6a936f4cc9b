"""Payroll analyses. Each pre-aggregates payments before the shuffle to reduce skew from pooled assignments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.functions.dates import month_id
from crewledger.functions.money import cents, multiply_by_count, multiply_by_rate
from crewledger.operators.temporal import (
    DateBins,
    flatten_intervals_by_max,
    point_in_time_join,
    filter_valid_at,
)
from crewledger.plans.compensation.currency import RATE_KEY, with_rate_on_row_date
from crewledger.plans.compensation.windows import ReportCalendar

PAYMENT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_department_timeline(assignments: DataFrame, bins: DateBins) -> DataFrame:
    """Return each assignment's ``department_id`` history as non-overlapping intervals.

    Where versions overlap, the latest start date takes precedence, with ties broken by the lowest
    non-null department ID.
    """
    versions = assignments.selectExpr(
        "assignment_id",
        "effective_start_date AS valid_from",
        "effective_end_date AS valid_to",
        "struct(effective_start_date, -department_id, department_id) AS claim",
    )
    resolved_versions = flatten_intervals_by_max(
        versions, ["assignment_id"], "claim", bins
    )
    return resolved_versions.select(
        "assignment_id", "valid_from", "valid_to", "claim.department_id"
    )


def compute_cost_by_department(
    payments: DataFrame,
    assignments: DataFrame,
    rates: DataFrame,
    calendar: ReportCalendar,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum payments by month and payment-date department, converted to the group currency at the day's highest rate.

    Overlapping versions and rates are resolved on those smaller tables, so the joins do not fan out
    and payments need no deduplication. ``calendar`` only defines the date bins; it does not filter payments.
    """
    yearly_bins = DateBins(rules.first_period_start, calendar.run_date, days=366)
    daily_payments = (
        payments.filter("payment_day_dt IS NOT NULL AND amount IS NOT NULL")
        .groupBy("assignment_id", "payment_day_dt", "currency_id")
        .agg(F.expr("count(*) AS payments"), F.expr("sum(amount) AS amount"))
        .withColumns(
            {
                "main_currency": F.lit(rules.group_currency),
                "rate_type": F.lit(rules.default_rate_type),
            }
        )
    )
    department_payments = point_in_time_join(
        daily_payments,
        build_department_timeline(assignments, yearly_bins),
        ["assignment_id"],
        "payment_day_dt",
        yearly_bins,
    )
    max_rates = flatten_intervals_by_max(rates, RATE_KEY, "rate", calendar.bins)
    return (
        with_rate_on_row_date(
            department_payments,
            max_rates,
            "payment_day_dt",
            calendar.bins,
            keep_unconverted=True,
        )
        .groupBy(month_id("payment_day_dt").alias("mth_id"), "department_id")
        .agg(
            F.expr("sum(payments) AS payment_count"),
            F.expr("sum(IF(rate IS NULL, payments, 0)) AS unconverted_count"),
            F.expr(
                cents(f"coalesce(sum({multiply_by_rate('amount', 'rate')}), 0)", 28)
            ).alias("cost"),
        )
    )


def compute_trailing_pay(classified_payments: DataFrame, days: int = 365) -> DataFrame:
    """Compute daily variable pay and its rolling ``days``-day total per assignment, currency and payment date.

    Payments are aggregated to one row per day before windowing. The rolling total is the difference
    of two cumulative sums, which Spark computes in one pass instead of re-aggregating each frame.
    """
    window_prefix = "PARTITION BY assignment_id, currency_id ORDER BY day_nr RANGE BETWEEN UNBOUNDED PRECEDING AND"

    def rolling_total_sql(agg_expr: str) -> str:
        return f"{agg_expr} OVER ({window_prefix} CURRENT ROW) - coalesce({agg_expr} OVER ({window_prefix} {days} PRECEDING), 0)"

    return (
        classified_payments.filter("currency_id IS NOT NULL")
        .groupBy("assignment_id", "currency_id", "payment_day_dt")
        .agg(
            F.expr("coalesce(sum(amount), 0) AS day_amount"),
            F.expr("unix_date(payment_day_dt) AS day_nr"),
        )
        .selectExpr(
            "*",
            f"CAST({rolling_total_sql('sum(day_amount)')} AS DECIMAL(28,2)) AS trailing_amount",
            f"{rolling_total_sql('count(*)')} AS paid_days",
        )
        .drop("day_nr")
    )


def compute_revaluation_gap(
    daily_payments: DataFrame,
    owners: DataFrame,
    rates: DataFrame,
    calendar: ReportCalendar,
) -> DataFrame:
    """Compare foreign-currency variable pay at report-date and payment-date rates, per year and currency pair."""
    non_null_rates = rates.filter("rate IS NOT NULL")
    report_rates = (
        filter_valid_at(non_null_rates, calendar.report_date)
        .groupBy(*RATE_KEY)
        .agg(F.expr("max(rate) AS report_rate"))
    )
    daily_rates = flatten_intervals_by_max(
        non_null_rates, RATE_KEY, "rate", calendar.bins
    )
    weights = owners.groupBy("assignment_id", "main_currency", "rate_type").agg(
        F.expr("sum(main_assignments) AS main_assignments")
    )
    foreign_payments = (
        daily_payments.filter("amount IS NOT NULL")
        .join(weights, "assignment_id")
        .join(report_rates, list(RATE_KEY))
        .groupBy(*RATE_KEY, "report_rate", "payment_day_dt")
        .agg(
            F.expr(f"sum({multiply_by_count('amount', 'main_assignments')}) AS amount")
        )
    )
    return (
        point_in_time_join(
            foreign_payments,
            daily_rates,
            RATE_KEY,
            "payment_day_dt",
            calendar.bins,
            "inner",
        )
        .groupBy(F.expr("year(payment_day_dt) AS year_id"), *RATE_KEY)
        .agg(
            F.expr(cents("sum(amount)", 28)).alias("amount"),
            F.expr(
                cents(f"sum({multiply_by_rate('amount', 'report_rate')})", 28)
            ).alias("at_report_rate"),
            F.expr(cents(f"sum({multiply_by_rate('amount', 'rate')})", 28)).alias(
                "at_payment_rate"
            ),
        )
        .selectExpr(
            "*", "CAST(at_report_rate - at_payment_rate AS DECIMAL(28,2)) AS gap"
        )
    )


def estimate_payment_quantiles(
    payments: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate :data:`PAYMENT_QUANTILES` per element group, currency and year using mergeable sketches."""
    probabilities = ", ".join(map(str, PAYMENT_QUANTILES.values()))
    return (
        payments.dropna(subset=["amount", "currency_id", "payment_day_dt"])
        .groupBy(
            "element_group_name_ru",
            "currency_id",
            F.expr("year(payment_day_dt) AS year_id"),
        )
        .agg(
            F.expr("count(*) AS payment_count"),
            F.expr(
                f"percentile_approx(amount, array({probabilities}), {round(1 / relative_error)}) AS quantiles"
            ),
        )
        .selectExpr(
            "*",
            *(
                f"quantiles[{index}] AS {name}"
                for index, name in enumerate(PAYMENT_QUANTILES)
            ),
        )
        .drop("quantiles")
    )


def find_heavy_hitter_assignments(
    payments: DataFrame, min_fraction: float = 0.002
) -> DataFrame:
    """Return assignments that account for more than ``min_fraction`` of the payment rows with an assignment ID.

    Counts are exact: map-side aggregation is as cheap as a sketch here and avoids a final
    single-task merge.
    """
    assigned_payments = payments.filter("assignment_id IS NOT NULL")
    threshold = assigned_payments.selectExpr(f"count(*) * {min_fraction}").scalar()
    counts = assigned_payments.groupBy("assignment_id").agg(
        F.expr("count(*) AS estimated_rows")
    )
    return counts.filter(F.col("estimated_rows") > threshold)
