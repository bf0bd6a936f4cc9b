"""Audits for payments that are excluded from the report or look like data entry errors."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.conditions import first_failure
from crewledger.functions.dates import month_id, month_start
from crewledger.functions.money import cents, multiply_by_rate
from crewledger.operators.joins import broadcast_if_small
from crewledger.operators.outliers import find_mad_outliers
from crewledger.operators.temporal import flatten_intervals_by_max, filter_valid_at
from crewledger.plans.compensation.currency import RATE_KEY, with_rate_on_row_date
from crewledger.plans.compensation.report import CompensationRun
from crewledger.plans.compensation.variable_pay import (
    payment_eligibility_checks,
    with_element_name,
)

BASE_PAY_GROUP = "Base Pay"

# Approximate row limit per task: the reconciliation keeps aggregation state for nearly every input row.
AMOUNTS_PER_TASK = 500_000


def summarize_payment_outcomes(run: CompensationRun) -> DataFrame:
    """Aggregate all payments by currency and outcome: ``counted``, or the first rule that excludes them.

    Payments that fail a row-level check are aggregated up front; only the rest are grouped by assignment.
    """
    checks = {
        **payment_eligibility_checks(run.clock, run.rules),
        "unmapped_element": F.col("mapped"),
    }
    mapped_elements = run.categories.selectExpr(
        "element_name", "true AS mapped"
    ).distinct()
    totals = (
        with_element_name(run.tables["payments"])
        .join(mapped_elements, "element_name", "left")
        .withColumn("failure", first_failure(checks))
        .groupBy(
            "failure",
            "currency_id",
            F.expr("IF(failure IS NULL, assignment_id, NULL) AS assignment_id"),
        )
        .agg(F.expr("count(*) AS payments"), F.expr("sum(amount) AS amount"))
    )
    convertible_currencies = (
        run.owners.join(
            filter_valid_at(run.rates, run.clock.report_date),
            ["main_currency", "rate_type"],
            "left",
        )
        .groupBy("assignment_id")
        .agg(
            F.expr(
                "array_union(collect_set(main_currency), collect_set(currency_id)) AS currencies"
            )
        )
    )
    outcome_sql = """CASE WHEN failure IS NOT NULL THEN failure
                      WHEN currencies IS NULL THEN 'no_owner'
                      WHEN array_contains(currencies, currency_id) THEN 'counted'
                      ELSE 'no_rate' END AS outcome"""
    return (
        totals.join(convertible_currencies, "assignment_id", "left")
        .groupBy(F.expr(outcome_sql), "currency_id")
        .agg(
            F.expr("sum(payments) AS payment_count"),
            F.expr("CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount"),
        )
    )


def find_unmapped_elements(run: CompensationRun) -> DataFrame:
    """Return variable pay elements with no category mapping, with their usage counts and the closest mapped name.

    Edit distances are computed once per distinct name, against the small set of mapped names.
    """
    mapped_names = run.categories.agg(F.collect_set("element_name")).scalar()
    nearest_sql = "array_min(transform(listed, name -> struct(levenshtein(element_name, name) AS distance, name)))"
    return (
        with_element_name(
            run.tables["payments"].filter(
                payment_eligibility_checks(run.clock, run.rules)["other_group"]
            )
        )
        .filter("element_name_ru IS NOT NULL")
        .join(run.categories, "element_name", "left_anti")
        .groupBy("element_name")
        .agg(
            F.expr("count(*) AS payment_count"),
            F.expr("count(DISTINCT assignment_id) AS assignment_count"),
            F.expr("max(payment_day_dt) AS last_paid"),
        )
        .withColumn("listed", mapped_names)
        .withColumn("nearest", F.expr(nearest_sql))
        .selectExpr(
            "*", "nearest.name AS closest_name", "nearest.distance AS edit_distance"
        )
        .drop("listed", "nearest")
    )


def payment_outliers(
    payments: DataFrame, mad_threshold: int = 20, min_group_rows: int = 30
) -> DataFrame:
    """Return payments more than ``mad_threshold`` median absolute deviations from their element and currency's median.

    Both medians are exact, even when the data is heavily skewed towards one element.
    """
    group_keys = ("element_name", "currency_id")
    valid_payments = payments.filter(
        "amount IS NOT NULL AND currency_id IS NOT NULL AND element_name_ru IS NOT NULL"
    )
    amounts = with_element_name(valid_payments).select(
        *group_keys, "assignment_id", "payment_day_dt", "amount"
    )
    outliers = find_mad_outliers(
        amounts, group_keys, "amount", mad_threshold, min_group_rows
    )
    return outliers.withColumnRenamed("median", "median_amount")


def find_base_pay_mismatches(
    run: CompensationRun, first_month: date, element_group: str = BASE_PAY_GROUP
) -> DataFrame:
    """Return assignment months, up to the report date, where base pay differs from earned salary by more than 10%.

    Both sides are summed per currency, then converted at the highest rate valid at month end. A side's total
    is null if any of its amounts cannot be converted.

    The partition count scales with the row count. Rows are first salted by input partition ID and
    pre-aggregated, so that a hot key, such as one month of a pooled account, does not overload a single task.
    """
    earned = run.tables["salary_details"].select(
        "assignment_id",
        month_start("mth_id"),
        "main_rep_currency_id",
        "salary_amount",
        F.lit("earned"),
    )
    base_pay = run.tables["payments"].filter(
        F.col("element_group_name_ru") == element_group
    )
    paid = base_pay.selectExpr(
        "assignment_id",
        "payment_day_dt AS day",
        "currency_id",
        "amount",
        "'paid' AS side",
    )
    amounts = (
        paid.union(earned)
        .dropna(subset=["assignment_id", "amount"])
        .filter(F.col("day").between(first_month.replace(day=1), run.clock.report_date))
        .selectExpr(
            "assignment_id",
            "last_day(day) AS month_end",
            "side",
            "currency_id",
            "amount",
        )
    )
    month_keys = ("assignment_id", "month_end")
    num_partitions = max(
        amounts.sparkSession.sparkContext.defaultParallelism,
        1 + amounts.count() // AMOUNTS_PER_TASK,
    )
    totals = (
        amounts.withColumn("split", F.spark_partition_id())
        .repartition(num_partitions, *month_keys, "split")
        .groupBy(*month_keys, "split", "side", "currency_id")
        .agg(F.expr("sum(amount) AS amount"))
        .repartition(num_partitions, *month_keys)
        .groupBy(*month_keys, "side", "currency_id")
        .agg(F.expr("CAST(sum(amount) AS DECIMAL(28,2)) AS amount"))
        .withColumn("main_currency", F.lit(run.rules.group_currency))
        .withColumn("rate_type", F.lit(run.rules.default_rate_type))
    )
    max_rates = broadcast_if_small(
        flatten_intervals_by_max(run.rates, RATE_KEY, "rate", run.clock.bins)
    )

    def sum_converted(side: str) -> Column:
        total_sql = cents(
            f"sum(IF(side = '{side}', {multiply_by_rate('amount', 'rate')}, 0))", 28
        )
        return F.expr(
            f"IF(bool_or(side = '{side}' AND rate IS NULL), NULL, {total_sql}) AS {side}"
        )

    problem_sql = """CASE WHEN earned IS NULL OR paid IS NULL THEN 'unconverted'
                      WHEN abs(earned - paid) * 10 <= abs(earned) THEN NULL
                      WHEN paid = 0 THEN 'unpaid'
                      WHEN earned = 0 THEN 'unearned'
                      ELSE 'mismatch' END AS problem"""
    return (
        with_rate_on_row_date(
            totals, max_rates, "month_end", run.clock.bins, keep_unconverted=True
        )
        .groupBy(*month_keys)
        .agg(sum_converted("earned"), sum_converted("paid"))
        .select(
            "assignment_id",
            month_id("month_end").alias("mth_id"),
            "earned",
            "paid",
            F.expr(problem_sql),
        )
        .filter("problem IS NOT NULL")
    )
