"""Tenure, turnover and retention metrics derived from the monthly snapshots.

A person counts as present in any month in which they have a snapshot row. Rows are first aggregated
to one per person and month, so the size of each person's window partition is bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.dates import month_number_to_id, month_number

PERSON_WINDOW_SQL = "OVER (PARTITION BY party_id ORDER BY month)"


def aggregate_person_months(snapshots: DataFrame, *agg_exprs: str) -> DataFrame:
    """Aggregate snapshots to one row per ``party_id`` and ``month`` number using the given SQL expressions."""
    person_snapshots = snapshots.filter("party_id IS NOT NULL")
    return person_snapshots.groupBy(
        "party_id", month_number("mth_end_dt").alias("month")
    ).agg(*map(F.expr, agg_exprs))


def observed_month_range(df: DataFrame) -> Column:
    """Return a struct of the ``first`` and ``last`` month numbers in ``mth_end_dt`` as a scalar subquery."""
    bounds = F.struct(
        month_number("min(mth_end_dt)").alias("first"),
        month_number("max(mth_end_dt)").alias("last"),
    )
    return df.agg(bounds).scalar()


def rolling_turnover(snapshots: DataFrame) -> DataFrame:
    """Compute turnover per month and division as leavers in the preceding twelve months divided by average headcount."""
    return (
        aggregate_person_months(snapshots, "min(dep_name_l2) AS division")
        .selectExpr(
            "*", f"lead(month) {PERSON_WINDOW_SQL} IS DISTINCT FROM month + 1 AS leaves"
        )
        .groupBy("month", "division")
        .agg(F.expr("count(*) AS people"), F.expr("count_if(leaves) AS leavers"))
        .withColumn("observed", observed_month_range(snapshots))
        .selectExpr("*", "explode(sequence(month + 1, month + 12)) AS report_month")
        .filter("report_month >= observed.first + 12 AND report_month <= observed.last")
        .groupBy(month_number_to_id("report_month").alias("mth_id"), "division")
        .agg(F.expr("sum(people) AS person_months"), F.expr("sum(leavers) AS leavers"))
        .selectExpr("*", "12 * leavers / person_months AS turnover")
    )


def build_employment_spells(snapshots: DataFrame) -> DataFrame:
    """Return each person's spells of consecutive months, with the preceding gap and months on leave or as an intern."""
    spell_window = "OVER (PARTITION BY party_id ORDER BY first_month)"
    return _compute_spells(snapshots).select(
        "party_id",
        F.expr(f"row_number() {spell_window} AS spell_nr"),
        month_number_to_id("first_month").alias("first_mth_id"),
        month_number_to_id("last_month").alias("last_mth_id"),
        "months_present",
        "leave_months",
        "intern_months",
        F.expr(f"first_month - lag(last_month) {spell_window} - 1 AS months_away"),
        F.expr("first_month = observed.first AS from_start"),
        F.expr("last_month = observed.last AS ongoing"),
    )


def compute_cohort_retention(snapshots: DataFrame) -> DataFrame:
    """Compute monthly retention for spells grouped by start month, excluding the first observed month's cohort."""
    return (
        _compute_spells(snapshots)
        .filter("first_month > observed.first")
        .groupBy("first_month", "months_present", "observed")
        .agg(F.expr("count(*) AS spells"))
        .selectExpr(
            "*", "explode(sequence(0, observed.last - first_month)) AS months_since"
        )
        .groupBy(
            month_number_to_id("first_month").alias("cohort_mth_id"), "months_since"
        )
        .agg(
            F.expr("sum(spells) AS cohort_size"),
            F.expr("sum(IF(months_present > months_since, spells, 0)) AS retained"),
        )
        .selectExpr("*", "retained / cohort_size AS retained_share")
    )


def _compute_spells(snapshots: DataFrame) -> DataFrame:
    return (
        aggregate_person_months(
            snapshots,
            "max(is_maternity) > 0 AS on_leave",
            "max(is_intern) > 0 AS intern",
        )
        .selectExpr("*", f"month - row_number() {PERSON_WINDOW_SQL} AS spell")
        .groupBy("party_id", "spell")
        .agg(
            F.expr("min(month) AS first_month"),
            F.expr("max(month) AS last_month"),
            F.expr("int(count(*)) AS months_present"),
            F.expr("int(count_if(on_leave)) AS leave_months"),
            F.expr("int(count_if(intern)) AS intern_months"),
        )
        .withColumn("observed", observed_month_range(snapshots))
    )
