"""Headcount forecasts based on historical transition rates between units and on each unit's linear trend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.functions.dates import month_number_to_id, month_number
from crewledger.plans.workforce.tenure import (
    PERSON_WINDOW_SQL,
    observed_month_range,
    aggregate_person_months,
)
from crewledger.sources.workspace import checkpoint

EPSILON = 1e-9


def compute_transition_rates(snapshots: DataFrame) -> DataFrame:
    """Compute the monthly transition ``rate`` from unit ``bo_id`` to ``to_bo_id``; the remainder is attrition.

    Every unit has a self-transition row, which also holds its number of ``people`` in the last month. A unit
    with no earlier history retains everyone.
    """
    assigned = snapshots.filter("party_id IS NOT NULL AND bo_id IS NOT NULL")
    next_unit = f"IF(lead(month) {PERSON_WINDOW_SQL} = month + 1, lead(bo_id) {PERSON_WINDOW_SQL}, NULL)"
    unit_person_months = "sum(seen) OVER (PARTITION BY bo_id)"
    return (
        aggregate_person_months(assigned, "min(bo_id) AS bo_id")
        .selectExpr("*", f"{next_unit} AS next_unit")
        .withColumn("observed", observed_month_range(assigned))
        .selectExpr(
            "*",
            "explode(array_distinct(array(bo_id, coalesce(next_unit, bo_id)))) AS to_bo_id",
        )
        .groupBy("bo_id", "to_bo_id")
        .agg(
            F.expr("count_if(to_bo_id = next_unit) AS arrived"),
            F.expr("count_if(to_bo_id = bo_id AND month < observed.last) AS seen"),
            F.expr("count_if(month = observed.last) AS people"),
        )
        .selectExpr(
            "bo_id",
            "to_bo_id",
            "people",
            f"coalesce(try_divide(arrived, {unit_person_months}), 1) AS rate",
        )
    )


def project_flows(rates: DataFrame, months: int = 12) -> DataFrame:
    """Project ``expected_people`` per unit by applying the :func:`compute_transition_rates` output once per month.

    Earlier results are carried forward on each unit's self-transition row, so the query plan grows linearly
    with the number of months.
    """
    rates = checkpoint(rates)
    projection = rates.filter("bo_id = to_bo_id").selectExpr(
        "bo_id", "double(people) AS after_0"
    )
    for step in range(1, months + 1):
        prior_results = (
            F.expr(
                f"max(IF(bo_id = to_bo_id, after_{prior_step}, NULL)) AS after_{prior_step}"
            )
            for prior_step in range(1, step)
        )
        projection = (
            projection.join(rates, "bo_id")
            .groupBy("to_bo_id")
            .agg(
                F.expr(f"sum(after_{step - 1} * rate) AS after_{step}"), *prior_results
            )
            .withColumnRenamed("to_bo_id", "bo_id")
        )
    stack_args = ", ".join(f"{step}, after_{step}" for step in range(1, months + 1))
    return projection.selectExpr(
        "bo_id", f"stack({months}, {stack_args}) AS (months_ahead, expected_people)"
    )


def forecast_headcount_trend(accepted: DataFrame, months: int = 6) -> DataFrame:
    """Fit a least-squares line to each unit's monthly headcount and extrapolate it over the next months.

    Months without rows count as zero and contribute nothing to either sum, so no gap filling is needed.
    The sums are exact decimals until the final division.
    """
    monthly = checkpoint(
        accepted.groupBy("bo_id", "mth_end_dt").agg(
            F.expr("coalesce(sum(actual_headcount), 0) AS y")
        )
    )

    def snap_to_zero(name: str) -> str:
        return f"IF(abs({name}) <= {EPSILON}, 0D, {name}) AS {name}"

    return (
        monthly.filter("bo_id IS NOT NULL")
        .withColumns(
            {
                "observed": observed_month_range(monthly),
                "month": month_number("mth_end_dt"),
            }
        )
        .groupBy("bo_id", "observed")
        .agg(
            F.expr("sum(y) AS total"),
            F.expr("sum(y * (2 * month - observed.first - observed.last)) AS moment"),
        )
        .selectExpr("*", "double(observed.last - observed.first + 1) AS n")
        .selectExpr(
            "*",
            "coalesce(try_divide(6 * double(moment), n * (n * n - 1)), 0) AS monthly_trend",
        )
        .selectExpr("*", f"explode(sequence(1, {months})) AS ahead")
        .selectExpr(
            "*",
            "greatest(double(total) / n + monthly_trend * ((n - 1) / 2 + ahead), 0) AS forecast",
        )
        .withColumn("mth_id", month_number_to_id("observed.last + ahead"))
        .selectExpr(
            "bo_id", "mth_id", snap_to_zero("monthly_trend"), snap_to_zero("forecast")
        )
    )
