"""Allocation of payroll cost to the products that people work on, exact to the cent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.functions.dates import month_id

CHARGE_COLUMNS = ("assignment_id", "mth_id", "product_value", "actual_headcount")


def allocate_cost_by_product(payments: DataFrame, charges: DataFrame) -> DataFrame:
    """Allocate monthly payments per currency to products, weighted by the headcount an assignment charges to each.

    The largest remainder method preserves the total: shares are rounded down to whole cents and the leftover
    cents go to the largest remainders. Pay for an assignment without products goes to a null product. Both sides
    are pre-aggregated, so a window partition holds only one assignment's products for one month.
    """
    monthly_payments = (
        payments.dropna(subset=["amount", "payment_day_dt"])
        .groupBy(
            "assignment_id", month_id("payment_day_dt").alias("mth_id"), "currency_id"
        )
        .agg(F.expr("CAST(sum(amount) * 100 AS DECIMAL(20,0)) AS cents"))
    )
    weights = (
        charges.filter(
            "assignment_id <> 0 AND product_value IS NOT NULL AND actual_headcount > 0"
        )
        .groupBy("assignment_id", "mth_id", "product_value")
        .agg(F.expr("CAST(sum(actual_headcount) * 10000 AS DECIMAL(17,0)) AS weight"))
    )
    payment_window = "PARTITION BY assignment_id, mth_id, currency_id"
    gets_extra_cent = f"row_number() OVER ({payment_window} ORDER BY remainder DESC, product_value) <= left_over"
    return (
        monthly_payments.join(weights, ["assignment_id", "mth_id"], "left")
        .fillna({"weight": 1})
        .selectExpr(
            "*",
            "abs(cents) * weight AS claim",
            f"sum(weight) OVER ({payment_window}) AS all_weight",
        )
        .selectExpr(
            "*", "claim div all_weight AS share", "claim % all_weight AS remainder"
        )
        .selectExpr(
            "*", f"abs(cents) - sum(share) OVER ({payment_window}) AS left_over"
        )
        .withColumn(
            "share",
            F.expr(f"IF(cents < 0, -0.01, 0.01) * (share + int({gets_extra_cent}))"),
        )
        .groupBy("mth_id", "product_value", "currency_id")
        .agg(
            F.expr("count(assignment_id) AS assignment_count"),
            F.expr("CAST(sum(share) AS DECIMAL(28,2)) AS cost"),
        )
    )
