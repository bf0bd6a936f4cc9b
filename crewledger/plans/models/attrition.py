"""Attrition model: the probability that an employee has left a given number of months later."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.functions.dates import month_number, month_start
from crewledger.plans.models.regression import fit_and_predict
from crewledger.sources.workspace import checkpoint

# Job features only. Identifiers are excluded, as is every column that reveals parental leave:
# its flag, the three status columns and the headcount, which drops to zero during leave.
JOB_FEATURES = (
    "assign_staff_rate",
    "profession",
    "position_grade_level",
    "payment_type",
    "dep_name_l2",
)
STATUS_FEATURES = ("is_intern", "is_outstaff")
REG_PARAM = 0.0005


def attrition_risk(
    snapshots: DataFrame, scored_month: date, months_ahead: int = 6
) -> DataFrame:
    """Predict attrition risk for everyone present in ``scored_month``, alongside the actual outcome.

    A logistic regression is trained on earlier person-months whose outcome was known by that month.
    Later rows are used only for ``has_left``. Job features come from the person's job with the highest staff rate.
    """
    scored_month_number = scored_month.year * 12 + scored_month.month - 1
    outcome_window = f"PARTITION BY party_id ORDER BY month RANGE BETWEEN {months_ahead} FOLLOWING AND {months_ahead} FOLLOWING"
    person_months = checkpoint(
        snapshots.filter("party_id IS NOT NULL")
        .withColumn("first_day", month_start("mth_id"))
        .groupBy("party_id", month_number("first_day").alias("month"))
        .agg(
            F.expr(f"max(struct({', '.join(JOB_FEATURES)})) AS job"),
            *(
                F.expr(f"(max({name}) > 0) IS TRUE AS {name}")
                for name in STATUS_FEATURES
            ),
        )
        .selectExpr(
            "party_id",
            "month",
            "job.*",
            *STATUS_FEATURES,
            f"count(*) OVER ({outcome_window}) = 0 AS has_left",
        )
        .filter(
            f"month = {scored_month_number} OR month <= {scored_month_number - months_ahead}"
        )
    )
    train_df = person_months.filter(
        f"month <= {scored_month_number - months_ahead}"
    ).selectExpr("*", "double(has_left) AS label")
    scoring_df = person_months.filter(f"month = {scored_month_number}")
    predictions = fit_and_predict(
        train_df,
        scoring_df,
        JOB_FEATURES + STATUS_FEATURES,
        family="binomial",
        shrinkage=REG_PARAM,
        default=0.0,
    )
    return predictions.selectExpr(
        "party_id", "has_left", "round(prediction, 6) AS risk"
    )
