"""Salary benchmark model: the expected salary for a job, grade and location."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.plans.models.regression import fit_and_predict
from crewledger.plans.pay.salaries import (
    get_job_terms,
    build_salary_points,
    get_salary_terms,
)
from crewledger.sources.workspace import checkpoint

JOB_FEATURES = ("job_id", "grade_id", "legal_entity_id", "people_group_id", "hire_year")
HOLDOUT_MODULUS = 5
REG_PARAM = 1e-5


def predict_expected_salaries(
    active_assignments: DataFrame, salary_details: DataFrame, as_of_date: date
) -> DataFrame:
    """Predict ``expected_salary`` for every assignment with a single unambiguous salary point.

    The model is log-linear, so currency, job, grade and location each have a multiplicative effect.
    One fifth of the assignments is ``held_out`` of training, to evaluate how well the model generalises.
    """
    salary_points = build_salary_points(
        _drop_conflicting_terms(get_job_terms(active_assignments)),
        _drop_conflicting_terms(get_salary_terms(salary_details, as_of_date)),
    )
    job_features = (
        active_assignments.selectExpr("*", "year(hire_date) AS hire_year")
        .groupBy("assignment_id")
        .agg(F.expr(f"max(struct({', '.join(JOB_FEATURES)})) AS job"))
    )
    held_out = f"assignment_id % {HOLDOUT_MODULUS} = 0 AS held_out"
    points_with_features = salary_points.join(job_features, "assignment_id")
    scoring_df = checkpoint(
        points_with_features.selectExpr(
            "assignment_id", "currency_id", "full_time_salary", "job.*", held_out
        )
    )
    train_df = scoring_df.filter("NOT held_out").selectExpr(
        "*", "ln(full_time_salary) AS label"
    )
    predictions = fit_and_predict(
        train_df,
        scoring_df,
        ("currency_id", *JOB_FEATURES),
        family="gaussian",
        shrinkage=REG_PARAM,
        default=0.0,
    )
    return predictions.selectExpr(
        "assignment_id",
        "currency_id",
        "full_time_salary",
        "held_out",
        "greatest(round(exp(prediction), 2), 0.01D) AS expected_salary",
    )


def _drop_conflicting_terms(terms: DataFrame) -> DataFrame:
    """Keep one row per assignment whose rows are all identical. Dropping the others first avoids join fan-out."""
    bounds = terms.groupBy("assignment_id").agg(
        F.expr("min(struct(*)) AS least"), F.expr("max(struct(*)) AS most")
    )
    return bounds.filter("least = most").select("least.*")
