"""Tests for the ML models and approximate aggregations on synthetic data with known ground truth."""

import math
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest

from crewledger.plans.compensation.report import INCOME_COMPONENTS
from crewledger.plans.models import queries, regression, segments
from crewledger.plans.pay.queries import approx_payment_quantiles
from crewledger.plans.workforce.queries import approx_people_by_unit
from crewledger.sources.workspace import checkpoint_with_metrics
from tests.building import (
    make_assignment,
    make_df,
    month_range,
    make_payment,
    make_salary,
    snapshot,
    write_sources,
)

MONTHLY_LEAVING_RATES = {
    "support": 0.05,
    "sales": 0.015,
    "engineering": 0.003,
    None: 0.01,
}


def generate_career_snapshots():
    rng = random.Random(5)
    months = month_range("2023-07", 24)
    for party_id in range(1, 1500):
        profession = rng.choice(list(MONTHLY_LEAVING_RATES))
        for month in months[rng.randrange(15) :]:
            yield snapshot(
                month,
                party_id,
                profession=profession,
                is_intern=rng.choice([0, 0, None]),
            )
            if rng.random() < MONTHLY_LEAVING_RATES[profession]:
                break
    yield snapshot("2024-12", 9999, profession="never seen before")
    yield snapshot("2024-12", None)


def test_attrition_risk_ranks_leavers_higher_without_using_future_data_or_leave_status(
    spark, tmp_path
):
    rows = list(generate_career_snapshots())
    predictions = queries.attrition_risk(
        spark, write_sources(tmp_path / "all", headcount_snapshots=rows)
    ).collect()
    assert {row.party_id for row in predictions} == {
        row["party_id"] for row in rows if row["mth_id"] == 202412
    } - {None}
    leaver_risks, stayer_risks = (
        [row.risk for row in predictions if row.has_left == outcome]
        for outcome in (True, False)
    )
    roc_auc = statistics.fmean(
        (a > b) + (a == b) / 2 for a in leaver_risks for b in stayer_risks
    )
    assert roc_auc > 0.7
    assert (
        abs(
            statistics.fmean(leaver_risks + stayer_risks)
            - len(leaver_risks) / len(predictions)
        )
        < 0.03
    )

    leave_overrides = {
        "is_maternity": 1,
        "actual_headcount": 0,
        "status": "leave",
        "ch_assignment_status": "suspended",
    }
    past_rows = [
        row | leave_overrides if row["party_id"] in range(500) else row
        for row in rows
        if row["mth_id"] <= 202412
    ]
    past_only_predictions = queries.attrition_risk(
        spark, write_sources(tmp_path / "past", headcount_snapshots=past_rows)
    ).collect()
    assert {row.party_id: row.risk for row in past_only_predictions} == {
        row.party_id: row.risk for row in predictions
    }


def test_attrition_risk_defaults_to_zero_without_training_data(spark, tmp_path):
    source_dir = write_sources(tmp_path, headcount_snapshots=[snapshot("2024-12", 1)])
    assert queries.attrition_risk(spark, source_dir).collect() == [(1, True, 0.0)]


def test_binomial_prediction_works_in_session_with_observed_metrics(spark):
    jobs_df, _ = checkpoint_with_metrics(
        spark.range(20).selectExpr("id % 2 AS job", "double(id % 2) AS label"),
        n="count(*)",
    )
    predictions_df = regression.fit_and_predict(
        jobs_df, jobs_df, ["job"], family="binomial", shrinkage=0.01, default=0.0
    )
    assert [round(row.prediction) - row.label for row in predictions_df.collect()] == [
        0
    ] * 20


def write_salary_sources(source_dir, held_out_factor):
    rng = random.Random(6)
    assignments, salaries = [], []
    for assignment_id in range(1, 1000):
        job_id = rng.choice([1, 2, 3, None])
        grade_id = rng.randint(1, 6)
        currency = rng.choice(["RUB", "USD"])
        base_salary = (
            {"RUB": 90_000, "USD": 1000}[currency] * (job_id or 1.5) * 1.2**grade_id
        )
        amount = (
            base_salary
            * rng.lognormvariate(0, 0.05)
            / 2
            * (held_out_factor if assignment_id % 5 == 0 else 1)
        )
        assignments.append(
            make_assignment(
                assignment_id,
                None,
                job_id=job_id,
                grade_id=grade_id,
                rep_salary_rate=0.5,
            )
        )
        salaries.append(
            make_salary(
                assignment_id, None, "2025-06", round(amount), rep_currency_id=currency
            )
        )
    assignments += [assignments[1], make_assignment(1000, None, job_id=77)]
    salaries += [
        make_salary(1, None, "2025-06", 123),
        make_salary(1000, None, "2025-06", 250_000),
    ]
    return write_sources(source_dir, assignments=assignments, salary_details=salaries)


def test_salary_benchmark_predicts_held_out_salaries_without_leakage(spark, tmp_path):
    predictions = queries.salary_benchmark_model(
        spark, write_salary_sources(tmp_path / "true", 1)
    ).collect()
    assert sorted(row.assignment_id for row in predictions) == list(range(2, 1001))
    log_errors = [
        math.log(row.expected_salary / row.full_time_salary)
        for row in predictions
        if row.held_out
    ]
    assert math.sqrt(statistics.fmean(error**2 for error in log_errors)) < 0.07

    perturbed_predictions = queries.salary_benchmark_model(
        spark, write_salary_sources(tmp_path / "tampered", 10)
    ).collect()
    assert {row[0]: row.expected_salary for row in perturbed_predictions} == {
        row[0]: row.expected_salary for row in predictions
    }


def test_salary_benchmark_fits_high_cardinality_job_feature(spark, tmp_path):
    rng = random.Random(7)
    job_salaries = [round(1000 * rng.lognormvariate(0, 0.5)) for _ in range(6000)]
    assignment_ids = range(5 * len(job_salaries))
    assignments = [
        make_assignment(assignment_id, None, job_id=assignment_id // 5)
        for assignment_id in assignment_ids
    ]
    salaries = [
        make_salary(assignment_id, None, "2025-06", job_salaries[assignment_id // 5])
        for assignment_id in assignment_ids
    ]
    source_dir = write_sources(
        tmp_path, assignments=assignments, salary_details=salaries
    )
    held_out_rows = (
        queries.salary_benchmark_model(spark, source_dir).filter("held_out").collect()
    )
    assert len(held_out_rows) == len(job_salaries)
    assert all(
        math.isclose(row.expected_salary, row.full_time_salary, rel_tol=0.01)
        for row in held_out_rows
    )


def make_incomes_df(spark, incomes_by_login):
    schema = ", ".join(
        [
            "login string",
            *(f"{component} decimal(18,2)" for component in INCOME_COMPONENTS),
        ]
    )
    return make_df(
        spark,
        schema,
        [
            (login, *(amounts.get(c, 0) for c in INCOME_COMPONENTS))
            for login, amounts in incomes_by_login.items()
        ],
    )


def test_segmentation_recovers_five_known_pay_mix_clusters(spark):
    rng = random.Random(8)
    pay_mixes = [
        {"salary": 9},
        *({"salary": 5, component: 4} for component in ("bonus", "vest", "signup")),
        {"piecerate": 9},
    ]
    incomes_by_login = {
        f"{cluster_id}-{i}": {
            component: (share * 100 + rng.randrange(40)) * i
            for component, share in pay_mix.items()
        }
        for cluster_id, pay_mix in enumerate(pay_mixes)
        for i in range(1, 60)
    }
    incomes_by_login |= {
        "0-clawed back": {"salary": 100, "bonus": -500},
        "unpaid": {"other": -1},
    }
    segmented_rows = segments.segment_pay_mix(
        segments.compute_pay_mix(make_incomes_df(spark, incomes_by_login))
    ).collect()
    assert len(segmented_rows) == len(incomes_by_login) - 1
    assert sorted(
        segment
        for _, segment in {(row.login[0], row.segment) for row in segmented_rows}
    ) == [0, 1, 2, 3, 4]


def test_segmentation_handles_fewer_rows_than_clusters(spark):
    for incomes_by_login in ({}, {"anna": {"salary": 1}, "boris": {"salary": 2}}):
        segmented_rows = segments.segment_pay_mix(
            segments.compute_pay_mix(make_incomes_df(spark, incomes_by_login))
        ).collect()
        assert [row.segment for row in segmented_rows] == [0] * len(incomes_by_login)


def test_approx_distinct_counts_are_within_tolerance_at_every_grouping_level(
    spark, tmp_path
):
    rng = random.Random(9)
    unit_ids = [1] * 20 + [2, 3, None]
    party_ids = [None, *range(30_000)]
    months = ["2023-05", "2024-05"]
    rows = [
        snapshot(rng.choice(months), rng.choice(party_ids), bo_id=rng.choice(unit_ids))
        for _ in range(30_000)
    ]
    party_ids_by_group = defaultdict(set)
    for row in rows:
        if row["party_id"] is not None and row["bo_id"] is not None:
            for group in (
                (unit_id, year)
                for unit_id in (row["bo_id"], None)
                for year in (row["year_id"], None)
            ):
                party_ids_by_group[group].add(row["party_id"])
    estimates = approx_people_by_unit(
        spark, write_sources(tmp_path, headcount_snapshots=rows)
    ).collect()
    assert len(estimates) == len(party_ids_by_group)
    assert all(
        math.isclose(
            row.people, len(party_ids_by_group[row.bo_id, row.year_id]), rel_tol=0.03
        )
        for row in estimates
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(10)
    long_tailed_amounts = [
        Decimal(round(rng.paretovariate(1) * 1e4) - 15_000) / 100 for _ in range(20_000)
    ]
    amounts_by_group = {None: long_tailed_amounts, "single": [Decimal(7)]}
    rows = [
        make_payment(1, "2024-03-01", amount, element_group_name_ru=name)
        for name in amounts_by_group
        for amount in amounts_by_group[name]
    ]
    rows += [
        make_payment(1, None, 1),
        make_payment(1, "2024-03-01", None),
        make_payment(1, "2024-03-01", 1, currency_id=None),
    ]
    estimates = approx_payment_quantiles(
        spark, write_sources(tmp_path, payments=rows)
    ).collect()
    assert {row.element_group_name_ru: row.payment_count for row in estimates} == {
        None: 20_000,
        "single": 1,
    }
    for row in estimates:
        amounts = sorted(amounts_by_group[row.element_group_name_ru])
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert (
                estimate
                in amounts[
                    int((quantile - 0.002) * len(amounts)) : math.ceil(
                        (quantile + 0.002) * len(amounts)
                    )
                ]
            )


def test_feature_values_too_large_to_collect_are_hashed(spark, monkeypatch):
    fitted_models = []
    original_fit = regression.CountVectorizer.fit
    monkeypatch.setattr(
        regression.CountVectorizer,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[-1],
    )
    jobs_df = spark.range(200).selectExpr(
        "repeat('x', 5000) || id % 10 AS job", "double(id % 10) AS label"
    )
    model_params = {
        "family": "gaussian",
        "shrinkage": 1e-6,
        "default": 0.0,
        "model_bytes": 32_768,
    }
    predictions_df = regression.fit_and_predict(
        jobs_df, jobs_df, ["job"], **model_params
    )
    assert predictions_df.filter("abs(prediction - label) < 0.01").count() == 200
    assert (
        len(fitted_models[0].vocabulary) == 10
        and max(map(len, fitted_models[0].vocabulary)) <= 16
    )


def test_model_over_size_limit_raises_before_collecting_vocabulary(spark, monkeypatch):
    monkeypatch.delattr(regression, "CountVectorizer")
    jobs_df = spark.range(2000).selectExpr("id AS job", "double(id) AS label")
    model_params = {
        "family": "gaussian",
        "shrinkage": 1e-6,
        "default": 0.0,
        "model_bytes": 32_768,
    }
    with pytest.raises(ValueError, match="too many"):
        regression.fit_and_predict(jobs_df, jobs_df, ["job"], **model_params)
