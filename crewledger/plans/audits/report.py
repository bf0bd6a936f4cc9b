"""Audits for employees, grants, loans, rates and prices that duplicate or drop amounts in the compensation report."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.functions.conditions import first_failure
from crewledger.functions.rows import fingerprint, pack_struct
from crewledger.operators.joins import skew_join
from crewledger.operators.temporal import point_in_time_join
from crewledger.plans.compensation.currency import RATE_KEY
from crewledger.plans.compensation.equity import (
    grant_eligibility_checks,
    get_vesting_tranches,
)
from crewledger.plans.compensation.loans import BORROWER_KEY, BORROWER_CURRENCY_KEY
from crewledger.plans.compensation.report import CompensationRun
from crewledger.plans.compensation.salary import compute_current_salaries
from crewledger.sources.workspace import checkpoint

FANOUT_CHECKS = {
    "repeated_assignment": "roster_rows > assignment_count",
    "no_main": "profile_rows = 0",
    "several_mains": "profile_rows > 1",
    "several_reviews": "review_rows > 1",
    "several_currencies": "salary_groups > 1",
}


def find_fanout_issues(run: CompensationRun) -> DataFrame:
    """Return in-scope logins flagged by any of :data:`FANOUT_CHECKS`, with the underlying row counts."""
    salaries = compute_current_salaries(run.current_salary_rows, run.clock.report_date)
    counts = run.covered.groupBy("login").agg(
        F.expr("count(*) AS roster_rows"),
        F.expr("count(DISTINCT assignment_id) AS assignment_count"),
    )
    for df, count_sql in (
        (run.profiles, "sum(copies) AS profile_rows"),
        (run.reviews, "count(*) AS review_rows"),
        (salaries, "count(*) AS salary_groups"),
    ):
        counts = counts.join(
            df.groupBy("login").agg(F.expr(count_sql)), "login", "left"
        )
    problems_sql = ", ".join(
        f"IF({condition}, '{problem}', NULL)"
        for problem, condition in FANOUT_CHECKS.items()
    )
    return (
        counts.fillna(0)
        .selectExpr("*", f"concat_ws(',', {problems_sql}) AS problems")
        .filter("problems <> ''")
    )


def find_rate_issues(run: CompensationRun) -> DataFrame:
    """Return the dates and currency pairs required for vesting or loans whose rate is missing, null or ambiguous."""
    rate_keys = (*RATE_KEY, "rate_day")
    required_rates = _count_logins_per_rate(run, rate_keys)
    return (
        point_in_time_join(
            required_rates,
            run.rates.selectExpr("*", "1 AS found"),
            RATE_KEY,
            "rate_day",
            run.clock.bins,
        )
        .groupBy(*rate_keys, "login_count")
        .agg(F.expr("count(found) AS rate_rows"), F.expr("count(rate) AS rates"))
        .filter("rate_rows <> 1 OR rates = 0")
        .selectExpr(
            "currency_id AS from_currency_id",
            "main_currency AS to_currency_id",
            "rate_type",
            "rate_day",
            "CASE rate_rows WHEN 0 THEN 'missing' WHEN 1 THEN 'null_rate' ELSE 'ambiguous' END AS problem",
            "rate_rows",
            "login_count",
        )
    )


def _count_logins_per_rate(run: CompensationRun, rate_keys: Sequence[str]) -> DataFrame:
    """Count the distinct logins that require each exchange rate.

    To avoid a logins-by-dates join explosion, logins with the same set of borrowers are grouped into a cohort (the
    ``circle`` column) and counted in aggregate: first under their top borrower, the one requiring the most rates
    (the ``busiest`` column), then once per cohort for rates that only its other borrowers require. Only vesting
    rates are expanded per login, excluding those already counted for that login's loans.
    """
    is_foreign_currency = "currency_id <> main_currency"
    borrowers = run.borrower_logins
    loan_rates = skew_join(
        run.daily_loans,
        borrowers.select(*BORROWER_CURRENCY_KEY).distinct(),
        BORROWER_KEY,
    )
    loan_rates = loan_rates.filter(is_foreign_currency).withColumnRenamed(
        "income_date", "rate_day"
    )
    loan_rates = checkpoint(loan_rates.select(*BORROWER_KEY, *rate_keys).distinct())
    logins = skew_join(
        borrowers,
        loan_rates.groupBy(*BORROWER_CURRENCY_KEY).count(),
        BORROWER_CURRENCY_KEY,
    )
    login_keys = ("login", "main_currency", "rate_type")
    cohort_hash = F.expr(f"bit_xor({fingerprint(BORROWER_CURRENCY_KEY)}) AS circle")
    top_borrower = F.expr(f"max({pack_struct(['count', *BORROWER_KEY])}) AS busiest")
    login_cohorts = (
        logins.groupBy(*login_keys)
        .agg(cohort_hash, top_borrower)
        .select(*login_keys, "circle", "busiest.*")
    )
    login_cohorts = checkpoint(login_cohorts.drop("count"))
    by_top_borrower = skew_join(
        loan_rates,
        login_cohorts.groupBy(*BORROWER_CURRENCY_KEY).count(),
        BORROWER_CURRENCY_KEY,
    )

    def exclude_top_borrower_rates(df: DataFrame) -> DataFrame:
        return skew_join(
            skew_join(df.distinct(), login_cohorts, login_keys, "left"),
            loan_rates,
            loan_rates.columns,
            "left_anti",
        )

    cohort_aggs = F.expr("min(login) AS login"), F.expr("count(*) AS count")
    cohorts = login_cohorts.groupBy("circle", "main_currency", "rate_type").agg(
        *cohort_aggs
    )
    other_borrowers = skew_join(
        logins.drop("count"),
        login_cohorts,
        ["login", *BORROWER_CURRENCY_KEY],
        "left_anti",
    )
    cohort_rates = skew_join(other_borrowers, cohorts, login_keys).join(
        loan_rates, list(BORROWER_CURRENCY_KEY)
    )
    by_cohort = checkpoint(
        exclude_top_borrower_rates(cohort_rates.select("login", "count", *rate_keys))
    )

    vesting = run.targeted_tranches.withColumnsRenamed(
        {"grant_currency": "currency_id", "schedule_date": "rate_day"}
    )
    vesting_rates = exclude_top_borrower_rates(
        vesting.filter(is_foreign_currency).selectExpr(
            "login", "1L AS count", *rate_keys
        )
    )
    by_login = skew_join(vesting_rates, by_cohort, ["circle", *rate_keys], "left_anti")
    counts = reduce(
        DataFrame.union,
        (
            df.select(*rate_keys, "count")
            for df in (by_top_borrower, by_cohort, by_login)
        ),
    )
    return counts.groupBy(*rate_keys).agg(F.expr("sum(count) AS login_count"))


def find_price_issues(run: CompensationRun) -> DataFrame:
    """Return the vest dates and share classes whose price is missing, unparseable or ambiguous."""
    price_keys = ("class_code", "schedule_date")
    required_prices = run.tranches.groupBy(*price_keys).agg(
        F.expr("count(*) AS tranche_count")
    )
    problem_sql = "CASE price_rows WHEN 0 THEN 'missing' WHEN 1 THEN 'unreadable' ELSE 'ambiguous' END AS problem"
    return (
        point_in_time_join(
            required_prices, run.prices, ["class_code"], "schedule_date", run.clock.bins
        )
        .groupBy(*price_keys, "tranche_count")
        .agg(
            F.expr("count(price_source) AS price_rows"),
            F.expr("count(price) AS prices"),
        )
        .filter("price_rows <> 1 OR prices = 0")
        .selectExpr(*price_keys, problem_sql, "price_rows", "tranche_count")
    )


def summarize_grant_outcomes(run: CompensationRun) -> DataFrame:
    """Count grants by share class and outcome: ``vesting`` within the horizon, or the first rule that excludes them."""
    covered_logins = run.population.selectExpr("login", "true AS covered")
    vesting_grants = (
        get_vesting_tranches(run.grants, run.clock, run.rules)
        .selectExpr("grant_id", "true AS vests")
        .distinct()
    )
    checks = {
        **grant_eligibility_checks(run.rules),
        "holder_not_covered": F.col("covered"),
        "nothing_vests": F.col("vests"),
    }
    grants = run.tables["equity_grants"].selectExpr("*", "lower(holder_login) AS login")
    return (
        skew_join(grants, covered_logins, ["login"], "left")
        .join(vesting_grants, "grant_id", "left")
        .groupBy(
            F.coalesce(first_failure(checks), F.lit("vesting")).alias("outcome"),
            "class_code",
        )
        .agg(F.expr("count(*) AS grant_count"))
    )


def summarize_loan_outcomes(run: CompensationRun) -> DataFrame:
    """Aggregate all loans by currency and outcome: ``registered`` as income, or the first rule that excludes them."""
    income_loans = run.income_loans.selectExpr(
        "loan_id", "array_size(balances) > 0 AS has_balance", "true AS is_income"
    )
    borrowers = run.borrowers.selectExpr(
        *BORROWER_KEY, "true AS has_borrower"
    ).distinct()
    checks = {
        "before_horizon": F.col("loan_contr_day_dt") >= run.clock.horizon_start,
        "other_type": F.col("is_income"),
        "no_balance": F.col("has_balance"),
        "no_borrower": F.col("has_borrower"),
    }
    return (
        skew_join(
            run.tables["loans"].join(income_loans, "loan_id", "left"),
            borrowers,
            BORROWER_KEY,
            "left",
        )
        .groupBy(
            F.coalesce(first_failure(checks), F.lit("registered")).alias("outcome"),
            "currency_id",
        )
        .agg(
            F.expr("count(*) AS loan_count"),
            F.expr("coalesce(sum(loan_amount), 0) AS amount"),
        )
    )
