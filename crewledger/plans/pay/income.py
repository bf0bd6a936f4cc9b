"""Distribution of total income across employees. The functions take the output of ``CompensationRun.total_income``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.operators.ranks import rank_distinct_values
from crewledger.sources.workspace import checkpoint


def top_earners(incomes: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank the highest incomes in window 1 per main currency, with growth since window 2 and the equity share.

    Spark applies the rank limit in every task before the shuffle, so no single task gets all rows of a currency.
    """
    last_year_filter = "FILTER (WHERE year_nr = 1)"
    prior_year_filter = "FILTER (WHERE year_nr = 2)"
    return (
        incomes.filter("basis = 'eff' AND main_currency IS NOT NULL")
        .groupBy("login", "main_currency")
        .agg(
            F.expr(f"max(income) {last_year_filter} AS income"),
            F.expr(f"max(vest) {last_year_filter} AS vest"),
            F.expr(f"max(income) {prior_year_filter} AS previous_income"),
        )
        .filter("income > 0")
        .selectExpr(
            "login",
            "main_currency",
            "rank() OVER (PARTITION BY main_currency ORDER BY income DESC) AS income_rank",
            "income",
            "previous_income",
            "IF(previous_income > 0, double(income) / double(previous_income), NULL) AS growth_factor",
            "double(vest) / double(income) AS equity_share",
        )
        .filter(f"income_rank <= {top_n}")
    )


def compute_income_distribution(incomes: DataFrame) -> DataFrame:
    """Compute the exact median, top-decile share and Gini coefficient of positive incomes per currency and rolling year."""
    group_keys = ("main_currency", "year_nr")
    earners = incomes.filter(
        "basis = 'eff' AND main_currency IS NOT NULL AND income > 0"
    ).select(*group_keys, "income")
    tie_count = "(last_rank - first_rank + 1)"
    top_decile_count = f"least({tie_count}, greatest(last_rank - group_rows + (group_rows + 9) div 10, 0))"
    total_income = f"sum(income * {tie_count})"
    return (
        rank_distinct_values(checkpoint(earners), group_keys, "income")
        .groupBy(*group_keys)
        .agg(
            F.expr("max(group_rows) AS people"),
            F.expr(f"CAST({total_income} AS DECIMAL(28,2)) AS income_sum"),
            F.expr(
                "min(income) FILTER (WHERE last_rank >= (group_rows + 1) div 2) AS median_income"
            ),
            F.expr(
                f"double(sum(income * {top_decile_count})) / double({total_income}) AS top_decile_share"
            ),
            F.expr(
                f"double(sum(income * {tie_count} * (first_rank + last_rank - group_rows - 1)))"
                f" / (max(group_rows) * double({total_income})) AS gini"
            ),
        )
    )


def measure_double_counting(reported: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Compare each login's reported income in one window with its income when every amount is counted once."""
    return (
        reported.selectExpr("login", "income AS reported_income")
        .join(
            deduplicated.selectExpr("login", "income AS single_income"), "login", "left"
        )
        .selectExpr(
            "*", "CAST(reported_income - single_income AS DECIMAL(18,2)) AS difference"
        )
    )
