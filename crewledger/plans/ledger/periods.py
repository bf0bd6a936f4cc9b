"""Accounting calendar and refresh planning.

Calendar tables have one row per month, so their single-partition windows and sorts stay small.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.functions.dates import date_sql, month_id
from crewledger.functions.text import is_in_strings
from crewledger.operators.temporal import first_per_key
from crewledger.sources.workspace import to_local_relation

MONTH_COLUMNS = ("mth_id", "mth_desc_us", "mth_start_dt", "mth_end_dt", "year_id")

# Catch-all partition for rows whose period is not an accounting month.
UNKNOWN_PERIOD_PARTITION = "(unknown)"


def get_accounting_months(
    gl_periods: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the regular accounting months with their previous and next periods and :data:`MONTH_COLUMNS`.

    Period names are opaque, so the ``period_nr`` ordering is derived from the period year and number.
    """
    period_window = Window.partitionBy("period_set_name").orderBy(
        "period_year", "period_num", "period_name"
    )
    return (
        gl_periods.filter(F.col("period_set_name") == rules.calendar_name)
        .filter("adjustment_period_flag = 'N' AND day(start_date) = 1")
        .withColumns(
            {
                "period_nr": F.row_number().over(period_window),
                "prev_period_name": F.lag("period_name").over(period_window),
                "next_period_name": F.lead("period_name").over(period_window),
                "mth_id": month_id("start_date"),
                "mth_desc_us": F.date_format("start_date", "MMMM yyyy"),
                "mth_start_dt": F.col("start_date"),
                "mth_end_dt": F.last_day("start_date"),
                "year_id": F.year("start_date"),
            }
        )
    )


def load_months(gl_periods: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Materialize :func:`get_accounting_months` as a local relation for jobs that use it repeatedly."""
    return to_local_relation(get_accounting_months(gl_periods, rules))


def collect_period_names(df: DataFrame, column: str = "period_name") -> set[str]:
    """Collect period names from a table with at most one row per month, for use as partition-pruning literals."""
    return {name for (name,) in df.select(column).dropna().collect()}


def collect_present_periods(df: DataFrame, months: DataFrame) -> set[str]:
    """Collect the accounting months present in a table of any size, ignoring other ``period_name`` values."""
    known_period_rows = df.filter(
        is_in_strings("period_name", collect_period_names(months))
    )
    return collect_period_names(known_period_rows.select("period_name").distinct())


def validate_periods(
    periods: Collection[str], allowed: Collection[str], description: str
) -> None:
    """Raise ``ValueError`` listing any periods that are not in ``allowed``."""
    if invalid_periods := set(periods).difference(allowed):
        raise ValueError(f"Not {description}: {', '.join(sorted(invalid_periods))}")


def period_partition_column(months: DataFrame) -> Column:
    """Return the partition column for raw snapshot rows: the accounting month or :data:`UNKNOWN_PERIOD_PARTITION`."""
    is_known_period = is_in_strings("period_name", collect_period_names(months))
    return (
        F.when(is_known_period, F.col("period_name"))
        .otherwise(UNKNOWN_PERIOD_PARTITION)
        .alias("filed_under")
    )


def mark_comparable_periods(
    months: DataFrame, periods: Collection[str], loaded_periods: Collection[str]
) -> DataFrame:
    """Return each month with its previous and next periods, flagged as ``wanted`` if it is in ``periods``.

    A wanted month is ``compared`` if its predecessor is in ``loaded_periods``; that predecessor is ``compared_next``.
    """
    return months.select(
        "period_name", "period_nr", "prev_period_name", "next_period_name"
    ).withColumns(
        {
            "wanted": is_in_strings("period_name", periods),
            "compared": is_in_strings("period_name", periods)
            & is_in_strings("prev_period_name", loaded_periods),
            "compared_next": is_in_strings("next_period_name", periods)
            & is_in_strings("period_name", loaded_periods),
        }
    )


def get_recorded_loads(months: DataFrame) -> DataFrame:
    """Return the refresh log (``period_name``, ``loaded_at``) recorded in the calendar table."""
    return months.filter("loaded_at IS NOT NULL").select("period_name", "loaded_at")


def get_eligible_statuses(
    months: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ledger applications' open and closed statuses for months that have ended."""
    return (
        months.filter(
            f"start_date >= {date_sql(rules.first_period_start)} AND end_date <= {date_sql(now.date())}"
        )
        .selectExpr("period_set_name", "period_name", "start_date", "inline(statuses)")
        .filter(F.col("application_id").isin(*rules.ledger_applications))
        .filter("closing_status IN ('O', 'C')")
    )


def get_latest_statuses(statuses: DataFrame) -> DataFrame:
    """Return the latest status per period. A null update time counts as the latest, and open wins ties."""
    return first_per_key(
        statuses,
        ["period_name"],
        [F.desc_nulls_first("last_update_date"), F.desc("closing_status")],
    )


def refresh_plan(
    months: DataFrame,
    refresh_log: DataFrame,
    now: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the periods to refresh, numbered oldest first, each with its ``reason``.

    A period is stale if it is ``open`` or its status has ``changed`` since its last load in ``refresh_log``.
    Its ``successor`` is compared against it, so it is refreshed too. This does not cascade further, because
    a period depends only on its predecessor's snapshot, not on its movements.
    """
    window_sql = "OVER (PARTITION BY period_set_name ORDER BY start_date, period_name)"
    run_order = F.expr(f"row_number() {window_sql} AS run_order")
    return (
        get_latest_statuses(get_eligible_statuses(months, now, rules))
        .join(refresh_log, "period_name", "left")
        .selectExpr(
            "*",
            """CASE WHEN closing_status = 'O' THEN 'open'
                    WHEN (loaded_at > last_update_date) IS NOT TRUE THEN 'changed' END AS stale""",
        )
        .selectExpr(
            "*",
            f"coalesce(stale, nvl2(lag(stale) {window_sql}, 'successor', NULL)) AS reason",
        )
        .filter("reason IS NOT NULL")
        .select("period_name", "start_date", "closing_status", "reason", run_order)
        .orderBy("run_order")
    )
