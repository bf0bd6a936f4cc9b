"""Reconciliation of each employee's twelve-month income with the previous month's report."""

from calendar import monthrange
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.plans.compensation.report import INCOME_COMPONENTS, CompensationRun
from crewledger.plans.compensation.windows import (
    ZERO_AMOUNT_SQL,
    ReportCalendar,
    ReportWindow,
)
from crewledger.sources.warehouse import Warehouse
from crewledger.sources.workspace import run_concurrently

# Maps each amount column to its run and the index of its window within that run.
_AMOUNTS = {
    "old_amount": ("old", 0),
    "rolled_off": ("old", 1),
    "rolled_in": ("new", 1),
    "new_amount": ("new", 0),
}


def build_income_change_bridge(
    tables: Warehouse, run_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down the income change from the previous month's run to ``run_date``, per login and ``component``.

    Starting from the latest rolling year's ``old_amount``, its first month is ``rolled_off`` and the new year's last
    month is ``rolled_in``. Any remaining difference from ``new_amount`` is ``restated``, caused by a different exchange
    rate, main assignment or set of loans. A login missing from a run gets zeros, currencies are not converted between
    runs, and ``status`` indicates which case applies. Components whose amounts are all zero are omitted.

    Each run reads only its twelve months of facts and computes its single month as a second window of the same sums.
    """
    previous_month_end = run_date.replace(day=1) - timedelta(days=1)
    previous_run_date = previous_month_end.replace(
        day=min(run_date.day, previous_month_end.day)
    )
    runs = (
        partial(_compute_year_and_month_sums, tables, day, rules, side)
        for side, day in (("old", previous_run_date), ("new", run_date))
    )
    old, new = run_concurrently(tables.spark, *runs)

    def build_component_struct(component: str) -> str:
        fields = (
            f"coalesce({side}.{component}[{index}], {ZERO_AMOUNT_SQL}) AS {name}"
            for name, (side, index) in _AMOUNTS.items()
        )
        return f"struct('{component}' AS component, {', '.join(fields)})"

    return (
        old.join(new, "login", "full")
        .selectExpr(
            "*",
            f"inline(array({', '.join(map(build_component_struct, INCOME_COMPONENTS))}))",
        )
        .filter(" OR ".join(f"{name} <> 0" for name in _AMOUNTS))
        .selectExpr(
            "login",
            "component",
            """CASE WHEN old IS NULL THEN 'joined' WHEN new IS NULL THEN 'left'
                    WHEN old.main_currency <=> new.main_currency THEN 'continuing'
                    ELSE 'currency_changed' END AS status""",
            "old.main_currency AS old_currency",
            "new.main_currency AS new_currency",
            "old_amount",
            "rolled_off",
            "rolled_in",
            "CAST(new_amount - old_amount - rolled_in + rolled_off AS DECIMAL(20,2)) AS restated",
            "new_amount",
        )
    )


def _compute_year_and_month_sums(
    tables: Warehouse, run_date: date, rules: Rules, side: str
) -> DataFrame:
    """Return a struct per login with its sums for the run's twelve months and for the month the other run excludes."""
    report_calendar = ReportCalendar.at(
        run_date, replace(rules, number_years_from_report_date=True)
    ).only("eff", 1)
    start = (
        report_calendar.first_day
        if side == "old"
        else report_calendar.last_day.replace(day=1)
    )
    month_window = ReportWindow(
        "month", 1, start, start.replace(day=monthrange(start.year, start.month)[1])
    )
    run = CompensationRun(
        tables,
        replace(report_calendar, windows=(*report_calendar.windows, month_window)),
        rules,
    )
    return run.person_incomes.select(
        "login", F.struct("main_currency", *INCOME_COMPONENTS).alias(side)
    )
