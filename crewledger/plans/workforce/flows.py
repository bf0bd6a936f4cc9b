"""Headcount inflows, outflows and transfers, and their financial impact."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.config import OPEN_END_DATE
from crewledger.functions.dates import date_sql
from crewledger.operators.joins import broadcast_if_small, skew_join
from crewledger.plans.compensation.loans import with_latest_balances
from crewledger.plans.ledger.causes import PERSON_PERIOD_KEY
from crewledger.plans.ledger.movements import Movements
from crewledger.sources.workspace import checkpoint

BRIDGE_STEPS = (
    "hired",
    "terminated",
    "transferred",
    "resized",
    "status_changed",
    "unexplained",
)
IS_TRANSFER = "cause IN ('transfer_with_budget', 'transfer_without_budget')"


def headcount_bridge(movements: Movements) -> DataFrame:
    """Reconcile opening to closing headcount per budget unit and compared period. ``movements`` must carry ``bo_id``.

    ``residual`` is the change the deltas do not capture: null headcounts, and rows that changed unit under the same key.
    """
    step_expr = f"""CASE WHEN cause IS NULL THEN 'unexplained'
                    WHEN cause = 'hire' THEN 'hired'
                    WHEN cause = 'termination' THEN 'terminated'
                    WHEN cause = 'headcount_change' THEN 'resized'
                    WHEN {IS_TRANSFER} THEN 'transferred'
                    ELSE 'status_changed' END"""
    changes = skew_join(
        movements.changes, movements.causes, PERSON_PERIOD_KEY, "left"
    ).selectExpr("period_name", "bo_id", f"{step_expr} AS step", "delta AS headcount")
    balances = (
        movements.rows.selectExpr(
            "bo_id",
            "actual_headcount AS headcount",
            """stack(2, 'closing', period_name, compared, 'opening', next_period_name, compared_next)
               AS (step, period_name, wanted)""",
        )
        .filter("wanted")
        .drop("wanted")
    )
    steps = ("opening", *BRIDGE_STEPS, "closing")
    return (
        balances.unionByName(changes)
        .groupBy("period_name", "bo_id")
        .pivot("step", list(steps))
        .sum("headcount")
        .fillna(0, list(steps))
        .selectExpr("*", f"closing - opening - {' - '.join(BRIDGE_STEPS)} AS residual")
        .selectExpr(
            "period_name",
            "bo_id",
            *(
                f"CAST({name} AS DECIMAL(22,4)) AS {name}"
                for name in ("opening", *BRIDGE_STEPS, "residual", "closing")
            ),
        )
    )


def transfer_flows(movements: Movements) -> DataFrame:
    """Count yearly transfers between people's primary (highest-headcount) units. ``movements`` must carry ``bo_id``."""
    primary_unit_expr = "max(struct(actual_headcount, -bo_id, bo_id))"
    primary_units = (
        movements.mover_rows.filter("data_type IS NOT NULL")
        .groupBy(*PERSON_PERIOD_KEY)
        .agg(
            F.expr(
                f"({primary_unit_expr} FILTER (WHERE NOT is_now)).bo_id AS from_bo_id"
            ),
            F.expr(f"({primary_unit_expr} FILTER (WHERE is_now)).bo_id AS to_bo_id"),
        )
    )
    return (
        movements.causes.filter(IS_TRANSFER)
        .join(primary_units, list(PERSON_PERIOD_KEY))
        .join(movements.months.select("period_name", "year_id"), "period_name")
        .groupBy("year_id", "from_bo_id", "to_bo_id")
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("count_if(cause = 'transfer_with_budget') AS with_budget"),
            F.expr("count(DISTINCT party_id) AS people"),
        )
    )


def compute_salary_impact(movements: Movements, salary_details: DataFrame) -> DataFrame:
    """Compare movers' salaries in the month before and the month of their move, per period, cause and currency."""
    salary_keys = ["assignment_id", "mth_id"]
    comparison_months = movements.months.selectExpr(
        "mth_id",
        "stack(2, true, period_name, false, next_period_name) AS (is_now, period_name)",
    )
    mover_assignments = (
        movements.mover_rows.filter("assignment_id IS NOT NULL")
        .join(comparison_months, ["period_name", "is_now"])
        .select(*PERSON_PERIOD_KEY, "is_now", *salary_keys)
    )
    monthly_salaries = (
        salary_details.join(
            broadcast_if_small(mover_assignments.select(*salary_keys).distinct()),
            salary_keys,
            "left_semi",
        )
        .groupBy(*salary_keys, F.expr("main_rep_currency_id AS currency_id"))
        .agg(F.expr("coalesce(sum(salary_amount), 0) AS salary"))
    )
    return (
        skew_join(
            mover_assignments.distinct().join(monthly_salaries, salary_keys),
            movements.causes,
            PERSON_PERIOD_KEY,
        )
        .groupBy("period_name", "cause", "currency_id")
        .agg(
            F.expr("count(DISTINCT party_id) AS people"),
            F.expr(
                "CAST(sum(IF(is_now, 0, salary)) AS DECIMAL(28,2)) AS salary_before"
            ),
            F.expr("CAST(sum(IF(is_now, salary, 0)) AS DECIMAL(28,2)) AS salary_after"),
        )
        .selectExpr(
            "*", "CAST(salary_after - salary_before AS DECIMAL(28,2)) AS salary_change"
        )
    )


def leaver_exposure(
    movements: Movements,
    assignments: DataFrame,
    equity_grants: DataFrame,
    loans: DataFrame,
    max_date: date = OPEN_END_DATE,
) -> DataFrame:
    """Compute unvested equity units and outstanding loans for each termination, as of the end of its month.

    Both are pre-aggregated per person and month, which limits the join fan-out of a termination to
    one row per month, regardless of how many logins the person has.
    """
    leavers = checkpoint(
        movements.causes.filter("cause = 'termination'")
        .join(
            movements.months.selectExpr("period_name", "mth_end_dt AS cut_off"),
            "period_name",
        )
        .select(*PERSON_PERIOD_KEY, "cut_off")
    )
    leaver_logins, leaver_person_ids = (
        skew_join(
            assignments.select("party_id", key).dropna().distinct(),
            leavers,
            ["party_id"],
            "left_semi",
        )
        for key in ("login", "person_id")
    )
    monthly_vesting = (
        equity_grants.filter("declared = 'Y'")
        .selectExpr("lower(holder_login) AS login", "schedules")
        .join(leaver_logins, "login", "left_semi")
        .selectExpr("login", "inline(schedules)")
        .filter(f"date_to = {date_sql(max_date)}")
        .selectExpr("login", "inline(tranches)")
        .groupBy("login", F.expr("last_day(schedule_date) AS month_end"))
        .agg(F.expr("sum(schedule_amount) AS units"))
    )
    monthly_open_loans = (
        with_latest_balances(loans)
        .filter("array_max(balances) > 0")
        .groupBy("person_id", F.expr("last_day(loan_contr_day_dt) AS month_end"))
        .agg(F.expr("count(*) AS loans"))
    )

    def join_to_leavers(
        key_mapping: DataFrame,
        monthly_totals: DataFrame,
        join_key: str,
        measure: str,
        condition: str,
    ) -> DataFrame:
        party_totals = (
            skew_join(key_mapping, monthly_totals, [join_key])
            .groupBy("party_id", "month_end")
            .agg(F.sum(measure).alias(measure))
        )
        return (
            leavers.join(party_totals, "party_id")
            .filter(condition)
            .select(*PERSON_PERIOD_KEY, measure)
        )

    unvested_units = join_to_leavers(
        leaver_logins, monthly_vesting, "login", "units", "month_end > cut_off"
    )
    open_loans = join_to_leavers(
        leaver_person_ids,
        monthly_open_loans,
        "person_id",
        "loans",
        "month_end <= cut_off",
    )
    return (
        leavers.unionByName(unvested_units, allowMissingColumns=True)
        .unionByName(open_loans, allowMissingColumns=True)
        .groupBy("period_name", "party_id")
        .agg(
            F.expr("CAST(coalesce(sum(units), 0) AS DECIMAL(22,4)) AS unvested_units"),
            F.expr("coalesce(sum(loans), 0) AS open_loans"),
        )
    )
