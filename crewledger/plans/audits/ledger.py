"""Checks for issues the ledger does not report: conflicting snapshot rows and status changes without a cause."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.plans.ledger.causes import PERSON_PERIOD_KEY, STATUS_FLAGS
from crewledger.plans.ledger.movements import Movements
from crewledger.plans.ledger.snapshots import (
    PERIOD_ROW_KEY,
    SnapshotValidation,
    with_row_key,
)


def count_column_conflicts(validation: SnapshotValidation) -> DataFrame:
    """Count, per period and column, the rejected duplicate keys whose rows have conflicting values in that column."""
    map_entries = ", ".join(
        f"'{name}', string(`{name}`)" for name in validation.snapshots.columns
    )
    return (
        with_row_key(validation.rejected().filter("reject_reason = 'repeated_key'"))
        .selectExpr(
            *PERIOD_ROW_KEY, f"explode(map({map_entries})) AS (column_name, cell)"
        )
        .groupBy(*PERIOD_ROW_KEY, "column_name")
        .agg(
            F.expr(
                "min(cell) <> max(cell) OR count(cell) NOT IN (0, count(*)) AS disagree"
            )
        )
        .filter("disagree")
        .groupBy("period_name", "column_name")
        .agg(F.expr("count(*) AS conflicting_keys"))
    )


def silent_status_changes(movements: Movements) -> DataFrame:
    """Find status flags set or cleared in a period in which the person has no delta, and therefore no cause."""
    window_sql = "OVER (PARTITION BY party_id ORDER BY period_nr)"
    stack_args = ", ".join(f"'{flag}', {flag}_before, {flag}" for flag in STATUS_FLAGS)
    return (
        movements.rows.filter("party_id IS NOT NULL AND data_type IS NOT NULL")
        .groupBy(*PERSON_PERIOD_KEY)
        .agg(*(F.expr(f"sign(sum({flag})) AS {flag}") for flag in STATUS_FLAGS))
        .join(movements.months.select("period_name", "period_nr"), "period_name")
        .selectExpr(
            "*",
            f"lag(period_nr) {window_sql} = period_nr - 1 AS continuous",
            *(f"lag({flag}) {window_sql} AS {flag}_before" for flag in STATUS_FLAGS),
        )
        .selectExpr(
            "*", f"stack({len(STATUS_FLAGS)}, {stack_args}) AS (flag, before, now)"
        )
        .filter("continuous AND (before = 0 AND now = 1 OR before = 1 AND now = 0)")
        .join(movements.moves, list(PERSON_PERIOD_KEY), "left_anti")
        .selectExpr(
            "period_name", "party_id", "flag", "IF(now = 1, 'set', 'cleared') AS change"
        )
    )
