"""Detect drift between a ledger's stored movements and those recomputed from its own rows.

Reloading a period leaves the next period's movements based on rows that no longer exist, and correcting a position
status leaves a stale cause suffix. Neither case is visible in the refresh log.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.functions.rows import fingerprint
from crewledger.plans.ledger.periods import collect_period_names
from crewledger.plans.ledger.snapshots import (
    PERIOD_ROW_KEY,
    filter_periods,
    with_row_key,
)
from crewledger.sources.workspace import to_local_relation

# The ledger columns required to compare movements.
MOVEMENT_COLUMNS = (
    "period_name",
    "assignment_id",
    "concat_key",
    "gl_actual_headcount_delta",
    "cause",
)

_DRIFT_CHECKS = {
    "missing_reversals": "NOT is_stored",
    "surplus_reversals": "NOT is_derived",
    "wrong_deltas": "is_stored AND is_derived AND NOT stored_delta <=> derived_delta",
    "wrong_causes": "is_stored AND is_derived AND NOT stored_cause <=> derived_cause",
}


def detect_movement_drift(stored: DataFrame, derived: DataFrame) -> DataFrame:
    """Count mismatches between ``stored`` and ``derived`` movements per non-empty period and set ``drifted``.

    ``delta_gap`` is the period's derived total delta minus its stored total. Periods are first compared by
    checksum, which avoids shuffling their rows. Only mismatched periods are then compared row by row.
    """
    period_summary = to_local_relation(_compare_periods(stored, derived))
    mismatched_periods = collect_period_names(period_summary.filter("differs"))
    zero_metrics = (
        *(f"0L AS {name}" for name in _DRIFT_CHECKS),
        "CAST(0 AS DECIMAL(22,4)) AS delta_gap",
    )
    return (
        _compare_rows(
            filter_periods(stored, mismatched_periods),
            filter_periods(derived, mismatched_periods),
        )
        .unionByName(
            period_summary.filter("NOT differs").selectExpr(
                "period_name", "ledger_rows", *zero_metrics
            )
        )
        .selectExpr("*", f"{' + '.join(_DRIFT_CHECKS)} > 0 AS drifted")
    )


def _compare_periods(stored: DataFrame, derived: DataFrame) -> DataFrame:
    """Return each period's stored row count and whether its checksum (the sum of 64-bit row hashes) ``differs``."""
    combined = stored.selectExpr(*MOVEMENT_COLUMNS, "1 AS sign").union(
        derived.selectExpr(*MOVEMENT_COLUMNS, "-1 AS sign")
    )
    return combined.groupBy("period_name").agg(
        F.expr("count_if(sign > 0) AS ledger_rows"),
        F.expr(
            f"sum(CAST({fingerprint(MOVEMENT_COLUMNS)} AS DECIMAL(19)) * sign) <> 0 AS differs"
        ),
    )


def _compare_rows(stored: DataFrame, derived: DataFrame) -> DataFrame:
    """Count row-level mismatches. Row keys are unique per period, so one aggregation aligns both sides without skew."""

    def project_side(df: DataFrame, side: str) -> DataFrame:
        value_exprs = (
            f"gl_actual_headcount_delta AS {side}_delta",
            f"xxhash64(cause) AS {side}_cause",
        )
        return with_row_key(df).selectExpr(
            *PERIOD_ROW_KEY, f"true AS is_{side}", *value_exprs
        )

    combined = project_side(stored, "stored").unionByName(
        project_side(derived, "derived"), allowMissingColumns=True
    )
    return (
        combined.groupBy(*PERIOD_ROW_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in combined.columns
                if name not in PERIOD_ROW_KEY
            )
        )
        .fillna(False, ["is_stored", "is_derived"])
        .groupBy("period_name")
        .agg(
            F.expr("count_if(is_stored) AS ledger_rows"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _DRIFT_CHECKS.items()
            ),
            F.expr(
                "CAST(sum(nvl(derived_delta, 0) - nvl(stored_delta, 0)) AS DECIMAL(22,4)) AS delta_gap"
            ),
        )
    )
