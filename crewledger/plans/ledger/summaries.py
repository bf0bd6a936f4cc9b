"""Ledger summaries for review and sign-off."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.plans.ledger.causes import PERSON_PERIOD_KEY, cause_label
from crewledger.plans.ledger.movements import ID_COLUMNS, Movements
from crewledger.plans.ledger.periods import MONTH_COLUMNS
from crewledger.plans.ledger.snapshots import (
    PERIOD_ROW_KEY,
    SnapshotValidation,
    filter_periods,
    filter_rows_known_at_load,
    with_row_key,
)
from crewledger.sources.schemas import DERIVED_FIELDS


def summarize_periods(snapshots: DataFrame, months: DataFrame) -> DataFrame:
    """Return each accounting month with its snapshot row count and whether the previous month has any rows."""
    counts = snapshots.groupBy("period_name").agg(F.expr("count(*) AS row_count"))
    return months.join(counts, "period_name", "left").selectExpr(
        "period_name",
        "prev_period_name",
        *MONTH_COLUMNS,
        "coalesce(row_count, 0) AS snapshot_rows",
        "lag(row_count) OVER (PARTITION BY period_set_name ORDER BY period_nr) IS NOT NULL AS comparable",
    )


def summarize_by_cause(movements: Movements, position_statuses: DataFrame) -> DataFrame:
    """Aggregate people moved and headcount gained and lost by period and cause, with the cause's label."""
    return (
        movements.changes.groupBy(*PERSON_PERIOD_KEY)
        .agg(
            F.expr("sum(greatest(delta, 0)) AS gained"),
            F.expr("sum(least(delta, 0)) AS lost"),
        )
        .join(movements.suffixed_causes(position_statuses), list(PERSON_PERIOD_KEY))
        .groupBy("period_name", "cause")
        .agg(
            cause_label("cause").alias("label"),
            F.expr("count(party_id) AS people"),
            F.expr("CAST(sum(gained) AS DECIMAL(22,4)) AS gained"),
            F.expr("CAST(sum(lost) AS DECIMAL(22,4)) AS lost"),
        )
    )


def find_restatements(
    validation: SnapshotValidation, position_statuses: DataFrame
) -> DataFrame:
    """Find the published ledger rows that loading late-arriving snapshot rows would add, remove or change."""
    old = Movements(
        SnapshotValidation(
            filter_rows_known_at_load(validation.snapshots, validation.months),
            validation.months,
        )
    )
    new = Movements(validation)

    def select_compared_values(movements: Movements, side: str) -> DataFrame:
        entries = movements.entries(
            position_statuses, [*ID_COLUMNS, "actual_headcount", *DERIVED_FIELDS.names]
        )
        values = "struct(actual_headcount AS headcount, gl_actual_headcount_delta AS delta, cause)"
        return with_row_key(filter_periods(entries, old.periods)).selectExpr(
            *PERIOD_ROW_KEY, f"{values} AS {side}"
        )

    return (
        select_compared_values(old, "old")
        .join(select_compared_values(new, "new"), list(PERIOD_ROW_KEY), "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "period_name",
            "assignment_key AS assignment_id",
            "segment_key AS concat_key",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in ("headcount", "delta", "cause")
                for side in ("old", "new")
            ),
        )
    )
