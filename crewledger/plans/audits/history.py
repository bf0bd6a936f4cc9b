"""Data quality checks for the assignment history, and its reconciliation against the snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.plans.compensation.people import exclude_ended_versions


def find_timeline_issues(assignments: DataFrame) -> DataFrame:
    """Find gaps, overlaps and inverted date ranges among each assignment's distinct versions.

    Uses a sweep line over the dates on which the number of valid versions changes. This avoids pairwise
    comparisons and bounds the window size by the number of calendar days.
    """
    versions = assignments.distinct().selectExpr(
        "assignment_id",
        "effective_start_date AS from_day",
        "effective_end_date AS to_day",
    )
    window_sql = "OVER (PARTITION BY assignment_id ORDER BY from_day)"
    gaps_and_overlaps = (
        versions.filter("from_day <= to_day")
        .selectExpr(
            "assignment_id",
            "stack(2, from_day, 1, to_day + 1, -1) AS (from_day, change)",
        )
        .groupBy("assignment_id", "from_day")
        .agg(F.expr("sum(change) AS change"))
        .selectExpr("*", f"sum(change) {window_sql} AS cover")
        .filter("least(cover, 2) <> least(cover - change, 2)")
        .selectExpr("*", f"lead(from_day) {window_sql} - 1 AS to_day")
        .filter("cover <> 1 AND to_day IS NOT NULL")
        .selectExpr(
            "assignment_id",
            "IF(cover = 0, 'gap', 'overlap') AS problem",
            "from_day",
            "to_day",
        )
    )
    return gaps_and_overlaps.unionByName(
        versions.filter("from_day > to_day")
        .distinct()
        .selectExpr("*", "'inverted' AS problem")
    )


def find_snapshot_mismatches(
    assignments: DataFrame, snapshots: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find, per snapshot date, assignments that are missing from one source or whose ``party_id`` does not match."""
    month_ends = (
        snapshots.select("mth_end_dt")
        .distinct()
        .agg(F.collect_list("mth_end_dt"))
        .scalar()
    )
    valid_month_ends_sql = "filter(month_ends, day -> day >= effective_start_date AND day <= effective_end_date)"
    history_rows = (
        exclude_ended_versions(assignments, rules)
        .withColumn("month_ends", month_ends)
        .selectExpr(
            "assignment_id",
            "party_id",
            f"explode({valid_month_ends_sql}) AS mth_end_dt",
            "false AS in_snapshot",
        )
    )
    snapshot_rows = snapshots.filter("assignment_id <> 0").selectExpr(
        "assignment_id", "party_id", "mth_end_dt", "true AS in_snapshot"
    )
    problem_sql = """CASE WHEN NOT bool_or(in_snapshot) THEN 'missing_in_snapshot'
                      WHEN NOT bool_or(in_history) THEN 'missing_in_history'
                      WHEN NOT bool_or(in_snapshot AND in_history AND party_id IS NOT NULL) THEN 'party_mismatch'
                 END AS problem"""
    return (
        history_rows.unionByName(snapshot_rows)
        .groupBy("mth_end_dt", "assignment_id", "party_id")
        .agg(
            F.expr("bool_or(in_snapshot) AS in_snapshot"),
            F.expr("bool_or(NOT in_snapshot) AS in_history"),
        )
        .groupBy("mth_end_dt", "assignment_id")
        .agg(F.expr(problem_sql))
        .filter("problem IS NOT NULL")
    )
