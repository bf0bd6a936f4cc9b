"""Effective-dated (SCD Type 2) history of the monthly snapshots, with one row per version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.functions.rows import fingerprint
from crewledger.functions.text import text_sql
from crewledger.operators.sieves import KeyBloomFilter
from crewledger.plans.ledger.periods import MONTH_COLUMNS
from crewledger.plans.ledger.snapshots import (
    PERIOD_ROW_KEY,
    ROW_KEY,
    SnapshotValidation,
    deduplicate_by_key,
)
from crewledger.sources.schemas import DERIVED_FIELDS
from crewledger.sources.workspace import checkpoint

UNTRACKED_COLUMNS = (
    "assignment_id",
    "concat_key",
    "period_name",
    *MONTH_COLUMNS,
    "insert_date",
    *DERIVED_FIELDS.names,
)


def build_version_history(validation: SnapshotValidation) -> DataFrame:
    """Build one row per row key and version, where a version spans consecutive periods with no tracked change.

    Each row has ``version_nr``, ``valid_from``, ``valid_to``, ``period_count``, the ``changed_columns``
    since the key's previous version, and all tracked columns. Versions are detected from fingerprints; only the
    first row of each is then shuffled and compared column by column. A key has at most one row per period.
    """
    tracked_columns = [
        name for name in validation.snapshots.columns if name not in UNTRACKED_COLUMNS
    ]
    key_window = f"OVER (PARTITION BY {', '.join(ROW_KEY)} ORDER BY period_nr)"
    is_same_version = f"lag(period_nr) {key_window} = period_nr - 1 AND lag(state) {key_window} = state"
    versions = checkpoint(
        validation.accepted(
            [*PERIOD_ROW_KEY, f"{fingerprint(tracked_columns)} AS state"]
        )
        .join(validation.months.select("period_name", "period_nr"), "period_name")
        .selectExpr("*", f"({is_same_version}) IS NOT TRUE AS begins")
        .selectExpr("*", f"int(count_if(begins) {key_window}) AS version_nr")
        .groupBy(*ROW_KEY, "version_nr")
        .agg(F.expr("min(period_nr) AS period_nr"), F.expr("max(period_nr) AS last_nr"))
        .join(
            validation.months.selectExpr(
                "period_nr", "period_name", "mth_start_dt AS valid_from"
            ),
            "period_nr",
        )
        .join(
            validation.months.selectExpr(
                "period_nr AS last_nr", "mth_end_dt AS valid_to"
            ),
            "last_nr",
        )
    )
    changed_column_exprs = (
        f"IF(row.`{name}` <=> before.`{name}`, NULL, {text_sql(name)})"
        for name in sorted(tracked_columns)
    )
    return (
        deduplicate_by_key(
            validation.candidates(
                tracked_columns, KeyBloomFilter(versions.select(*PERIOD_ROW_KEY))
            )
        )
        .join(versions.hint("merge"), list(PERIOD_ROW_KEY))
        .selectExpr("*", f"lag(row) {key_window} AS before")
        .selectExpr(
            "assignment_key AS assignment_id",
            "segment_key AS concat_key",
            "version_nr",
            "valid_from",
            "valid_to",
            "last_nr - period_nr + 1 AS period_count",
            f"IF(version_nr > 1, nullif(concat_ws(',', {', '.join(changed_column_exprs)}), ''), NULL) AS changed_columns",
            "row.*",
        )
    )
