"""Compute deltas, reversals and causes for any number of periods at once.

A period depends on the previous period's snapshot but not on its movements, so there is no loop over months.
Snapshots are scanned twice. The first scan validates them and checkpoints a narrow projection used to compare
rows; most rows do not change, so causes are computed only for those that do. The second scan reads the full
rows and joins them to the resulting annotations (deltas, causes and rejections) as the last step. Deduplication
reuses that join's shuffle, so full rows are shuffled at most once and are never checkpointed.

For large tables, a Bloom filter limits that join to rows that may have an annotation or a duplicate. A third scan
passes all other rows straight from the source to the output. Validation is split the same way, after a key-only
scan, so only rows that may have a duplicate key are compared in full.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewledger.config import DEFAULT_RULES, REVERSAL_TYPE, Rules
from crewledger.functions.rows import fingerprint
from crewledger.functions.text import is_in_strings
from crewledger.operators.joins import broadcast_if_small, skew_join
from crewledger.operators.sieves import (
    KeyBloomFilter,
    bloom_filter_join,
    should_use_bloom_filter,
)
from crewledger.plans.ledger.causes import (
    PERSON_PERIOD_KEY,
    STATUS_FLAGS,
    cause_label,
    classify_moves,
    compare_profiles,
    label_manual_loads,
    compute_replacement_flags,
    suffix_label,
)
from crewledger.plans.ledger.periods import (
    MONTH_COLUMNS,
    mark_comparable_periods,
    collect_period_names,
)
from crewledger.plans.ledger.snapshots import (
    IS_REVERSAL,
    KEY_CHECKSUM,
    PERIOD_ROW_KEY,
    ROW_KEY,
    SnapshotValidation,
    filter_periods,
    deduplicate_by_key,
    filter_accepted,
    with_row_key,
)
from crewledger.sources.schemas import DERIVED_FIELDS, HEADCOUNT_SNAPSHOTS, QUANTITY
from crewledger.sources.stores import handling_wide_rows
from crewledger.sources.warehouse import Warehouse
from crewledger.sources.workspace import (
    checkpoint,
    compact_checkpoints,
    checkpoint_with_metrics,
)

# Snapshot columns used to compute movements. All other columns are passed through.
ID_COLUMNS = ("period_name", "assignment_id", "concat_key", "party_id", "position_id")
PROFILE_COLUMNS = ("actual_headcount", "data_type", "bp_list", *STATUS_FLAGS)

# SQL expressions that override the removed row's values in its reversal.
_REVERSAL_VALUES = {"data_type": f"'{REVERSAL_TYPE}'", "actual_headcount": "0.0"}

# SQL expressions for compared rows that have no annotation.
_UNCHANGED_ROW_VALUES = {
    "cause": "NULL",
    "gl_actual_headcount_delta": "IF(actual_headcount IS NOT NULL, 0.0, NULL)",
}

# SQL expressions for rows that cannot be compared, used when the source supplies these columns.
_SUPPLIED_VALUES = {
    "cause": "nvl(trim(row.cause) || ' ' || flag, row.cause)",
    "gl_actual_headcount_delta": "row.gl_actual_headcount_delta",
}


class Movements:
    """Period-over-period comparison of accepted snapshot rows.

    Args:
        validation: The snapshot rows and their validation.
        carry: Additional snapshot columns, or aliased SQL expressions over them, to pass through.
        periods: The periods to compute movements for. Defaults to all periods that have rows.
        loaded_periods: The periods available as predecessors, even if empty. Defaults to ``periods``.
            A period whose predecessor is not loaded gets only the deltas and causes supplied by the source.

    Attributes:
        rows: The accepted rows, with the columns from :func:`mark_comparable_periods`.
        conflicts: The :data:`PERIOD_ROW_KEY` of rows rejected as conflicting duplicates.
    """

    def __init__(
        self,
        validation: SnapshotValidation,
        carry: Sequence[str] = (),
        periods: Collection[str] | None = None,
        loaded_periods: Collection[str] | None = None,
    ):
        self._screening = validation
        key_stats = validation.census()
        with handling_wide_rows(validation.snapshots.sparkSession):
            validated, metrics = checkpoint_with_metrics(
                validation.verdicts([*ID_COLUMNS, *PROFILE_COLUMNS, *carry], key_stats),
                keys="count(*)",
                checksum=KEY_CHECKSUM,
                repeats="count(IF(key_rows > 1, 1, NULL))",
                periods="collect_set(IF(alike, period_name, NULL))",
            )
        self._accepted = filter_accepted(validated)
        self._keys_changed = (
            key_stats is not None and key_stats.checksum != metrics["checksum"]
        )
        self._key_count = metrics["keys"]
        self._has_repeats = metrics["repeats"] > 0
        self._repeats = with_row_key(validated.filter("key_rows > 1")).select(
            *PERIOD_ROW_KEY
        )
        self.conflicts = with_row_key(validated.filter("NOT alike")).select(
            *PERIOD_ROW_KEY
        )
        self.months = validation.months
        self.periods = set(metrics["periods"] if periods is None else periods)
        self._calendar = mark_comparable_periods(
            self.months,
            self.periods,
            self.periods if loaded_periods is None else loaded_periods,
        )
        self.rows = self._accepted.join(self._calendar, "period_name", "left")

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        carry: Sequence[str] = (),
        rules: Rules = DEFAULT_RULES,
    ) -> Movements:
        """Build the movements for all snapshots in a warehouse."""
        return cls(SnapshotValidation.of_warehouse(warehouse, rules), carry)

    @cached_property
    def deltas(self) -> DataFrame:
        """All rows with their ``delta``, plus a next-period reversal for each removed row with non-zero headcount.

        An accepted key has at most one row per period, so window partitions are bounded by the calendar. Only the
        period number goes through the window's shuffle and sort; the other calendar columns are joined afterwards.
        """
        window_sql = f"OVER (PARTITION BY {', '.join(ROW_KEY)} ORDER BY period_nr)"
        prev_headcount = f"IF(lag(period_nr) {window_sql} = period_nr - 1, lag(actual_headcount) {window_sql}, NULL)"
        missing_in_next = f"lead(period_nr) {window_sql} IS DISTINCT FROM period_nr + 1"
        return (
            with_row_key(self.rows)
            .selectExpr(
                "*",
                f"{prev_headcount} AS headcount_before",
                f"{missing_in_next} AS vanishes",
            )
            .drop(*(name for name in self._calendar.columns if name != "period_nr"))
            .join(self._calendar, "period_nr", "left")
            .selectExpr(
                *self.rows.columns,
                *ROW_KEY,
                "IF(compared, actual_headcount - coalesce(headcount_before, 0), NULL) AS delta",
                "compared_next AND actual_headcount <> 0 AND vanishes AS reversed",
            )
            .selectExpr(
                "*",
                "explode(IF(reversed, array(false, true), array(false))) AS is_reversal",
            )
            .filter("is_reversal OR wanted")
            .withColumns(
                {
                    "source_period": F.col("period_name"),
                    "prev_period_name": F.expr(
                        "IF(is_reversal, period_name, prev_period_name)"
                    ),
                    "period_name": F.expr(
                        "IF(is_reversal, next_period_name, period_name)"
                    ),
                    "delta": F.expr("IF(is_reversal, -actual_headcount, delta)").cast(
                        QUANTITY
                    ),
                    **{
                        name: F.expr(f"IF(is_reversal, {sql}, {name})")
                        for name, sql in _REVERSAL_VALUES.items()
                    },
                }
            )
            .drop(
                "period_nr",
                "next_period_name",
                "wanted",
                "compared",
                "compared_next",
                "reversed",
            )
        )

    @cached_property
    def changes(self) -> DataFrame:
        """The non-zero :attr:`deltas`, without :data:`PROFILE_COLUMNS`. Checkpointed."""
        return checkpoint(
            self.deltas.filter("delta <> 0").drop(*PROFILE_COLUMNS, "concat_key")
        )

    @cached_property
    def moves(self) -> DataFrame:
        """One row per person and period with any change, even if ``net_delta`` is zero."""
        return (
            self.changes.filter("party_id IS NOT NULL")
            .groupBy(*PERSON_PERIOD_KEY, "prev_period_name")
            .agg(F.expr("sum(delta) AS net_delta"))
        )

    @cached_property
    def mover_rows(self) -> DataFrame:
        """The person's previous and current (``is_now``) rows for each movement, keyed by its period. Checkpointed."""
        lookup_keys = self.moves.selectExpr(
            "party_id",
            "net_delta",
            "period_name AS move_period",
            "stack(2, true, period_name, false, prev_period_name) AS (is_now, period_name)",
        )
        matched = bloom_filter_join(self._accepted, lookup_keys, PERSON_PERIOD_KEY)
        return checkpoint(
            matched.drop("period_name").withColumnRenamed("move_period", "period_name")
        )

    @cached_property
    def causes(self) -> DataFrame:
        """One row per movement: ``period_name``, ``party_id``, ``cause`` and ``net_delta``."""
        return classify_moves(compare_profiles(self.mover_rows))

    def suffixed_causes(self, position_statuses: DataFrame) -> DataFrame:
        """Return each movement's ``cause``, suffixed with ``new`` or ``replacement`` if a position status matches."""
        key_cols = ["period_name", "party_id", "assignment_id", "position_id"]
        positions = (
            self.mover_rows.filter("is_now")
            .select(key_cols)
            .union(self.changes.filter("is_reversal").select(key_cols))
        )
        flags = compute_replacement_flags(positions, self.months, position_statuses)
        flagged = self.causes.join(flags, list(PERSON_PERIOD_KEY), "left")
        return flagged.selectExpr(
            *PERSON_PERIOD_KEY, "concat_ws(' ', cause, flag) AS cause"
        )

    def entries(
        self,
        position_statuses: DataFrame,
        columns: Sequence[str],
        rules: Rules = DEFAULT_RULES,
    ) -> DataFrame:
        """Return the given ledger columns for every accepted row and reversal, with its delta and its person's cause.

        A reversal is a copy of a removed row with zero headcount, assigned to the first period it is missing from.
        """
        compared_periods = collect_period_names(self._calendar.filter("compared"))
        reversal_exprs = {
            name: name for name in ("period_name", *MONTH_COLUMNS)
        } | _REVERSAL_VALUES
        output_exprs = {
            "cause": "cause",
            "gl_actual_headcount_delta": "nvl(delta, IF(compared AND row.actual_headcount IS NOT NULL, 0.0, NULL))",
            **{
                name: f"IF(is_reversal, {sql}, row.{name})"
                for name, sql in reversal_exprs.items()
            },
        }
        supplied_cols = [
            name
            for name in DERIVED_FIELDS.names
            if name in self._screening.snapshots.columns
        ]
        for name in supplied_cols:
            output_exprs[name] = (
                f"IF(compared OR is_reversal, {output_exprs[name]}, {_SUPPLIED_VALUES[name]})"
            )
        source_cols = [
            name
            for name in self._screening.snapshots.columns
            if name in (*columns, "actual_headcount")
        ]

        with handling_wide_rows(self.rows.sparkSession):
            annotations = self._notes(
                position_statuses, rules, flag_openings="cause" in supplied_cols
            ).unionByName(
                self.conflicts.selectExpr(
                    *ROW_KEY, "period_name AS source_period", "true AS rejected"
                ),
                allowMissingColumns=True,
            )
            bloom_filter = None
            if should_use_bloom_filter(
                annotations.sparkSession, self._key_count * len(source_cols)
            ):
                annotations = checkpoint(annotations.drop("party_id"))
                bloom_filter = KeyBloomFilter(
                    self._repeats.union(annotations.select(*ROW_KEY, "source_period"))
                )
                annotations = annotations.hint("merge")
            elif not self._has_repeats:
                annotations = broadcast_if_small(annotations)
        candidates = self._screening.candidates(source_cols, bloom_filter)
        candidates = deduplicate_by_key(candidates) if self._has_repeats else candidates
        joined = (
            candidates.withColumnRenamed("period_name", "source_period")
            .join(annotations, [*ROW_KEY, "source_period"], "left")
            .filter("rejected IS NULL")
            .filter(is_in_strings("coalesce(period_name, source_period)", self.periods))
            .withColumn("compared", is_in_strings("source_period", compared_periods))
            .selectExpr(
                *(
                    f"{output_exprs.get(name, f'row.`{name}`')} AS `{name}`"
                    for name in columns
                )
            )
        )
        if bloom_filter is None:
            return joined
        unchanged_exprs = {
            name: f"IF(compared, {sql}, {name if name in supplied_cols else 'NULL'})"
            for name, sql in _UNCHANGED_ROW_VALUES.items()
        }
        return joined.union(
            bloom_filter.ruled_out(
                filter_periods(self._screening.weighed(source_cols), self.periods)
            )
            .withColumn("compared", is_in_strings("period_name", compared_periods))
            .selectExpr(
                *(
                    f"{unchanged_exprs.get(name, f'`{name}`')} AS `{name}`"
                    for name in columns
                )
            )
        )

    def explain_all_of(self, ledger: DataFrame) -> bool:
        """Check that stored :meth:`entries` match the compared rows, since the source may change between scans."""
        if self._keys_changed:
            return False
        checksum_cols = [*ID_COLUMNS, *PROFILE_COLUMNS]
        combined = (
            filter_periods(self._accepted, self.periods)
            .select(checksum_cols)
            .union(reset_movements(ledger).select(checksum_cols))
        )
        return not combined.selectExpr(
            f"bit_xor({fingerprint(checksum_cols)})"
        ).first()[0]

    def _notes(
        self, position_statuses: DataFrame, rules: Rules, flag_openings: bool
    ) -> DataFrame:
        """Build sparse annotations for changed rows, other rows of people with a movement, and reversed rows.

        With ``flag_openings``, also include rows in opening (not compared) periods whose person has a ``flag``.
        """
        reversed_rows = self.changes.filter("is_reversal").withColumn(
            "period_name", F.col("source_period")
        )
        current_rows = with_row_key(self.mover_rows.filter("is_now"))
        related_keys = current_rows.select(*PERIOD_ROW_KEY, "party_id").union(
            reversed_rows.select(*PERIOD_ROW_KEY, "party_id")
        )
        if flag_openings:
            opening_rows = with_row_key(
                self.rows.filter("wanted AND compared IS NOT TRUE")
            )
            flags = checkpoint(
                compute_replacement_flags(opening_rows, self.months, position_statuses)
            )
            related_keys = related_keys.union(
                skew_join(opening_rows, flags, PERSON_PERIOD_KEY, "left_semi").select(
                    related_keys.columns
                )
            )
        row_deltas = (
            related_keys.selectExpr(
                "*", "period_name AS source_period", "false AS is_reversal"
            )
            .unionByName(self.changes, allowMissingColumns=True)
            .groupBy(*PERIOD_ROW_KEY, "party_id", "source_period", "is_reversal")
            .agg(F.expr("max(delta) AS delta"))
        )
        person_causes = self.suffixed_causes(position_statuses)
        if flag_openings:
            flags = (
                flags.withColumn("flag", suffix_label("flag"))
                if rules.cause_labels
                else flags
            )
            person_causes = person_causes.unionByName(flags, allowMissingColumns=True)
        with_causes = skew_join(row_deltas, person_causes, PERSON_PERIOD_KEY, "left")
        with_months = with_causes.join(
            self.months.select("period_name", *MONTH_COLUMNS), "period_name", "left"
        )
        annotations = (
            label_manual_loads(with_months) if rules.label_manual_loads else with_months
        )
        return (
            annotations.withColumn("cause", cause_label("cause"))
            if rules.cause_labels
            else annotations
        )


def ledger_schema(snapshot_schema: StructType) -> StructType:
    """Return the snapshot schema with :data:`DERIVED_FIELDS` inserted after ``period_name``."""
    source_fields = [
        field for field in snapshot_schema if field.name not in DERIVED_FIELDS.names
    ]
    insert_at = source_fields.index(snapshot_schema["period_name"]) + 1
    return StructType(
        source_fields[:insert_at] + DERIVED_FIELDS.fields + source_fields[insert_at:]
    )


LEDGER_SCHEMA = ledger_schema(HEADCOUNT_SNAPSHOTS)


def movement_ledger(
    validation: SnapshotValidation,
    position_statuses: DataFrame,
    periods: Collection[str] | None = None,
    loaded_periods: Collection[str] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the ledger with all snapshot columns. See :class:`Movements` for ``periods`` and ``loaded_periods``."""
    columns = ledger_schema(validation.snapshots.schema).names
    with compact_checkpoints(validation.snapshots.sparkSession):
        return Movements(validation, (), periods, loaded_periods).entries(
            position_statuses, columns, rules
        )


def reset_movements(ledger: DataFrame) -> DataFrame:
    """Convert ledger rows back to snapshot rows by dropping reversals, causes and deltas."""
    return ledger.filter(f"NOT {IS_REVERSAL}").drop(*DERIVED_FIELDS.names)
