"""Validation and deduplication of snapshot rows, so each accepted row joins to at most one in the previous month."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, REVERSAL_TYPE, Rules
from crewledger.functions.rows import fingerprint, pack_struct, quote_columns
from crewledger.functions.text import is_in_strings, text_sql
from crewledger.operators.joins import broadcast_if_small, skew_join
from crewledger.operators.sieves import KeyBloomFilter, should_use_bloom_filter
from crewledger.plans.ledger.periods import (
    load_months,
    collect_period_names,
    get_recorded_loads,
)
from crewledger.sources.stores import handling_wide_rows
from crewledger.sources.warehouse import Warehouse
from crewledger.sources.workspace import checkpoint, checkpoint_with_metrics

ROW_KEY = ("assignment_key", "segment_key")
PERIOD_ROW_KEY = (*ROW_KEY, "period_name")
IS_REVERSAL = f"data_type <=> '{REVERSAL_TYPE}'"
REJECT_REASONS = ("unknown_period", "reversal_input", "repeated_key")

_KEY_DIGEST = (
    "xxhash64(coalesce(assignment_id, 0), coalesce(concat_key, ' '), period_name)"
)
_KEY_VALIDATION_AGGREGATES = (
    "count(*) AS key_rows",
    "min(digest) = max(digest) AS alike",
)

# Recomputes the key scan's checksum from the validation results. The two match if both read the same keys.
KEY_CHECKSUM = f"coalesce(sum(key_rows * shiftright({_KEY_DIGEST}, 32)), 0)"


def filter_periods(df: DataFrame, periods: Collection[str]) -> DataFrame:
    """Filter to the given periods. If the store is partitioned by period, other partitions are pruned."""
    return df.filter(is_in_strings("period_name", periods))


def with_row_key(df: DataFrame) -> DataFrame:
    """Add :data:`ROW_KEY`. As in manual entries, a missing assignment is 0 and missing segments are a single space."""
    return df.selectExpr(
        "*",
        "coalesce(assignment_id, 0) AS assignment_key",
        "coalesce(concat_key, ' ') AS segment_key",
    )


def deduplicate_by_key(candidates: DataFrame) -> DataFrame:
    """Keep one row of :meth:`SnapshotValidation.candidates` per period and row key.

    All rows of an accepted key are identical, so any of them can be kept. Partial aggregation reduces hot keys
    before the shuffle, and a subsequent join on the same keys needs no further shuffle.
    """
    return candidates.groupBy(*PERIOD_ROW_KEY).agg(F.expr("first(row) AS row"))


def filter_rows_known_at_load(df: DataFrame, months: DataFrame) -> DataFrame:
    """Keep the rows that had arrived in the source by the time their period was last loaded."""
    map_entries = (
        f"{text_sql(period)}, TIMESTAMP_NTZ '{load_time}'"
        for period, load_time in get_recorded_loads(months).collect()
    )
    loaded_at = f"CAST(map({', '.join(map_entries)}) AS MAP<STRING, TIMESTAMP_NTZ>)[period_name]"
    return df.filter(f"insert_date <= {loaded_at}")


def filter_accepted(validation_results: DataFrame) -> DataFrame:
    """Keep the accepted rows of :meth:`SnapshotValidation.verdicts` and drop the validation columns."""
    return validation_results.filter("alike").drop("key_rows", "alike")


@dataclass(frozen=True)
class KeyScanResult:
    """Result of a key-only scan for duplicates.

    Attributes:
        repeats: Bloom filter matching every row whose key is duplicated within its period, with few false positives.
        checksum: Checksum over the keys of all rows, to compare with :data:`KEY_CHECKSUM`.
    """

    repeats: KeyBloomFilter
    checksum: int


@dataclass(frozen=True)
class SnapshotValidation:
    """Splits snapshot rows into accepted and rejected rows.

    Exact duplicates count once. A row is rejected if its period is not an accounting month, if it is
    itself a reversal, or if a different row in its period has the same row key. Rows are compared by a
    fingerprint of all columns, so only the requested columns of a wide row are shuffled.
    Validation depends only on row content, so the source can be any table or view and is never copied.

    Attributes:
        snapshots: The rows to validate.
        months: The accounting calendar, from :func:`load_months`.
        trusted: Previously accepted rows from other periods, if any.
    """

    snapshots: DataFrame
    months: DataFrame
    trusted: DataFrame | None = None

    @classmethod
    def of_warehouse(
        cls, tables: Warehouse, rules: Rules = DEFAULT_RULES
    ) -> SnapshotValidation:
        """Create a validation over all snapshots in a warehouse."""
        return cls(
            tables["headcount_snapshots"], load_months(tables["gl_periods"], rules)
        )

    def plus(self, accepted: DataFrame) -> SnapshotValidation:
        """Return a copy that includes previously accepted rows from other periods."""
        return replace(self, trusted=accepted)

    def census(self) -> KeyScanResult | None:
        """Scan for possible duplicate keys, or return ``None`` if the input is too small to justify the scan.

        Only a hash of each key is shuffled. Hash collisions cause false positives, which are resolved later.
        """
        if not should_use_bloom_filter(
            self.snapshots.sparkSession,
            self.snapshots.count() * len(self.snapshots.columns),
        ):
            return None
        key_counts = self._sound.groupBy("key_digest").agg(
            F.expr("count(*) AS key_rows")
        )
        # Hashes that occur only once are aggregated into a single row with a null hash.
        partial_checksums = key_counts.groupBy(
            F.expr("IF(key_rows > 1, key_digest, NULL) AS repeated")
        ).agg(F.expr("sum(key_rows * shiftright(key_digest, 32)) AS share"))
        with handling_wide_rows(partial_checksums.sparkSession):
            checkpointed, metrics = checkpoint_with_metrics(
                partial_checksums, checksum="coalesce(sum(share), 0)"
            )
        return KeyScanResult(
            KeyBloomFilter(checkpointed.selectExpr("repeated AS key_digest").dropna()),
            metrics["checksum"],
        )

    def verdicts(
        self, columns: Sequence[str], key_scan: KeyScanResult | None = None
    ) -> DataFrame:
        """Return one row per period and row key, with the given columns or aliased SQL expressions.

        ``key_rows`` is the key's row count in the snapshots, and ``alike`` is true if those rows are identical.
        Partial aggregation reduces hot keys before the shuffle, and fingerprints are compared only within a key.
        Given a ``key_scan`` from :meth:`census`, almost all rows with a unique key skip fingerprinting and the shuffle.
        """
        digest = f"{fingerprint(self.snapshots.columns)} AS digest"
        results = (
            self._in_doubt(key_scan)
            .selectExpr(*PERIOD_ROW_KEY, digest, f"{pack_struct(columns)} AS row")
            .groupBy(*PERIOD_ROW_KEY)
            .agg(*map(F.expr, ("first(row) AS row", *_KEY_VALIDATION_AGGREGATES)))
            .select("row.*", "key_rows", "alike")
        )
        if key_scan:
            results = results.union(
                key_scan.repeats.ruled_out(self._sound).selectExpr(
                    *columns, "1L", "true"
                )
            )
        return self._with_trusted(results, [*columns, "0L", "true"])

    def accepted(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the accepted rows with the given columns or aliased SQL expressions (all columns by default)."""
        return filter_accepted(
            self.verdicts(
                columns or quote_columns(self.snapshots.columns), self.census()
            )
        )

    def weighed(self, columns: Sequence[str]) -> DataFrame:
        """Return every row that :meth:`verdicts` evaluates, with :data:`PERIOD_ROW_KEY` and the given columns."""
        selected_columns = quote_columns(
            list(dict.fromkeys([*PERIOD_ROW_KEY, *columns]))
        )
        return self._with_trusted(
            self._judged.filter("own_fault IS NULL").selectExpr(*selected_columns),
            selected_columns,
        )

    def candidates(
        self, columns: Sequence[str], bloom_filter: KeyBloomFilter | None = None
    ) -> DataFrame:
        """Return the :meth:`weighed` rows, optionally Bloom-filtered, as :data:`PERIOD_ROW_KEY` and a ``row`` struct.

        The struct goes through a generator to block predicate pushdown on its fields. A predicate pushed into a view
        would reference every column, and the optimizer would infer a constraint for each combination of their aliases.
        """
        df = (
            bloom_filter.passing(self.weighed(columns))
            if bloom_filter
            else self.weighed(columns)
        )
        return df.selectExpr(
            *PERIOD_ROW_KEY,
            f"explode(array({pack_struct(quote_columns(columns))})) AS row",
        )

    def rejected(self, conflicts: DataFrame | None = None) -> DataFrame:
        """Return each distinct rejected row with its ``reject_reason`` and number of ``copies``.

        If the keys with conflicting rows are already known, pass them as ``conflicts`` to save a scan.
        """
        conflicts = (
            self.verdicts(PERIOD_ROW_KEY).filter("NOT alike")
            if conflicts is None
            else conflicts
        )
        conflict_reasons = broadcast_if_small(
            conflicts.selectExpr(*PERIOD_ROW_KEY, "'repeated_key' AS shared_fault")
        )
        return (
            skew_join(self._judged, conflict_reasons, PERIOD_ROW_KEY, "left")
            .withColumn("reject_reason", F.expr("coalesce(own_fault, shared_fault)"))
            .filter("reject_reason IS NOT NULL")
            .groupBy(*quote_columns(self.snapshots.columns), "reject_reason")
            .agg(F.expr("count(*) AS copies"))
        )

    def repeats(self) -> DataFrame:
        """Return a checkpoint of each duplicated :data:`PERIOD_ROW_KEY`, with ``shared_fault`` set if its rows differ."""
        digest = f"{fingerprint(self.snapshots.columns)} AS digest"
        key_stats = (
            self._in_doubt(self.census())
            .selectExpr(*PERIOD_ROW_KEY, digest)
            .groupBy(*PERIOD_ROW_KEY)
            .agg(*map(F.expr, _KEY_VALIDATION_AGGREGATES))
        )
        conflict_reason = "IF(alike, NULL, 'repeated_key') AS shared_fault"
        with handling_wide_rows(key_stats.sparkSession):
            return checkpoint(
                key_stats.filter("key_rows > 1").selectExpr(
                    *PERIOD_ROW_KEY, conflict_reason
                )
            )

    def accepted_in_place(self, duplicate_keys: DataFrame) -> DataFrame:
        """Return all columns of the :meth:`accepted` rows, given the duplicate keys from :meth:`repeats`.

        Only rows with those keys and a few Bloom filter false positives are shuffled.
        """
        bloom_filter = KeyBloomFilter(duplicate_keys.select(*PERIOD_ROW_KEY))
        columns = self.snapshots.columns
        deduplicated = deduplicate_by_key(self.candidates(columns, bloom_filter)).join(
            duplicate_keys.hint("merge"), [*PERIOD_ROW_KEY], "left"
        )
        unique_rows = bloom_filter.ruled_out(self.weighed(columns)).selectExpr(
            *quote_columns(columns)
        )
        return unique_rows.union(
            deduplicated.filter("shared_fault IS NULL").select("row.*")
        )

    def _with_trusted(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        if self.trusted is None:
            return df
        missing_columns = (
            f"NULL AS `{name}`"
            for name in self.snapshots.columns
            if name not in self.trusted.columns
        )
        return df.union(
            with_row_key(self.trusted)
            .selectExpr("*", *missing_columns)
            .selectExpr(*columns)
        )

    def _in_doubt(self, key_scan: KeyScanResult | None) -> DataFrame:
        return key_scan.repeats.passing(self._sound) if key_scan else self._sound

    @cached_property
    def _sound(self) -> DataFrame:
        """Rows that pass the row-level checks, with a ``key_digest`` hash of their period and row key."""
        return self._judged.filter("own_fault IS NULL").selectExpr(
            "*", f"{_KEY_DIGEST} AS key_digest"
        )

    @cached_property
    def _judged(self) -> DataFrame:
        """All snapshot rows, with any row-level reject reason in ``own_fault``."""
        is_known_period = is_in_strings(
            "period_name", collect_period_names(self.months)
        )
        reject_reason = F.when(
            is_known_period, F.when(F.expr(IS_REVERSAL), "reversal_input")
        ).otherwise("unknown_period")
        return with_row_key(self.snapshots).withColumn("own_fault", reject_reason)
