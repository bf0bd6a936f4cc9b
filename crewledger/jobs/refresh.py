"""Incrementally refresh a stored movement ledger.

All stale periods are computed in a single query plan and then logged in one atomic commit. A failure at
any point leaves the log unchanged, so the next run builds the same plan and retries it, including
successor periods. A run lists and reads only the partitions of its periods and their predecessors.

The source may be any table or view. Scratch tables contain no personal names and are dropped when the run ends.
Writers take a lock: if it is already held, a run raises :class:`~crewledger.jobs.runs.LedgerBusy` and changes nothing.
"""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.functions.dates import timestamp_ntz_literal
from crewledger.jobs.erasure import ErasureRegistry, find_erasure_candidates
from crewledger.jobs.loading import QUARANTINE_SCHEMA
from crewledger.jobs.refresh_log import RefreshLog
from crewledger.jobs.runs import Run, RunJournal
from crewledger.jobs.settings import (
    convert_causes,
    resolve_write_rules,
    load_stored_rules,
)
from crewledger.plans.ledger.drift import MOVEMENT_COLUMNS, detect_movement_drift
from crewledger.plans.ledger.movements import (
    ID_COLUMNS,
    LEDGER_SCHEMA,
    PROFILE_COLUMNS,
    Movements,
    reset_movements,
)
from crewledger.plans.ledger.periods import (
    load_months,
    collect_period_names,
    collect_present_periods,
    refresh_plan,
    validate_periods,
)
from crewledger.plans.ledger.snapshots import (
    IS_REVERSAL,
    SnapshotValidation,
    filter_periods,
)
from crewledger.sources.stores import PartitionedStore
from crewledger.sources.warehouse import Warehouse
from crewledger.sources.workspace import (
    compact_checkpoints,
    to_local_relation,
    job_scratch,
    run_concurrently,
)

logger = logging.getLogger(__name__)


class SourceChangedError(RuntimeError):
    """Raised when the source snapshots change while a refresh is reading them."""


class LedgerRefresh:
    """Refresh job for the ledger under ``root`` and its ``quarantine``, ``log``, ``runs`` and ``erased`` registry.

    Pass ``ledger`` or ``log`` to override the default under ``root``. The first run creates them and persists with
    the ledger the ``rules`` that must be consistent across periods; see :func:`resolve_write_rules`.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Warehouse,
        root: str,
        rules: Rules = DEFAULT_RULES,
        *,
        ledger: PartitionedStore | None = None,
        log: RefreshLog | None = None,
    ):
        self.tables = tables
        self.rules = rules
        self.months = load_months(tables["gl_periods"], rules)
        self.ledger = ledger or PartitionedStore(
            spark, f"{root}/ledger", LEDGER_SCHEMA, ["period_name"], wide=True
        )
        self.quarantine = PartitionedStore(
            spark, f"{root}/quarantine", QUARANTINE_SCHEMA, ["period_name"]
        )
        self.log = log or RefreshLog(spark, f"{root}/refresh_log")
        self.runs = RunJournal(spark, f"{root}/runs")
        pii_stores = {"ledger": self.ledger, "quarantine": self.quarantine}
        self.erased = ErasureRegistry(spark, f"{root}/erased_people", pii_stores)

    def refresh_stale(self, run_time: datetime) -> set[str]:
        """Refresh the periods that are stale according to their status and the log, and return their names.

        A period whose reload was interrupted is also stale, even if closed, because its rows may not match the log.
        """
        with self._run("refresh stale") as (run, rules):
            log_version = self.log.version()
            log_df = to_local_relation(self.log.read())
            stale_periods = collect_period_names(
                refresh_plan(self.months, log_df, run_time, self.rules)
            )
            stale_periods |= run.unfinished_loads() & collect_period_names(self.months)
            self._reload(
                run,
                rules,
                stale_periods,
                log_version,
                collect_period_names(log_df),
                run_time,
            )
        return stale_periods

    def refresh_all(self, run_time: datetime) -> None:
        """Refresh every accounting month that has snapshot rows, e.g. for an initial load."""
        self.refresh(
            collect_present_periods(self.tables["headcount_snapshots"], self.months),
            run_time,
        )

    def refresh(self, periods: Collection[str], run_time: datetime) -> None:
        """Reload the given periods from the source, regardless of status, and log them as loaded at ``run_time``."""
        validate_periods(
            periods, collect_period_names(self.months), "an accounting month"
        )
        with self._run("refresh") as (run, rules):
            self._reload(
                run,
                rules,
                periods,
                self.log.version(),
                collect_period_names(self.log.read()),
                run_time,
            )

    def recompute(self, periods: Collection[str]) -> None:
        """Recompute the movements of loaded periods from their stored rows, without reloading or updating the log.

        A period with no loaded predecessor is skipped and keeps its source values. If the rewrite of the other
        periods is interrupted, the next run of any kind completes it first.
        """
        validate_periods(periods, self._logged(), "a loaded period")
        with self._run("recompute") as (run, rules):
            self._recompute(run, rules, periods)

    def drift(self) -> DataFrame:
        """Report what :meth:`recompute` would change in each stored period; see :func:`detect_movement_drift`.

        This is a dry run that reads only the columns that determine movements.
        """
        logged_periods = self._logged()
        periods = self._with_predecessor(logged_periods, logged_periods)
        projected_df = self._stored_snapshots(periods).select(
            *ID_COLUMNS, *PROFILE_COLUMNS
        )
        rules = load_stored_rules(self.ledger, self.rules)
        with compact_checkpoints(self.ledger.spark):
            movements = self._compare(
                SnapshotValidation(projected_df, self.months), periods, logged_periods
            )
            recomputed_df = movements.entries(
                self.tables["position_statuses"], MOVEMENT_COLUMNS, rules
            )
        return detect_movement_drift(self.ledger.read(periods), recomputed_df)

    def recompute_drifted(self) -> set[str]:
        """Recompute only the periods flagged by :meth:`drift`, and return their names."""
        with self._run("recompute drifted") as (run, rules):
            drifted_periods = collect_period_names(self.drift().filter("drifted"))
            self._recompute(run, rules, drifted_periods)
        return drifted_periods

    def reword(self, *, labels: bool) -> None:
        """Convert all stored causes to labels or codes, and persist that choice for future runs."""
        with self.runs.turn("reword"):
            convert_causes(self.ledger, labels=labels)

    def erase_leavers(self, cutoff_date: date) -> None:
        """Erase the names and logins of people who left before ``cutoff_date`` from stored data and future reloads."""
        with self._run("erase") as (run, rules):
            leavers_df = find_erasure_candidates(
                self.ledger.read(), self.tables["assignments"], cutoff_date, rules
            )
            run.require_turn()
            self.erased.add(leavers_df)

    def rows(self) -> DataFrame:
        """Return the stored ledger joined with each period's ``loaded_at``."""
        return self.ledger.read().join(self.log.read(), "period_name", "left")

    def control_totals(self) -> DataFrame:
        """Return the ledger's row count, reversal count, headcount, delta and load time by period and cause."""
        return (
            self.rows()
            .groupBy("period_name", "cause")
            .agg(
                F.expr("count(*) AS ledger_rows"),
                F.expr(f"count_if({IS_REVERSAL}) AS reversal_rows"),
                F.expr("sum(actual_headcount) AS headcount"),
                F.expr("sum(gl_actual_headcount_delta) AS delta"),
                F.expr("max(loaded_at) AS loaded_at"),
            )
        )

    @contextmanager
    def _run(self, action: str) -> Iterator[tuple[Run, Rules]]:
        """Acquire the write lock, recover staged writes, resolve the rules and clean up scratch tables on exit."""
        with self.runs.turn(action) as run, job_scratch(self.ledger.spark):
            self.ledger.recover()
            self.quarantine.recover()
            yield run, resolve_write_rules(self.ledger, self.rules)

    def _reload(
        self,
        run: Run,
        rules: Rules,
        periods: Collection[str],
        log_version: int,
        logged_periods: set[str],
        run_time: datetime,
    ) -> None:
        if not periods:
            return
        logger.info("Refreshing %s", ", ".join(sorted(periods)))
        validation = SnapshotValidation(
            filter_periods(self.tables["headcount_snapshots"], periods), self.months
        )
        movements = self._compare(validation, periods, logged_periods)
        self.log.require_version(log_version)
        run.announce(periods, reloading=True)
        entries_df, _ = run_concurrently(
            self.ledger.spark,
            lambda: self._entries(movements, rules),
            lambda: self.quarantine.replace(
                self.erased.masked(validation.rejected(movements.conflicts)), periods
            ),
        )
        run.require_turn()
        self.ledger.replace(entries_df, periods)
        if not movements.explain_all_of(self.ledger.read(periods)):
            raise SourceChangedError(
                "The snapshots changed during the refresh, so it is not logged; run it again"
            )
        run.require_turn()
        loads_df = filter_periods(self.months, periods).select(
            "period_name", timestamp_ntz_literal(run_time).alias("loaded_at")
        )
        self.log.upsert(loads_df, log_version)

    def _recompute(self, run: Run, rules: Rules, periods: Collection[str]) -> None:
        logged_periods = self._logged()
        if periods := self._with_predecessor(periods, logged_periods):
            logger.info("Recomputing %s", ", ".join(sorted(periods)))
            movements = self._compare(
                SnapshotValidation(self._stored_snapshots(periods), self.months),
                periods,
                logged_periods,
            )
            entries_df = self._entries(movements, rules)
            run.announce(periods, reloading=False)
            self.ledger.rewrite(entries_df, periods)

    def _logged(self) -> set[str]:
        return collect_period_names(self.log.read()) & collect_period_names(self.months)

    def _with_predecessor(
        self, periods: Collection[str], logged_periods: set[str]
    ) -> set[str]:
        return collect_period_names(
            filter_periods(self.months, logged_periods), "next_period_name"
        ).intersection(periods)

    def _compare(
        self,
        validation: SnapshotValidation,
        periods: Collection[str],
        logged_periods: set[str],
    ) -> Movements:
        """Build the movements by comparing each period with its predecessor.

        Predecessors that are not being rebuilt are read from the ledger, as their source may have changed since loading.
        """
        stored_predecessors = (
            collect_period_names(
                filter_periods(self.months, periods), "prev_period_name"
            )
            & logged_periods
        ) - set(periods)
        return Movements(
            validation.plus(self._stored_snapshots(stored_predecessors)),
            (),
            periods,
            stored_predecessors.union(periods),
        )

    def _entries(self, movements: Movements, rules: Rules) -> DataFrame:
        return self.erased.masked(
            movements.entries(
                self.tables["position_statuses"], LEDGER_SCHEMA.names, rules
            )
        )

    def _stored_snapshots(self, periods: Collection[str]) -> DataFrame:
        return reset_movements(self.ledger.read(periods))
