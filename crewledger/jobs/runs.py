"""Journal of a ledger's numbered runs, which also acts as a lease-based write lock.

A run acquires the lock by claiming the next run number before any read or write, and renews its lease with heartbeats.
No other run can start until it ends or its lease expires, e.g. after a node failure. A run that was only slow detects
that it has been superseded before its next write. Records are never deleted, so they also form the run history.
"""

import logging
import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import timedelta
from threading import Event, Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from crewledger.sources.stores import (
    create_folder_atomically,
    list_folder,
    get_last_modified_ms,
    path_exists,
    read_json,
    write_json,
)

logger = logging.getLogger(__name__)

DEFAULT_LEASE = timedelta(minutes=10)
RENEWALS_PER_LEASE = 10

SUCCEEDED = "succeeded"
FAILED = "failed"
RUNNING = "running"
ABANDONED = "abandoned"

_RUN_HISTORY_SCHEMA = "run int, action string, application string, periods array<string>, outcome string, error string"


class LedgerBusy(RuntimeError):
    """Raised when another run holds the ledger's write lock."""


class Run:
    """Journal records of one run. All but the heartbeat are write-once, so a crash cannot corrupt earlier records."""

    def __init__(self, spark: SparkSession, journal_path: str, number: int):
        self.number = number
        self.folder = f"{journal_path}/{number}"
        self._spark = spark
        self._successor = f"{journal_path}/{number + 1}"

    def record(self, name: str) -> dict:
        """Read the ``started``, ``writing`` or ``ended`` record, or return an empty dict if it does not exist."""
        return read_json(self._spark, f"{self.folder}/{name}.json")

    def note(self, name: str, **values: object) -> None:
        """Write a record."""
        write_json(self._spark, f"{self.folder}/{name}.json", values)

    def is_replaced(self) -> bool:
        """Return whether a later run has started."""
        return path_exists(self._spark, self._successor)

    def require_turn(self) -> None:
        """Raise :class:`LedgerBusy` if this run has lost the write lock."""
        if self.is_replaced():
            raise LedgerBusy(
                f"The lease of run {self.number} lapsed, and another run has taken over"
            )

    def announce(self, periods: Collection[str], *, reloading: bool) -> None:
        """Record the periods this run is about to overwrite, then check that it still holds the lock."""
        self.note("writing", periods=sorted(periods), reloading=reloading)
        self.require_turn()

    def unfinished_loads(self) -> set[str]:
        """Return the periods that this or an earlier run started reloading and that no run has completed since."""
        inherited_periods = set(self.record("started").get("unfinished", ()))
        writing_record = self.record("writing")
        reload_periods = (
            set(writing_record["periods"]) if writing_record.get("reloading") else set()
        )
        return (
            inherited_periods - reload_periods
            if self.record("ended").get("outcome") == SUCCEEDED
            else inherited_periods | reload_periods
        )


class RunJournal:
    """Journal of runs stored under ``path``. A run with no heartbeat for the ``lease`` duration can be superseded.

    Requires a file system with atomic directory renames, and clock skew well below the lease duration.
    """

    def __init__(
        self, spark: SparkSession, path: str, lease: timedelta = DEFAULT_LEASE
    ):
        self._spark = spark
        self._path = path
        self._lease = lease.total_seconds()

    @contextmanager
    def turn(self, action: str) -> Iterator[Run]:
        """Hold the write lock for a block and record its outcome. Fail fast with :class:`LedgerBusy` if it is held."""
        run, stop_event = self._claim(action), Event()
        heartbeat_thread = Thread(
            target=self._renew, args=(run, stop_event), daemon=True
        )
        heartbeat_thread.start()
        try:
            yield run
        except BaseException as error:
            # Record only the exception type: the message may quote a row with a name that must later be erased.
            run.note("ended", outcome=FAILED, error=type(error).__name__)
            raise
        else:
            run.note("ended", outcome=SUCCEEDED)
        finally:
            stop_event.set()
            heartbeat_thread.join()

    def history(self) -> DataFrame:
        """List runs in order with their ``action``, Spark ``application``, ``periods``, ``outcome`` and ``error``."""

        def to_row(run: Run) -> tuple:
            start_record = run.record("started")
            periods = run.record("writing").get("periods", [])
            outcome_fields = self._outcome(run), run.record("ended").get("error")
            return (
                run.number,
                start_record["action"],
                start_record["application"],
                periods,
                *outcome_fields,
            )

        return self._spark.createDataFrame(
            [to_row(self._run(number)) for number in self._numbers()],
            _RUN_HISTORY_SCHEMA,
        )

    def _claim(self, action: str) -> Run:
        last_run = self._run(max(self._numbers(), default=0))
        if last_run.number and self._outcome(last_run) == RUNNING:
            lock_holder = last_run.record("started")
            raise LedgerBusy(
                f"Run {last_run.number} ({lock_holder['action']}, {lock_holder['application']}) is still writing"
            )
        run = self._run(last_run.number + 1)
        start_record = {
            "action": action,
            "application": self._spark.sparkContext.applicationId,
            "lease_seconds": self._lease,
            "unfinished": sorted(last_run.unfinished_loads()),
        }

        def write_start_record(staging_path: str) -> None:
            write_json(self._spark, f"{staging_path}/started.json", start_record)

        if not create_folder_atomically(self._spark, run.folder, write_start_record):
            raise LedgerBusy(f"Another writer has just started run {run.number}")
        return run

    def _outcome(self, run: Run) -> str:
        if outcome := run.record("ended").get("outcome"):
            return outcome
        idle_seconds = (
            time.time() - get_last_modified_ms(self._spark, run.folder, ".json") / 1000
        )
        return (
            ABANDONED
            if idle_seconds > run.record("started")["lease_seconds"]
            or run.is_replaced()
            else RUNNING
        )

    def _renew(self, run: Run, stop_event: Event) -> None:
        while not stop_event.wait(self._lease / RENEWALS_PER_LEASE):
            try:
                run.note("alive")
            except Py4JJavaError:
                logger.warning(
                    "Run %d could not renew its lease, and will try again",
                    run.number,
                    exc_info=True,
                )

    def _run(self, number: int) -> Run:
        return Run(self._spark, self._path, number)

    def _numbers(self) -> list[int]:
        return sorted(
            int(name) for name in list_folder(self._spark, self._path) if name.isdigit()
        )
