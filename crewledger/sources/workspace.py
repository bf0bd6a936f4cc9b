"""Shared scratch storage that is accessible to every executor and survives executor loss.

A job that writes its results enters :func:`job_scratch`, which cleans up every intermediate table created within it, at
any call depth. Outside a job, intermediate tables are retained because a query's lazy result still reads them.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crewledger.sources.stores import get_file_system

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_JOB_FOLDER: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, initializing it if needed.

    Only local mode, where all tasks run on one machine, may fall back to a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir and not (
        current_dir and urlparse(configured_dir).path in current_dir
    ):
        context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="crewledger-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique folder path in shared storage."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[str]:
    """Write the block's checkpoints and scratch tables to a new folder that is deleted on exit, even on failure."""
    folder = new_scratch_path(spark, "job")
    token = _JOB_FOLDER.set(folder)
    try:
        yield folder
    finally:
        _JOB_FOLDER.reset(token)
        _remove_own(spark, folder)


@contextmanager
def compact_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Write the block's checkpoints as Parquet tables, as a job does; native checkpoints are many times larger.

    Outside a job they are retained, like any scratch table that a lazy result reads.
    """
    token = _JOB_FOLDER.set(_JOB_FOLDER.get() or get_shared_folder(spark))
    try:
        yield
    finally:
        _JOB_FOLDER.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files right after each write in the block, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently in the calling job's context and return their results.

    All steps finish before any exception is raised.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` in shared storage, for reuse or to truncate lineage.

    Spark controls the location and lifetime of native checkpoints, so a job uses a scratch table it can delete instead.
    """
    get_shared_folder(rows.sparkSession)
    return scratch_table(rows) if _JOB_FOLDER.get() else rows.checkpoint()


def scratch_table(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to shared storage with the given Parquet ``options`` and read them back.

    Loops use this instead of :func:`checkpoint`, which preserves the optimizer's size estimate. Each
    self-join squares that estimate, until computing it takes longer than the job itself.
    """
    return _write_and_read_back(
        rows, _scratch_path(rows.sparkSession, _JOB_FOLDER.get()), options
    )


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict]:
    """Return a :func:`checkpoint` of ``rows`` and the SQL aggregate ``metrics`` observed in the same Spark job."""
    observation = Observation()
    checkpoint_df = checkpoint(
        rows.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in metrics.items())
        )
    )
    return checkpoint_df, observation.get


def to_local_relation(rows: DataFrame) -> DataFrame:
    """Collect a small, calendar-sized table into a local relation, so that later uses need no scan or Spark job."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


class IterationCheckpoint:
    """A scratch table that retains only a loop's latest iteration. It is scoped to the job that created this object."""

    def __init__(self) -> None:
        self._job_folder = _JOB_FOLDER.get()
        self._latest: tuple[SparkSession, str] | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration, which may depend on the previous one, then delete the previous one."""
        path = _scratch_path(rows.sparkSession, self._job_folder)
        checkpoint_df = _write_and_read_back(rows, path)
        self.release()
        self._latest = rows.sparkSession, path
        return checkpoint_df

    def release(self) -> None:
        """Delete the latest checkpoint written by this object, if any."""
        if self._latest:
            _remove_own(*self._latest)
        self._latest = None


def _scratch_path(spark: SparkSession, job_folder: str | None) -> str:
    return f"{job_folder or get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def _remove_own(spark: SparkSession, folder: str) -> None:
    fs, path = get_file_system(spark, folder)
    fs.delete(path, True)


def _write_and_read_back(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
