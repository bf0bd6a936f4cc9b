"""Tests for intermediate table ownership and cleanup, and for concurrent step execution."""

from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest

from crewledger.plans.steps import LockedCachedProperty
from crewledger.sources.workspace import (
    IterationCheckpoint,
    checkpoint,
    job_scratch,
    checkpoint_with_metrics,
    scratch_table,
    run_concurrently,
)
from tests.explaining import counted_jobs
from tests.sessions import leaving_no_scratch


def input_files_exist(df):
    return all(Path(urlparse(file).path).exists() for file in df.inputFiles())


def test_failed_job_cleans_up_tables_from_all_threads(spark):
    def make_tables():
        return [
            materialize(spark.range(3))
            for materialize in (
                checkpoint,
                scratch_table,
                IterationCheckpoint().advance,
            )
        ]

    with leaving_no_scratch(spark), pytest.raises(OSError), job_scratch(spark):
        assert [
            df.count()
            for thread_dfs in run_concurrently(spark, make_tables, make_tables)
            for df in thread_dfs
        ] == [3] * 6
        raise OSError("storage went away")


def test_nested_job_preserves_outer_scope_tables(spark):
    with leaving_no_scratch(spark), job_scratch(spark):
        outer_df = scratch_table(spark.range(1))
        iteration_checkpoint = IterationCheckpoint()
        with job_scratch(spark):
            inner_df = scratch_table(outer_df)
            result_df = iteration_checkpoint.advance(inner_df)
        assert (
            input_files_exist(outer_df)
            and input_files_exist(result_df)
            and not input_files_exist(inner_df)
        )


@pytest.mark.parametrize("size", [0, 10])
def test_checkpoint_metrics_trigger_no_extra_spark_job(spark, size):
    with counted_jobs(spark) as jobs:
        checkpointed_df, metrics = checkpoint_with_metrics(
            spark.range(10).filter(f"id < {size}"), rows="count(*)"
        )
    assert (metrics, checkpointed_df.count(), len(jobs)) == ({"rows": size}, size, 1)


def test_concurrent_branches_compute_shared_step_once(spark):
    class Pipeline:
        computed = 0

        @LockedCachedProperty
        def rows(self):
            self.computed += 1
            return spark.range(3).count()

    def run_branch():
        barrier.wait(timeout=30)
        return pipeline.rows

    pipeline, barrier = Pipeline(), Barrier(2)
    assert (run_concurrently(spark, run_branch, run_branch), pipeline.computed) == (
        [3, 3],
        1,
    )
