"""Helpers for inspecting physical plans and execution metrics."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyarrow.dataset import dataset
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame


def get_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. Once ``df`` has been collected, this is the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_output_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the largest output row count of any node in its plan."""

    def iter_row_counts(node) -> Iterator[int]:
        if node.metrics().contains("numOutputRows"):
            yield node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_row_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_row_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(i))

    df.collect()
    return max(iter_row_counts(df._jdf.queryExecution().executedPlan()))


def get_shuffle_stats(df: DataFrame) -> list[tuple[str, int, int]]:
    """Execute ``df`` and return the schema, row count and partition count of each shuffle."""

    def iter_shuffles(node) -> Iterator[tuple[str, int, int]]:
        if node.nodeName() == "Exchange":
            yield node.schema().json(), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value(), node.numPartitions()
        elif node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffles(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_shuffles(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffles(node.children().apply(i))

    df.collect()
    return list(iter_shuffles(df._jdf.queryExecution().executedPlan()))


@contextmanager
def shuffling_fewer_than(most: int, column: str) -> Iterator[None]:
    """Assert that the block writes ``column`` and that those writes shuffle fewer than ``most`` rows containing it."""
    counts: list[int] = []
    original_write = DataFrame.write.fget

    def counting_write(df: DataFrame) -> DataFrameWriter:
        if column in df.columns:
            counts.append(
                sum(
                    count
                    for schema, count, _ in get_shuffle_stats(df)
                    if column in schema
                )
            )
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(counting_write))
        yield
    assert counts and sum(counts) < most, f"rows shuffled for each write: {counts}"


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the IDs of all Spark jobs the block started, on any of its threads."""
    job_ids: list[int] = []
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)


@contextmanager
def intermediate_sizes() -> Iterator[list[int]]:
    """Yield a list that records the row count of every DataFrame checkpointed or written inside the block."""
    row_counts: list[int] = []
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def counting_checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    def counting_write(writer: DataFrameWriter, path: str) -> None:
        original_parquet(writer, path)
        row_counts.append(dataset(path).count_rows())

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", counting_checkpoint)
        patch.setattr(DataFrameWriter, "parquet", counting_write)
        yield row_counts


@contextmanager
def intermediate_plans() -> Iterator[list[str]]:
    """Yield a list that records the plan of every DataFrame checkpointed or written inside the block."""
    plans: list[str] = []
    original_checkpoint = DataFrame.checkpoint
    original_write = DataFrame.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        patch.setattr(
            DataFrame, "write", property(lambda df: original_write(record_plan(df)))
        )
        yield plans
