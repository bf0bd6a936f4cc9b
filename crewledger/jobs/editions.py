"""Diff and roll back the retained versions of a published table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crewledger.jobs.publishing import list_previous_versions, set_table_location
from crewledger.operators.differences import diff_by_key


def diff_table_versions(
    spark: SparkSession, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Compare the previous and current versions of ``table_name`` using :func:`diff_by_key`."""
    current_df = spark.table(table_name)
    return diff_by_key(
        spark.read.schema(current_df.schema).parquet(
            _get_previous_version(spark, table_name)
        ),
        current_df,
        keys,
    )


def roll_back_table(spark: SparkSession, table_name: str) -> None:
    """Atomically point the table at its previous version without copying data. Repeated calls roll back further.

    The rolled-back version's files are kept for in-flight readers, but it is excluded from later rollbacks and diffs.
    """
    description = spark.catalog.getTable(table_name).description
    set_table_location(
        spark,
        table_name,
        _get_previous_version(spark, table_name),
        spark.table(table_name).schema,
        description,
    )


def _get_previous_version(spark: SparkSession, table_name: str) -> str:
    if not (previous_versions := list_previous_versions(spark, table_name)):
        raise ValueError(f"No earlier edition of {table_name} is kept")
    return previous_versions[0]
