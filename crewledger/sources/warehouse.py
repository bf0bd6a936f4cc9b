"""A single interface to the source tables, regardless of where they are stored."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from crewledger.sources.schemas import SCHEMAS, validate_schema, get_expected_schema


class Warehouse:
    """Lazily opens and caches source tables by name, as in ``tables["payments"]``.

    Opening a table raises ``SchemaMismatchError`` if a declared column is missing or has the wrong type.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)
        self._locks: dict[str, Lock] = {}

    def __getitem__(self, table: str) -> DataFrame:
        with self._locks.setdefault(table, Lock()):
            return self._open_table(table)

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return self["lookups"].sparkSession

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Create a warehouse over ``<folder>/<table>.parquet`` paths, each a file or a folder of files."""
        return cls(
            lambda table: conform_to_schema(
                table, spark.read.parquet(f"{folder}/{table}.parquet")
            )
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Warehouse:
        """Create a warehouse over tables or views named ``<namespace>.<table>`` in any Spark catalog."""
        return cls(
            lambda table: conform_to_schema(table, spark.table(f"{namespace}.{table}"))
        )

    def check(self) -> None:
        """Open every table eagerly, so that a missing table or schema mismatch fails the job before any write."""
        for table in SCHEMAS:
            self._open_table(table)

    def with_named(self, spark: SparkSession, **names: str) -> Warehouse:
        """Return a copy of the warehouse with some tables overridden by catalog tables or views of any format."""
        return self.replacing(
            **{
                table: conform_to_schema(table, spark.table(name))
                for table, name in names.items()
            }
        )

    def replacing(self, **overrides: DataFrame) -> Warehouse:
        """Return a copy of the warehouse with some tables overridden by the given DataFrames."""
        return Warehouse(
            lambda table: overrides[table] if table in overrides else self[table]
        )


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Validate ``df`` against the schema of ``table`` and select the declared columns in order."""
    validate_schema(table, df.schema)
    return df.selectExpr(*get_expected_schema(table, df.schema).names)
