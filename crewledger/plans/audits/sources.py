"""Completeness profiling for the source tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField

from crewledger.sources.schemas import SCHEMAS
from crewledger.sources.warehouse import Warehouse

# Whole-stage codegen only fuses an aggregate with its scan when it has fewer than 100 aggregation buffer fields.
COLUMNS_PER_SCAN = 25


def profile_source_columns(tables: Warehouse) -> DataFrame:
    """Count rows, nulls and blanks for each column of every source table. Each column is scanned once."""
    profiles = (
        _profile_columns(
            table_name,
            tables[table_name],
            schema.fields[start : start + COLUMNS_PER_SCAN],
        )
        for table_name, schema in SCHEMAS.items()
        for start in range(0, len(schema), COLUMNS_PER_SCAN)
    )
    return reduce(DataFrame.unionByName, profiles)


def _profile_columns(
    table_name: str, df: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    counts_sql = ", ".join(
        f"struct('{field.name}' AS column_name, count(*) AS row_count,"
        f" count_if({field.name} IS NULL) AS null_count, {_blank_count_sql(field)} AS blank_count)"
        for field in fields
    )
    return df.selectExpr(f"array({counts_sql}) AS counts").selectExpr(
        f"'{table_name}' AS table_name", "inline(counts)"
    )


def _blank_count_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"count_if(ltrim({field.name}) = '')"
    if isinstance(field.dataType, ArrayType):
        return f"count_if(array_size({field.name}) = 0)"
    return "0L"
