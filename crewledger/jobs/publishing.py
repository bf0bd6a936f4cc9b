"""Publish the compensation report as a catalog table with table and column comments."""

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructField, StructType

from crewledger.functions.text import text_sql
from crewledger.plans.compensation.descriptions import (
    COLUMN_DESCRIPTIONS,
    TABLE_DESCRIPTION,
)
from crewledger.plans.compensation.report import CompensationRun
from crewledger.sources.stores import (
    get_last_modified_ms,
    set_table_properties,
    get_table_location,
    get_table_properties,
)
from crewledger.sources.workspace import job_scratch

# Cap the number of version paths tracked per table, because catalogs limit the length of a table property.
MAX_VERSION_HISTORY = 12


def require_namespace(spark: SparkSession, namespace: str) -> None:
    """Raise ``ValueError`` if the namespace does not exist in the catalog."""
    if not spark.catalog.databaseExists(namespace):
        raise ValueError(
            f"There is no namespace {namespace}; named tables need a lasting catalog that has it"
        )


def validate_target_table(spark: SparkSession, table_name: str) -> None:
    """Raise ``ValueError`` if :func:`publish_table` cannot safely publish to ``table_name``."""
    if namespace := table_name.rpartition(".")[0]:
        require_namespace(spark, namespace)
    if (
        spark.catalog.tableExists(table_name)
        and spark.catalog.getTable(table_name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table_name} exists and is not an earlier publication; replacing it would destroy it"
        )


def publish_report(run: CompensationRun, table_name: str, base_path: str) -> None:
    """Publish a new run's report with table and column comments, then clean up its intermediate tables."""
    validate_target_table(run.tables.spark, table_name)
    with job_scratch(run.tables.spark):
        publish_table(
            run.report(),
            table_name,
            base_path,
            TABLE_DESCRIPTION,
            COLUMN_DESCRIPTIONS,
            run.rules.editions_kept,
        )


def publish_table(
    df: DataFrame,
    table_name: str,
    base_path: str,
    description: str,
    column_descriptions: Mapping[str, str],
    keep: int = 0,
) -> None:
    """Publish ``df`` as ``table_name`` with a comment on every column, replacing any previous version.

    Each version is written to its own subdirectory of ``base_path``, and the table location is switched atomically once
    the write completes. A failed run leaves the previous version in place, and active readers keep their files.

    All versions are retained by default. If ``keep`` is set (minimum 2), the table rotates through that many
    subdirectories, overwriting the oldest version that is not current. Nothing else in ``base_path`` is modified.
    """
    spark = df.sparkSession
    validate_target_table(spark, table_name)
    schema = add_column_comments(df.schema, column_descriptions)
    version_path = (
        _find_oldest_version(spark, table_name, base_path, keep)
        if keep
        else f"{base_path}/{uuid.uuid4().hex}"
    )
    if spark.catalog.tableExists(table_name):
        published_paths = [
            get_table_location(spark, table_name),
            *list_previous_versions(spark, table_name),
        ]
        retained_paths = [
            path
            for path in published_paths
            if path.rpartition("/")[2] != version_path.rpartition("/")[2]
        ]
        set_table_properties(
            spark, table_name, {"editions": retained_paths[:MAX_VERSION_HISTORY]}
        )
    df.to(schema).write.parquet(version_path, "overwrite" if keep else "error")
    set_table_location(spark, table_name, version_path, schema, description)


def list_previous_versions(spark: SparkSession, table_name: str) -> list[str]:
    """Return the paths of a table's intact previous versions since its last schema change, newest first."""
    history = get_table_properties(spark, table_name).get("editions", [])
    current_path = get_table_location(spark, table_name)
    return [
        path
        for path in history[
            history.index(current_path) + 1 if current_path in history else 0 :
        ]
        if get_last_modified_ms(spark, path)
    ]


def add_column_comments(
    schema: StructType, descriptions: Mapping[str, str]
) -> StructType:
    """Return the schema with a comment on every column."""
    return StructType(
        [
            StructField(f.name, f.dataType, metadata={"comment": descriptions[f.name]})
            for f in schema
        ]
    )


def set_table_location(
    spark: SparkSession,
    table_name: str,
    location: str,
    schema: StructType,
    description: str,
) -> None:
    """Point ``table_name`` at a fully written directory, creating the table if needed.

    An existing table is recreated only if its schema or comments have changed, and is restored if that fails.
    """
    if not spark.catalog.tableExists(table_name):
        spark.catalog.createTable(table_name, location, "parquet", schema, description)
        return

    previous_metadata = (
        spark.table(table_name).schema,
        spark.catalog.getTable(table_name).description,
    )
    if previous_metadata == (schema, description):
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {text_sql(location)}",
            args={"name": table_name},
        )
        spark.catalog.refreshTable(table_name)
        return
    previous_location = get_table_location(spark, table_name)
    spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": table_name})
    try:
        spark.catalog.createTable(table_name, location, "parquet", schema, description)
    except Exception:
        spark.catalog.createTable(
            table_name, previous_location, "parquet", *previous_metadata
        )
        raise


def profile_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return each column's position, type, description, non-null count (``filled_rows``) and, for decimals, sum."""
    df = spark.table(table_name)

    def build_profile_expr(position: int, field: StructField) -> str:
        total_expr = (
            f"sum({field.name})" if isinstance(field.dataType, DecimalType) else "NULL"
        )
        return f"""struct(
            '{field.name}' AS column_name,
            {position} AS column_position,
            '{field.dataType.simpleString()}' AS data_type,
            {text_sql(field.metadata.get("comment", ""))} AS description,
            count({field.name}) AS filled_rows,
            CAST({total_expr} AS DECIMAL(30,4)) AS control_total)"""

    profile_exprs = ", ".join(
        build_profile_expr(position, field)
        for position, field in enumerate(df.schema, start=1)
    )
    return df.selectExpr(f"array({profile_exprs}) AS entries").selectExpr(
        "inline(entries)"
    )


def _find_oldest_version(
    spark: SparkSession, table_name: str, base_path: str, keep: int
) -> str:
    if keep < 2:
        raise ValueError(
            "Keep two editions or more, so that the current one is never written over"
        )
    current_dir = (
        get_table_location(spark, table_name).rpartition("/")[2]
        if spark.catalog.tableExists(table_name)
        else None
    )
    prefix = re.sub(r"[^\w.]", "", table_name.lower())
    candidate_paths = (
        f"{base_path}/{prefix}-edition-{slot}"
        for slot in range(keep)
        if f"{prefix}-edition-{slot}" != current_dir
    )
    return min(candidate_paths, key=lambda path: get_last_modified_ms(spark, path))
