"""Nightly batch that reads source tables from one catalog namespace and writes result tables to another."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.jobs.publishing import (
    validate_target_table,
    publish_report,
    require_namespace,
)
from crewledger.jobs.refresh import LedgerRefresh
from crewledger.jobs.refresh_log import CatalogRefreshLog
from crewledger.plans.compensation.report import CompensationRun
from crewledger.plans.compensation.windows import ReportCalendar
from crewledger.plans.ledger.movements import LEDGER_SCHEMA
from crewledger.sources.stores import CatalogStore
from crewledger.sources.warehouse import Warehouse


def create_catalog_refresh_job(
    spark: SparkSession, tables: Warehouse, target: str, rules: Rules = DEFAULT_RULES
) -> LedgerRefresh:
    """Create the refresh job for the ``ledger`` and ``refresh_log`` tables in the ``target`` namespace."""
    validate_target_table(spark, f"{target}.refresh_log")
    storage_path = _get_storage_path(spark, target)
    ledger = CatalogStore.open(
        spark, f"{target}.ledger", LEDGER_SCHEMA, "period_name", wide=True
    )
    log = CatalogRefreshLog(
        spark, f"{target}.refresh_log", f"{storage_path}/refresh_log"
    )
    return LedgerRefresh(spark, tables, storage_path, rules, ledger=ledger, log=log)


def _get_storage_path(spark: SparkSession, namespace: str) -> str:
    return f"{spark.catalog.getDatabase(namespace).locationUri}/crewledger"


class NightlyRun:
    """Maintain the ``ledger``, ``refresh_log`` and ``report`` tables in ``target`` from the tables in ``source``.

    The constructor fails on a missing namespace, source table or column, before anything is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        rules: Rules = DEFAULT_RULES,
    ):
        require_namespace(spark, source)
        tables = Warehouse.from_catalog(spark, source)
        tables.check()
        validate_target_table(spark, f"{target}.report")
        self._spark = spark
        self._target = target
        self.refresh = create_catalog_refresh_job(spark, tables, target, rules)

    def run(self, run_time: datetime) -> None:
        """Refresh and log the stale periods, then publish the report. On failure, the previous report is kept."""
        self.refresh.refresh_stale(run_time)
        tables = self.refresh.tables
        rules = self.refresh.rules
        run = CompensationRun(tables, ReportCalendar.at(run_time.date(), rules), rules)
        publish_report(
            run,
            f"{self._target}.report",
            f"{_get_storage_path(self._spark, self._target)}/report",
        )

    def control_totals(self) -> DataFrame:
        """Return control totals for the output tables: deltas by period and cause, load times, income by currency."""

        def aggregate_table(
            table_name: str, group_keys: list[str], total_expr: str
        ) -> DataFrame:
            grouped = self._spark.table(f"{self._target}.{table_name}").groupBy(
                F.lit(table_name).alias("table_name"), *group_keys
            )
            return grouped.agg(
                F.expr("count(*) AS row_count"),
                F.expr(f"CAST({total_expr} AS DECIMAL(30,4)) AS total"),
            )

        table_totals = (
            aggregate_table(
                "ledger", ["period_name", "cause"], "sum(gl_actual_headcount_delta)"
            ),
            aggregate_table("refresh_log", ["period_name", "loaded_at"], "NULL"),
            aggregate_table("report", ["main_asg_currency"], "sum(income_eff_sum_1)"),
        )
        totals_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            table_totals,
        )
        return totals_df.select(
            "table_name",
            "period_name",
            "cause",
            "main_asg_currency",
            "row_count",
            "total",
            "loaded_at",
        )
