"""Backfill total income into a store partitioned by run date."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.functions.dates import date_sql
from crewledger.plans.compensation.report import INCOME_COMPONENTS, CompensationRun
from crewledger.plans.compensation.windows import ReportCalendar
from crewledger.sources.schemas import DATE, INT, MONEY, TEXT, record
from crewledger.sources.stores import PartitionedStore
from crewledger.sources.warehouse import Warehouse
from crewledger.sources.workspace import job_scratch

logger = logging.getLogger(__name__)

INCOME_SCHEMA = record(
    run_date=DATE,
    login=TEXT,
    basis=TEXT,
    year_nr=INT,
    main_currency=TEXT,
    **dict.fromkeys(INCOME_COMPONENTS, MONEY),
    income=MONEY,
)


def get_income_store(spark: SparkSession, path: str) -> PartitionedStore:
    """Return the total income store, partitioned by run date."""
    return PartitionedStore(spark, path, INCOME_SCHEMA, ["run_date"])


def backfill_income(
    tables: Warehouse,
    store: PartitionedStore,
    run_dates: Iterable[date],
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Compute total income as of each run date and overwrite that date's partition.

    Each partition is committed separately, so a failure on one date leaves the other partitions unchanged.
    """
    for run_date in sorted(set(run_dates)):
        logger.info("Computing income as of %s", run_date)
        with job_scratch(store.spark):
            income = CompensationRun(
                tables, ReportCalendar.at(run_date, rules), rules
            ).total_income()
            store.replace(
                income.selectExpr("*", f"{date_sql(run_date)} AS run_date"), [run_date]
            )
