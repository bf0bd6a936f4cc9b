"""Streaming jobs for the payroll feed: ingestion, variable pay aggregation and late payment monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from crewledger.functions.dates import timestamp_ntz_literal, month_id
from crewledger.functions.money import cents
from crewledger.plans.compensation.report import CompensationRun
from crewledger.plans.compensation.variable_pay import (
    classify_payments,
    convert_payments,
    aggregate_payments,
)
from crewledger.sources.schemas import (
    DATE,
    INT,
    LONG,
    PAYMENTS,
    TEXT,
    extend_schema,
    record,
)
from crewledger.sources.workspace import scratch_table
from crewledger.streaming.batches import COMPACTION_INTERVAL, BatchStore
from crewledger.streaming.upserts import UpsertTable, latest_by_key

REQUIRED_COLUMNS = ("assignment_id", "payment_day_dt", "amount", "currency_id")


class PaymentIngestion:
    """Ingests deduplicated payments into ``stored``, incomplete ones into ``quarantine`` and counts into ``receipts``.

    Redelivered rows are deduplicated against the store, which is partitioned by month, because streaming
    state would have to retain every payment indefinitely. A duplicate has the same month and arrival time
    as its original, so only the matching partitions are listed and only the matching row groups are read.
    """

    def __init__(
        self, spark: SparkSession, root: str, compact_every: int = COMPACTION_INTERVAL
    ):
        stored_schema = extend_schema(PAYMENTS, mth_id=INT)
        quarantine_schema = extend_schema(stored_schema, arrival_mth_id=INT)
        receipt_schema = record(mth_id=INT, currency_id=TEXT, received_rows=LONG)
        self._root = root
        self.stored = BatchStore(
            spark, f"{root}/payments", stored_schema, "mth_id", compact_every
        )
        self.quarantine = BatchStore(
            spark,
            f"{root}/quarantine",
            quarantine_schema,
            "arrival_mth_id",
            compact_every,
        )
        self.receipts = UpsertTable(
            spark,
            f"{root}/receipts",
            receipt_schema,
            "0",
            _aggregate_receipts,
            compact_every,
        )

    def writer(self, payments: DataFrame) -> DataStreamWriter:
        """Return a stream writer that ingests a stream of payments."""
        return payments.writeStream.option(
            "checkpointLocation", f"{self._root}/checkpoint"
        ).foreachBatch(self.land)

    def land(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch."""
        df = batch_df.withColumn("mth_id", month_id("payment_day_dt"))
        is_complete = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)
        arrival_month = F.coalesce(month_id("insert_date"), F.lit(0))
        self.quarantine.begin(batch_id)
        self.quarantine.put(
            df.filter(f"NOT ({is_complete})").withColumn(
                "arrival_mth_id", arrival_month
            ),
            batch_id,
        )
        self.stored.begin(batch_id)
        self.stored.put(self._unseen(df.filter(is_complete), batch_id), batch_id)
        self.receipts.upsert(df.withColumn("received_rows", F.lit(1)), batch_id)

    def reconcile(self) -> DataFrame:
        """Return stored, duplicate and quarantined row counts and the stored amount per payment month and currency."""
        group_keys = ("mth_id", "currency_id")
        return (
            self.receipts.read()
            .unionByName(
                self.stored.read().select(*group_keys, "amount"),
                allowMissingColumns=True,
            )
            .unionByName(
                self.quarantine.read().selectExpr(*group_keys, "1 AS quarantined"),
                allowMissingColumns=True,
            )
            .groupBy(*group_keys)
            .agg(
                F.expr("count(amount) AS stored_rows"),
                F.expr(
                    "sum(received_rows) - count(amount) - count(quarantined) AS dropped_copies"
                ),
                F.expr("count(quarantined) AS quarantined_rows"),
                F.expr("coalesce(sum(amount), 0) AS stored_amount"),
            )
        )

    def _unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        months, min_ts, max_ts = df.selectExpr(
            "collect_set(mth_id)", "min(insert_date)", "max(insert_date)"
        ).first()
        if not months:
            return df
        existing_df = (
            self.stored.read(months)
            .filter(F.col("batch_id") < batch_id)
            .filter(
                F.col("insert_date").between(
                    timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
                )
            )
        )
        join_condition = " AND ".join(
            f"arrived.{name} <=> earlier.{name}" for name in PAYMENTS.names
        )
        return (
            df.distinct()
            .alias("arrived")
            .join(existing_df.alias("earlier"), F.expr(join_condition), "left_anti")
        )


class VariablePayTotals:
    """Aggregates variable pay per employee, month and category, in the employee's main currency.

    One total per employee and month is too much to hold in streaming state. Instead, each micro-batch
    adds its unrounded sums to the stored table, and totals are rounded only on read.
    """

    def __init__(
        self, spark: SparkSession, root: str, compact_every: int = COMPACTION_INTERVAL
    ):
        schema = record(
            login=TEXT, mth_id=INT, category=TEXT, amount=DecimalType(38, 10)
        )
        self._table = UpsertTable(
            spark, root, schema, "mth_id", _aggregate_amounts, compact_every
        )

    def read(self) -> DataFrame:
        """Return the current totals, rounded to cents."""
        return self._table.read().withColumn(
            "amount", F.expr(cents("coalesce(amount, 0)"))
        )

    def writer(self, payments: DataFrame, run: CompensationRun) -> DataStreamWriter:
        """Return a stream writer that sums payments using the run's owners, categories and rates as of this call."""
        owners = scratch_table(run.owners)

        def compute_totals(classified_df: DataFrame) -> DataFrame:
            monthly_df = aggregate_payments(
                classified_df, F.trunc("payment_day_dt", "MM")
            )
            converted_df = convert_payments(
                monthly_df, owners, run.rates, run.clock, run.rules
            )
            return _aggregate_amounts(
                converted_df.withColumn("mth_id", month_id("pay_date"))
            )

        return self._table.writer(
            classify_payments(payments, run.categories, run.clock, run.rules),
            compute_totals,
        )


class LatePaymentMonitor:
    """Tracks payment counts and delays per arrival week and element group in ``table``.

    The state holds one row per week and group, so no watermark is needed and the current week is included.
    """

    def __init__(
        self, spark: SparkSession, root: str, compact_every: int = COMPACTION_INTERVAL
    ):
        schema = record(
            week_start=DATE,
            element_group_name_ru=TEXT,
            payment_count=LONG,
            late_count=LONG,
            max_delay_days=INT,
        )
        keep_latest = latest_by_key(["week_start", "element_group_name_ru"])
        self.table = UpsertTable(
            spark, root, schema, "year(week_start)", keep_latest, compact_every
        )

    def writer(self, payments: DataFrame, grace_days: int = 7) -> DataStreamWriter:
        """Return a stream writer that counts payments arriving over ``grace_days`` after their payment day as late."""
        weekly_df = (
            payments.selectExpr("*", "date(insert_date) AS arrived_on")
            .selectExpr("*", "datediff(arrived_on, payment_day_dt) AS delay")
            .groupBy(
                F.expr("trunc(arrived_on, 'WEEK') AS week_start"),
                "element_group_name_ru",
            )
            .agg(
                F.expr("count(*) AS payment_count"),
                F.expr(f"count_if(delay > {grace_days}) AS late_count"),
                F.expr("max(delay) AS max_delay_days"),
            )
        )
        return self.table.writer(weekly_df)


def _aggregate_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("mth_id", "currency_id").agg(
        F.expr("sum(received_rows) AS received_rows")
    )


def _aggregate_amounts(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("login", "mth_id", "category").agg(
        F.expr("sum(amount) AS amount")
    )
