"""Streaming job that incrementally updates the movement ledger from snapshot rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.jobs.settings import resolve_write_rules
from crewledger.plans.ledger.movements import LEDGER_SCHEMA, movement_ledger
from crewledger.plans.ledger.periods import (
    UNKNOWN_PERIOD_PARTITION,
    period_partition_column,
    load_months,
    collect_period_names,
    collect_present_periods,
)
from crewledger.plans.ledger.snapshots import SnapshotValidation, filter_periods
from crewledger.sources.schemas import HEADCOUNT_SNAPSHOTS, TEXT, extend_schema
from crewledger.sources.stores import PartitionedStore
from crewledger.sources.warehouse import Warehouse
from crewledger.sources.workspace import job_scratch
from crewledger.streaming.batches import COMPACTION_INTERVAL, BatchStore


class StreamingLedger:
    """Maintains a ``ledger`` table that always equals the batch ledger over all rows in ``landed``.

    A late row can turn an accepted row into a conflict or undo a reversal, so rows are not updated in place.
    Instead, the periods in each micro-batch and their following periods are recomputed from all their landed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Warehouse,
        root: str,
        rules: Rules = DEFAULT_RULES,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self._tables = tables
        self._root = root
        self._rules = rules
        landed_schema = extend_schema(HEADCOUNT_SNAPSHOTS, filed_under=TEXT)
        self.landed = BatchStore(
            spark,
            f"{root}/landed",
            landed_schema,
            "filed_under",
            compact_every,
            wide=True,
        )
        self.ledger = PartitionedStore(
            spark, f"{root}/ledger", LEDGER_SCHEMA, ["period_name"], wide=True
        )

    def writer(self, snapshots: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the ledger from a stream of snapshot rows."""
        return snapshots.writeStream.option(
            "checkpointLocation", f"{self._root}/checkpoint"
        ).foreachBatch(self.absorb)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store one micro-batch and recompute the affected ledger periods."""
        months = load_months(self._tables["gl_periods"], self._rules)
        self.landed.begin(batch_id)
        self.landed.put(
            batch_df.select("*", period_partition_column(months)),
            batch_id,
            rebalance=False,
        )
        if not (batch_periods := collect_present_periods(batch_df, months)):
            return
        affected_periods = batch_periods | collect_period_names(
            filter_periods(months, batch_periods), "next_period_name"
        )
        input_periods = affected_periods | collect_period_names(
            filter_periods(months, affected_periods), "prev_period_name"
        )
        # Rows that arrived before their month was added to the calendar are in the unknown-period partition.
        landed_df = filter_periods(
            self.landed.read({*input_periods, UNKNOWN_PERIOD_PARTITION}), input_periods
        )
        validation = SnapshotValidation(
            landed_df.drop("filed_under", "batch_id"), months
        )
        rules = resolve_write_rules(self.ledger, self._rules)
        with job_scratch(self.ledger.spark):
            self.ledger.replace(
                movement_ledger(
                    validation, self._tables["position_statuses"], rules=rules
                ),
                affected_periods,
            )
