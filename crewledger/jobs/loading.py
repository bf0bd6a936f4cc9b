"""Load validated snapshots into a store partitioned by accounting period."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.jobs.erasure import ErasureRegistry
from crewledger.plans.ledger.periods import (
    UNKNOWN_PERIOD_PARTITION,
    period_partition_column,
    collect_period_names,
    collect_present_periods,
    validate_periods,
)
from crewledger.plans.ledger.snapshots import (
    REJECT_REASONS,
    SnapshotValidation,
    filter_periods,
)
from crewledger.sources.schemas import HEADCOUNT_SNAPSHOTS, LONG, TEXT, extend_schema
from crewledger.sources.stores import PartitionedStore
from crewledger.sources.workspace import job_scratch

QUARANTINE_SCHEMA = extend_schema(HEADCOUNT_SNAPSHOTS, reject_reason=TEXT, copies=LONG)


class SnapshotStore:
    """Store each period's valid rows in ``accepted`` and its rejected rows, with a reason, in ``quarantine``.

    Rows whose period is not an accounting month share one quarantine partition, regardless of their period name.
    People in the ``erased`` registry are masked in both tables, even if the source still contains their names.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.accepted = PartitionedStore(
            spark, f"{root}/snapshots", HEADCOUNT_SNAPSHOTS, ["period_name"], wide=True
        )
        partitioned_schema = extend_schema(QUARANTINE_SCHEMA, filed_under=TEXT)
        self.quarantine = PartitionedStore(
            spark, f"{root}/quarantine", partitioned_schema, ["filed_under"]
        )
        pii_stores = {"snapshots": self.accepted, "quarantine": self.quarantine}
        self.erased = ErasureRegistry(spark, f"{root}/erased_people", pii_stores)

    def load(
        self,
        snapshots_df: DataFrame,
        months_df: DataFrame,
        periods: Collection[str] | None = None,
    ) -> None:
        """Overwrite the partitions of the given accounting months, or by default of all periods in the source.

        A requested period with no source rows ends up empty. The source may be any table or view. It is read in
        place, and scratch data is cleaned up afterwards.
        """
        if periods is None:
            periods = collect_present_periods(snapshots_df, months_df)
            validation = SnapshotValidation(snapshots_df, months_df)
            quarantine_partitions = {*periods, UNKNOWN_PERIOD_PARTITION}
        else:
            validate_periods(
                periods, collect_period_names(months_df), "an accounting month"
            )
            validation = SnapshotValidation(
                filter_periods(snapshots_df, periods), months_df
            )
            quarantine_partitions = periods
        with job_scratch(snapshots_df.sparkSession):
            self.accepted.recover()
            self.quarantine.recover()
            duplicates_df = validation.repeats()
            rejected_df = self.erased.masked(
                validation.rejected(duplicates_df.filter("shared_fault IS NOT NULL"))
            )
            self.quarantine.replace(
                rejected_df.select("*", period_partition_column(months_df)),
                quarantine_partitions,
            )
            self.accepted.replace(
                self.erased.masked(validation.accepted_in_place(duplicates_df)), periods
            )

    def erase(self, people_df: DataFrame) -> None:
        """Erase the name and login of each ``party_id`` from stored data and future loads. Other values are unchanged.

        Validation runs before masking, so two rows that differ only in an erased name still conflict.
        """
        with job_scratch(people_df.sparkSession):
            self.erased.add(people_df)

    def contents(self) -> DataFrame:
        """Return ``stored_rows``, ``headcount`` and ``latest_insert`` for each stored period."""
        return (
            self.accepted.read()
            .groupBy("period_name")
            .agg(
                F.expr("count(*) AS stored_rows"),
                F.expr("coalesce(sum(actual_headcount), 0) AS headcount"),
                F.expr("max(insert_date) AS latest_insert"),
            )
        )

    def reconcile(self, snapshots_df: DataFrame) -> DataFrame:
        """Count each period's source rows by outcome: dropped as duplicates, rejected (by reason) or accepted."""
        outcome_columns = (*REJECT_REASONS, "accepted_rows")
        source_counts_df = snapshots_df.groupBy("period_name").agg(
            F.expr("count(*) AS source_rows")
        )
        reject_counts = (
            F.expr(f"count_if(reject_reason = '{reason}') AS {reason}")
            for reason in REJECT_REASONS
        )
        return (
            source_counts_df.join(
                self.quarantine.read().groupBy("period_name").agg(*reject_counts),
                "period_name",
                "left",
            )
            .join(
                self.contents().withColumnRenamed("stored_rows", "accepted_rows"),
                "period_name",
                "left",
            )
            .fillna(0)
            .selectExpr(
                "period_name",
                "source_rows",
                f"source_rows - {' - '.join(outcome_columns)} AS repeated_rows",
                *outcome_columns,
                "headcount",
            )
        )
