"""Permanently erase the PII of long-departed employees from stored rows without changing any metrics."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, Rules
from crewledger.functions.dates import date_sql
from crewledger.operators.joins import broadcast_if_small
from crewledger.plans.compensation.people import exclude_ended_versions
from crewledger.plans.ledger.snapshots import IS_REVERSAL
from crewledger.sources.schemas import LONG, record
from crewledger.sources.stores import PartitionedStore, path_exists

logger = logging.getLogger(__name__)

PERSONAL_COLUMNS = ("login", "full_name")


def find_erasure_candidates(
    ledger: DataFrame,
    assignments: DataFrame,
    cut_off: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each ledger ``party_id`` with no non-reversal row and no active assignment on or after ``cut_off``."""
    active_assignments = exclude_ended_versions(assignments, rules).filter(
        f"effective_end_date >= {date_sql(cut_off)}"
    )
    return (
        ledger.filter("party_id IS NOT NULL")
        .groupBy("party_id")
        .agg(
            F.expr(
                f"count_if(NOT {IS_REVERSAL} AND mth_end_dt >= {date_sql(cut_off)}) AS recent_rows"
            )
        )
        .filter("recent_rows = 0")
        .join(active_assignments.select("party_id").distinct(), "party_id", "left_anti")
        .select("party_id")
    )


class ErasureRegistry:
    """Registry, persisted at ``path``, of party ids whose :data:`PERSONAL_COLUMNS` must be erased from ``stores``."""

    def __init__(
        self, spark: SparkSession, path: str, stores: Mapping[str, PartitionedStore]
    ):
        self.ids = PartitionedStore(spark, path, record(party_id=LONG), [])
        self._stores = stores

    def add(self, party_ids: DataFrame) -> None:
        """Register party ids, then rewrite only the current or superseded partitions with PII for any registered id.

        The registry is written first, so reloads apply it immediately and a rerun completes an interrupted erasure.
        """
        self.ids.append(party_ids.select("party_id").dropna().subtract(self.ids.read()))
        erased_ids = broadcast_if_small(self.ids.read())
        for store in (
            copy for base_store in self._stores.values() for copy in base_store.copies()
        ):
            store.recover()
            pii_df = (
                store.read()
                .dropna(how="all", subset=PERSONAL_COLUMNS)
                .join(erased_ids, "party_id", "left_semi")
            )
            if periods := {
                period
                for (period,) in pii_df.select(store.partition_by[0])
                .distinct()
                .collect()
            }:
                logger.info(
                    "Erasing names from %s of %s",
                    ", ".join(sorted(periods)),
                    store.path,
                )
                store.rewrite(
                    _mask_personal_columns(store.read(periods), erased_ids), periods
                )

    def audit(self, party_ids: DataFrame | None = None) -> DataFrame:
        """Count ``stored_rows``, ``erased_rows`` and ``named_rows`` per ``store`` and ``period``. Read-only.

        ``erased_rows`` counts the rows of registered ids. ``named_rows`` counts those that still contain a name or
        login, for example after a crash or a backup restore. Superseded and staged files are included, so erasure is
        complete only when ``named_rows`` is zero. If given, ``party_ids`` is used instead of the registry.
        """
        erased_ids = (
            (self.ids.read() if party_ids is None else party_ids)
            .select("party_id")
            .distinct()
        )
        has_pii = F.coalesce(*PERSONAL_COLUMNS).isNotNull()
        store_dfs = (
            store.on_disk().select(
                F.lit(name), store.partition_by[0], "party_id", has_pii
            )
            for name, store in self._stores.items()
        )
        combined_df = reduce(DataFrame.union, store_dfs).toDF(
            "store", "period", "party_id", "named"
        )
        return (
            _flag_erased(combined_df, broadcast_if_small(erased_ids))
            .groupBy("store", "period")
            .agg(
                F.expr("count(*) AS stored_rows"),
                F.expr("count(erased) AS erased_rows"),
                F.expr("count_if(erased AND named) AS named_rows"),
            )
        )

    def masked(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the PII columns set to null for registered ids."""
        if not path_exists(self.ids.spark, self.ids.path):
            return df
        return _mask_personal_columns(df, broadcast_if_small(self.ids.read()))


def _flag_erased(df: DataFrame, erased_ids: DataFrame) -> DataFrame:
    return df.join(
        erased_ids.selectExpr("party_id", "true AS erased"), "party_id", "left"
    )


def _mask_personal_columns(df: DataFrame, erased_ids: DataFrame) -> DataFrame:
    masked_columns = {
        name: F.expr(f"IF(erased, NULL, {name})") for name in PERSONAL_COLUMNS
    }
    return _flag_erased(df, erased_ids).withColumns(masked_columns).drop("erased")
