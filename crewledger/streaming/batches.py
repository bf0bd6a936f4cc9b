"""A Parquet store for streaming micro-batches, with idempotent writes and periodic compaction."""

from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewledger.sources.schemas import LONG, TEXT, extend_schema
from crewledger.sources.stores import PartitionedStore, list_folder

COMPACTION_INTERVAL = 64

# Batch ID assigned to compacted rows. It sorts before every real batch ID.
COMPACTED_BATCH_ID = -1


class BatchStore:
    """Stores rows of ``schema``, partitioned by the non-null string or integer ``column`` and then by ``batch_id``.

    Each batch writes only to its own folders, so its cost depends only on its size and a replay overwrites
    only its earlier output. Every ``compact_every`` batches, the earlier folders of each partition are
    compacted into one, applying ``merge`` if provided. See :class:`PartitionedStore` for ``wide``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str,
        compact_every: int = COMPACTION_INTERVAL,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        *,
        wide: bool = False,
    ):
        self._store = PartitionedStore(
            spark,
            path,
            extend_schema(schema, batch_id=LONG),
            [column, "batch_id"],
            wide=wide,
        )
        self._parse_partition = str if schema[column].dataType == TEXT else int
        self._compact_every = compact_every
        self._merge = merge

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the ``batch_id`` column."""
        return self._store.read(partitions)

    def begin(self, batch_id: int) -> None:
        """Finish any interrupted compaction and run a new one if due. Call this before the batch reads the store."""
        if batch_id and batch_id % self._compact_every == 0:
            self.compact(batch_id)
        else:
            self._store.recover()

    def put(self, df: DataFrame, batch_id: int, *, rebalance: bool = True) -> None:
        """Write the rows of a batch."""
        self._store.overwrite(
            df.withColumn("batch_id", F.lit(batch_id)), rebalance=rebalance
        )

    def compact(self, before_batch: int) -> None:
        """Compact batches earlier than ``before_batch``, which must all be committed, in partitions with several."""
        self._store.recover()
        spark = self._store.spark
        encoded_values = (
            name.partition("=")[2] for name in list_folder(spark, self._store.path)
        )
        partitions = map(self._parse_partition, map(unquote, encoded_values))
        to_compact = [
            value
            for value in partitions
            if len(list_folder(spark, self._store.folder_of(value))) > 1
        ]
        df = self.read(to_compact)
        committed_df = df.filter(f"batch_id < {before_batch}")
        compacted_df = (
            self._merge(committed_df) if self._merge else committed_df
        ).withColumn("batch_id", F.lit(COMPACTED_BATCH_ID).cast(LONG))
        combined_df = compacted_df.unionByName(df.filter(f"batch_id >= {before_batch}"))
        self._store.rewrite(
            combined_df.hint("rebalance", self._store.partition_by[0]), to_compact
        )
