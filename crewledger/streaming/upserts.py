"""A keyed Parquet table maintained by streaming upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from crewledger.operators.temporal import first_per_key
from crewledger.sources.schemas import INT, extend_schema
from crewledger.streaming.batches import COMPACTION_INTERVAL, BatchStore

Transform = Callable[[DataFrame], DataFrame]


def latest_by_key(keys: Sequence[str]) -> Transform:
    """Return a transform that keeps each key's row from the latest batch. Null keys compare as equal."""
    return lambda df: first_per_key(df, keys, [F.desc("batch_id")])


class UpsertTable:
    """A merge-on-read table under ``root``. Each batch appends its changes, which are merged on read and compaction.

    Args:
        partition_expr: SQL expression for a non-null integer that depends only on a row's key.
        merge_fn: Reduces rows, which include a ``batch_id``, to one per key. Must be safe to reapply to its own output.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_expr: str,
        merge_fn: Transform,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self._root = root
        self._columns = [*schema.names, f"int({partition_expr}) AS part"]
        self._resolve = merge_fn
        partitioned_schema = extend_schema(schema, part=INT)
        self._store = BatchStore(
            spark,
            f"{root}/table",
            partitioned_schema,
            "part",
            compact_every,
            self._merged,
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(self._store.read()).drop("part")

    def writer(
        self, stream: DataFrame, transform: Transform | None = None
    ) -> DataStreamWriter:
        """Return a stream writer that upserts each micro-batch, applying ``transform`` first if given."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.upsert(transform(batch_df) if transform else batch_df, batch_id)

        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self._root}/checkpoint"
        )
        return writer.foreachBatch(upsert_batch)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the table."""
        self._store.begin(batch_id)
        self._store.put(
            self._merged(batch_df.withColumn("batch_id", F.lit(batch_id))), batch_id
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._resolve(df).selectExpr(*self._columns)
