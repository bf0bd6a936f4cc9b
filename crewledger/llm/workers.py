"""Helpers for running vectorized Arrow UDFs on executors with bounded memory."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

BatchFunction = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already sets it, since text uses far more memory in Python."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def make_batch_udf(
    spark: SparkSession, return_type: str, batch_fn: BatchFunction
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to each batch of values."""
    return make_batch_udf_with_setup(spark, return_type, lambda: batch_fn)


def make_batch_udf_with_setup(
    spark: SparkSession, return_type: str, setup_fn: Callable[[], BatchFunction]
) -> Callable[[Column], Column]:
    """Like :func:`make_batch_udf`, but for expensive initialization: ``setup_fn`` runs once per non-empty task."""
    limit_arrow_batch_size(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or setup_fn()
            yield batch_fn(batch)

    return F.arrow_udf(process_batches, return_type)
