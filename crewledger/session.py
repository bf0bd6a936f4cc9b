"""Spark session setup. These settings tune performance and do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Compress checkpoints and clean them up once they are no longer referenced.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Many stages recur across queries and batches, so use a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set by the cluster or on the command line.
SQL_DEFAULTS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The sources compress up to 50x, so file-based size estimates are trusted only for tiny tables.
    # Larger tables are broadcast only after AQE has measured their actual size.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # The JVM does not JIT-compile methods above this size, which whole-stage codegen can exceed for 90-column rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let identical stages share compiled code, and keep the plan description short on each AQE re-plan.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "crewledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the defaults in this module."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
