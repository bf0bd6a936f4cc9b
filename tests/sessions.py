"""Spark session and sample data helpers for tests."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from crewledger.operators.joins import BROADCAST_LIMIT_SETTING
from crewledger.session import build_session
from crewledger.sources.workspace import get_shared_folder

# Disable broadcast joins to simulate a cluster where every table is too large to broadcast.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "-1",
}


def build_local_session(scratch_dir: Path) -> SparkSession:
    """Build a local session that writes under ``scratch_dir``, using a non-UTC time zone to expose time zone bugs."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn800m -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    spark = build_session("tests", settings)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def leaving_no_scratch(spark: SparkSession) -> Iterator[None]:
    """Assert that the wrapped block leaves no new files or directories in the shared folder."""
    folder = Path(urlparse(get_shared_folder(spark)).path)
    existing_paths = set(folder.iterdir())
    yield
    assert (
        set(folder.iterdir()) <= existing_paths
    ), f"left behind: {set(folder.iterdir()) - existing_paths}"


def sample(name: str) -> str:
    """Return the directory containing the named sample of the source tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def get_dirty_sample_dir() -> str:
    """Return the directory of the sample with extra nulls and duplicates, falling back to its base sample if absent."""
    return sample("odd") if Path(sample("odd")).is_dir() else sample("sf0.01")
