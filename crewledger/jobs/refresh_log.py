"""Track when each ledger period was last loaded, using optimistic concurrency control to detect concurrent writers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.jobs.publishing import add_column_comments, set_table_location
from crewledger.plans.ledger.periods import collect_period_names
from crewledger.sources.schemas import INT, TEXT, TIMESTAMP_NTZ, extend_schema, record
from crewledger.sources.stores import PartitionedStore, list_folder

LOG_SCHEMA = record(period_name=TEXT, loaded_at=TIMESTAMP_NTZ)
LOG_DESCRIPTION = "When each period of the movement ledger was last loaded"
LOG_COLUMN_DESCRIPTIONS = {
    "period_name": "The accounting period",
    "loaded_at": "The run time of its last load",
}


class ConcurrentWriteError(RuntimeError):
    """Raised when another run has modified the log since this run read it."""

    def __init__(self, version: int):
        super().__init__(
            f"Another run has logged loads since version {version}; this one logs nothing, so repeat it"
        )


class RefreshLog:
    """Versioned log of last load times, with one row of ``period_name`` and ``loaded_at`` per period.

    Each commit writes the full log as one small file under the next version number, so commits are atomic and earlier
    versions remain as an audit trail. If two runs commit against the same base version, one fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = PartitionedStore(
            spark, path, extend_schema(LOG_SCHEMA, version=INT), ["version"]
        )

    def version(self) -> int:
        """Return the latest version number, or 0 before the first commit."""
        return max(self._numbers(), default=0)

    def require_version(self, version: int) -> None:
        """Raise :class:`ConcurrentWriteError` if the log is no longer at ``version``, so a run fails before writing."""
        if self.version() != version:
            raise ConcurrentWriteError(version)

    def read(self) -> DataFrame:
        """Return the current log."""
        non_empty_versions = (
            version
            for version in self._numbers()
            if list_folder(self._spark, self._versions.folder_of(version))
        )
        return self._versions.read([next(non_empty_versions, 0)]).drop("version")

    def upsert(self, loads_df: DataFrame, version: int | None = None) -> None:
        """Upsert the load times in ``loads_df`` by period, leaving other periods unchanged.

        Raises :class:`ConcurrentWriteError` if the log has changed since ``version`` (default: the current version).
        """
        version = self.version() if version is None else version
        unchanged_df = self.read().filter(
            ~F.col("period_name").isin(sorted(collect_period_names(loads_df)))
        )
        self._commit(unchanged_df.unionByName(loads_df), version)

    def _commit(self, log_df: DataFrame, version: int) -> None:
        if not self._versions.create(version + 1, log_df.coalesce(1)):
            raise ConcurrentWriteError(version)

    def _numbers(self) -> list[int]:
        partition_specs = (
            name.partition("=")
            for name in list_folder(self._spark, self._versions.path)
        )
        return sorted(
            (int(value) for column, _, value in partition_specs if column == "version"),
            reverse=True,
        )


class CatalogRefreshLog(RefreshLog):
    """Refresh log exposed as the catalog table ``name``, whose location switches atomically to each new version.

    If the table exists before the first commit, its rows seed the first version. If a crash left the table pointing
    at an old version, the constructor repoints it to the latest one.
    """

    def __init__(self, spark: SparkSession, name: str, path: str):
        super().__init__(spark, path)
        self._name = name
        if not spark.catalog.tableExists(name):
            self._commit(spark.createDataFrame([], LOG_SCHEMA).limit(0), self.version())
        elif version := self.version():
            self._show(version)
        else:
            self._commit(spark.table(name).select(*LOG_SCHEMA.names), version)

    def _commit(self, log_df: DataFrame, version: int) -> None:
        super()._commit(log_df, version)
        self._show(version + 1)

    def _show(self, version: int) -> None:
        schema = add_column_comments(LOG_SCHEMA, LOG_COLUMN_DESCRIPTIONS)
        set_table_location(
            self._spark,
            self._name,
            self._versions.folder_of(version),
            schema,
            LOG_DESCRIPTION,
        )
