"""Parquet stores that jobs update partition by partition. Each store assumes a single writer at a time."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import KW_ONLY, dataclass
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from crewledger.functions.text import text_sql
from crewledger.sources.schemas import INT, extend_schema

# Up to this many partitions, writing one file per task and partition is cheaper than an extra shuffle.
_FILES_PER_TASK = 3

_WIDE_ROW_SETTINGS = {
    # Each task keeps one file open per output partition, and falls back to sorting only above this limit.
    "spark.sql.maxConcurrentOutputFileWriters": "128",
    # Use small input splits: rows expand many times over when read, and sorts and open writers buffer them in memory.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.parquet.compression.codec": "zstd",
}

# At or above this size, moving a partition's staged files is cheaper than rewriting their rows.
MOVED_FROM_BYTES = 1024 * 1024

_PROPERTY_PREFIX = "crewledger."


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists, on any file system that Spark can read."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a folder's non-hidden direct children, or an empty set if it does not exist."""
    fs, path = get_file_system(spark, folder)
    names = (
        (status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else ()
    )
    return {name for name in names if not name.startswith(("_", "."))}


def get_last_modified_ms(
    spark: SparkSession, folder: str, suffix: str = ".parquet"
) -> int:
    """Return the latest modification time (ms) of the ``suffix`` files directly in a folder, or 0 if there are none."""
    fs, path = get_file_system(spark, folder)
    files = fs.listStatus(path) if fs.exists(path) else ()
    return max(
        (
            file.getModificationTime()
            for file in files
            if file.getPath().getName().endswith(suffix)
        ),
        default=0,
    )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file, returning an empty dict if the file is missing or empty."""
    fs, hadoop_path = get_file_system(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    with closing(fs.open(hadoop_path)) as file:
        return json.loads(file.readAllBytes() or "{}")


def write_json(spark: SparkSession, path: str, values: Mapping[str, object]) -> None:
    """Write a small JSON file."""
    content = json.dumps(values).encode()
    fs, hadoop_path = get_file_system(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(content)


def create_folder_atomically(
    spark: SparkSession, folder: str, fill: Callable[[str], None]
) -> bool:
    """Atomically create a folder, unless it exists, from what ``fill`` writes to the temporary path it is given.

    Returns whether this call created it. If two writers race, only one gets ``True``, provided that the file system
    renames folders atomically.
    """
    pending_name = f"_pending-{uuid.uuid4().hex}"
    pending_folder = f"{folder.rpartition('/')[0]}/{pending_name}"
    fs, pending_path = get_file_system(spark, pending_folder)
    # Renaming onto an existing folder either fails or nests the source inside it, under a name that Spark ignores.
    _, nested_path = get_file_system(spark, f"{folder}/{pending_name}")
    try:
        fill(pending_folder)
        return fs.rename(pending_path, nested_path.getParent()) and not fs.exists(
            nested_path
        )
    finally:
        for temp_path in (pending_path, nested_path):
            fs.delete(temp_path, True)


@contextmanager
def handling_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small input splits and compressed, sort-free writes. Existing session settings take precedence."""
    unset_keys = [
        key for key in _WIDE_ROW_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _WIDE_ROW_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the storage location of a catalog table."""
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}
    ).collect()
    return next(
        row.data_type for row in reversed(details) if row.col_name == "Location"
    )


def get_table_properties(spark: SparkSession, name: str) -> dict[str, object]:
    """Return the catalog table properties written by :func:`set_table_properties`."""
    properties = spark.sql(
        "SHOW TBLPROPERTIES IDENTIFIER(:name)", args={"name": name}
    ).collect()
    prefixed_properties = (
        row for row in properties if row.key.startswith(_PROPERTY_PREFIX)
    )
    return {
        key.removeprefix(_PROPERTY_PREFIX): json.loads(value)
        for key, value in prefixed_properties
    }


def set_table_properties(
    spark: SparkSession, name: str, values: Mapping[str, object]
) -> None:
    """Store values as JSON-encoded properties of a catalog table."""
    pairs = (
        f"{text_sql(_PROPERTY_PREFIX + key)} = {text_sql(json.dumps(value))}"
        for key, value in values.items()
    )
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ({', '.join(pairs)})",
        args={"name": name},
    )


@dataclass(frozen=True)
class PartitionedStore:
    """A folder of Parquet files with a fixed ``schema``, partitioned by non-null columns.

    A *partition* is a value of the first partition column. Operations on specific partitions list only their folders.

    Set ``wide`` for rows that take many times more space in a shuffle or sort than in Parquet. They are written
    without either, at the cost of one file per task for each partition that the task has rows for.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    _: KW_ONLY
    wide: bool = False

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions (all by default), with columns in schema order."""
        paths = (
            [self.path]
            if partitions is None
            else map(self.folder_of, sorted(set(partitions)))
        )
        if not (
            folders := [folder for folder in paths if path_exists(self.spark, folder)]
        ):
            return self._nothing()
        rows = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        return rows.fillna("", list(self.partition_by)).selectExpr(*self.schema.names)

    def folder_of(self, partition: object) -> str:
        """Return the path of a partition's folder."""
        return f"{self.path}/{self._folder_name(partition)}"

    def copies(self) -> list[PartitionedStore]:
        """Return this store, followed by any stores that hold its superseded data."""
        return [self]

    def on_disk(self) -> DataFrame:
        """Return every row in the store's files, including superseded and staged rows that readers do not see."""
        return self.read().union(self._staged_rows.read())

    def properties(self) -> dict[str, object]:
        """Return the properties stored alongside the data."""
        return read_json(self.spark, f"{self.path}/_properties.json")

    def set_properties(self, values: Mapping[str, object]) -> None:
        """Merge ``values`` into the store's JSON properties file."""
        write_json(
            self.spark, f"{self.path}/_properties.json", {**self.properties(), **values}
        )

    def create(self, partition: object, rows: DataFrame) -> bool:
        """Create a partition if absent and return whether this call did; see :func:`create_folder_atomically`."""
        return create_folder_atomically(
            self.spark, self.folder_of(partition), rows.write.parquet
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to the store."""
        rows.selectExpr(*self.schema.names).write.parquet(
            self.path, "append", list(self.partition_by)
        )

    def overwrite(self, rows: DataFrame, *, rebalance: bool = True) -> None:
        """Replace the leaf partitions present in ``rows``, using dynamic partition overwrite.

        Nothing is replaced until every task has succeeded. Rebalancing writes a small partition as one
        file and splits a large one across tasks; disable it to skip the shuffle if rows are already clustered.
        """
        rows = rows.selectExpr(*self.schema.names)
        writer = (
            rows.hint("rebalance", *self.partition_by)
            if rebalance and not self.wide
            else rows
        ).write
        with self._writing(rows):
            writer = writer.options(
                partitionOverwriteMode="dynamic", **self._file_options
            )
            writer.parquet(self.path, "overwrite", list(self.partition_by))

    def replace(self, rows: DataFrame, partitions: Collection) -> None:
        """Overwrite only the given partitions with their matching ``rows``, truncating any that have none."""
        column, *subpartition_columns = self.partition_by
        if subpartition_columns:
            for partition in partitions:
                self._fill(partition, rows.filter(F.col(column) == partition))
            return
        with self._replacing(partitions):
            self.overwrite(
                rows.filter(self._among(partitions)),
                rebalance=len(partitions) > _FILES_PER_TASK,
            )

    def rewrite(self, rows: DataFrame, partitions: Collection) -> None:
        """Like :meth:`replace`, but safe for rows read from the same partitions, which may be the only copy.

        The new rows are fully staged first, so that :meth:`recover` can finish after a crash at any point.
        Large partitions of wide rows are not written twice: each is truncated in turn and its staged files moved in.
        """
        if partitions:
            column = self.partition_by[0]
            partition_col = F.explode(F.lit(sorted(set(partitions)))).alias(column)
            with self._writing(rows):
                _overwrite_parquet(
                    rows.selectExpr(*self.schema.names),
                    self._staged_rows.path,
                    [column],
                    self._file_options,
                )
            if files_to_move := self._files_to_move(partitions):
                self._staged_rows.set_properties(files_to_move)
            manifest_df = (
                self.spark.range(1, numPartitions=1)
                .select(partition_col)
                .to(self._staged_names.schema)
            )
            _overwrite_parquet(manifest_df, self._staged_names.path, [])
            self.recover()

    def recover(self) -> None:
        """Complete any fully staged :meth:`rewrite`, then clear the staging area."""
        if not list_folder(self.spark, self._staging):
            return
        if partitions := [name for (name,) in self._staged_names.read().collect()]:
            files_to_move = self._staged_rows.properties()
            if partitions_to_write := [
                partition
                for partition in partitions
                if str(partition) not in files_to_move
            ]:
                self.replace(self._staged_rows.read(), partitions_to_write)
            for partition in sorted(set(partitions) - set(partitions_to_write)):
                self._move_in(partition, files_to_move[str(partition)])
            _overwrite_parquet(
                self._staged_names._nothing(), self._staged_names.path, []
            )
        if list_folder(self.spark, self._staged_rows.path):
            _overwrite_parquet(
                self._nothing(), self._staged_rows.path, self.partition_by[:1]
            )

    def _writing(self, rows: DataFrame) -> AbstractContextManager:
        return handling_wide_rows(rows.sparkSession) if self.wide else nullcontext()

    def _files_to_move(self, partitions: Collection) -> dict[str, list[str]]:
        """Return the staged file names of each large partition whose files can be moved into place unchanged."""
        if not self.wide or len(self.partition_by) > 1:
            return {}
        files_by_partition = {}
        for partition in partitions:
            folder = self._staged_rows.folder_of(partition)
            fs, path = get_file_system(self.spark, folder)
            if (
                fs.exists(path)
                and fs.getContentSummary(path).getLength() >= MOVED_FROM_BYTES
            ):
                files_by_partition[str(partition)] = sorted(
                    list_folder(self.spark, folder)
                )
        return files_by_partition

    def _move_in(self, partition: object, files: Collection[str]) -> None:
        """Replace a partition with its staged files. If any was already moved, the old rows are already deleted."""
        staged_folder = self._staged_rows.folder_of(partition)
        target_folder = self.folder_of(partition)
        pending_files = set(files) - list_folder(self.spark, target_folder)
        if len(pending_files) == len(files):
            self._fill(partition, self._nothing())
        for name in sorted(pending_files):
            _move_file(self.spark, f"{staged_folder}/{name}", f"{target_folder}/{name}")

    @contextmanager
    def _replacing(self, partitions: Collection) -> Iterator[None]:
        """On exit, truncate any of the partitions that a dynamic overwrite skipped because they had no new rows."""
        old_files = {
            partition: list_folder(self.spark, self.folder_of(partition))
            for partition in partitions
        }
        yield
        for partition, files in old_files.items():
            if files and path_exists(
                self.spark, f"{self.folder_of(partition)}/{min(files)}"
            ):
                self._fill(partition, self._nothing())

    def _among(self, partitions: Collection) -> Column:
        return F.col(self.partition_by[0]).isin(list(partitions))

    def _folder_name(self, partition: object) -> str:
        catalog_utils = getattr(
            self.spark._jvm,
            "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
        )
        return catalog_utils.getPartitionPathString(
            self.partition_by[0], str(partition)
        )

    @property
    def _file_options(self) -> dict[str, str]:
        """Parquet write options. Wide rows skip statistics on their unsorted strings, which cost time and prune nothing."""
        if not self.wide:
            return {}
        string_cols = (
            field.name
            for field in self.schema
            if isinstance(field.dataType, StringType)
        )
        keys = (
            "parquet.size.statistics.enabled",
            *(f"parquet.column.statistics.enabled#{name}" for name in string_cols),
        )
        return dict.fromkeys(keys, "false")

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staged"

    @property
    def _staged_rows(self) -> PartitionedStore:
        return PartitionedStore(
            self.spark, f"{self._staging}/rows", self.schema, self.partition_by[:1]
        )

    @property
    def _staged_names(self) -> PartitionedStore:
        schema = StructType([self.schema[self.partition_by[0]]])
        return PartitionedStore(self.spark, f"{self._staging}/partitions", schema, [])

    def _fill(self, partition: object, rows: DataFrame) -> None:
        column, *subpartition_columns = self.partition_by
        with self._writing(rows):
            _overwrite_parquet(
                rows.selectExpr(*self.schema.names).drop(column),
                self.folder_of(partition),
                subpartition_columns,
            )

    def _nothing(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)


@dataclass(frozen=True)
class CatalogStore(PartitionedStore):
    """A store exposed as the catalog table ``name``, in which each partition is replaced atomically.

    Each partition has two blue/green locations, called *sides*. New rows are written to the inactive side, then the
    catalog is switched to it in one step. A running reader's files remain until the following replacement.
    """

    name: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        column: str,
        *,
        wide: bool = False,
    ) -> CatalogStore:
        """Open the store for a Parquet table partitioned by ``column``, creating the table if it does not exist."""
        if not spark.catalog.tableExists(name):
            spark.createDataFrame([], schema).limit(0).write.saveAsTable(
                name, "parquet", partitionBy=column
            )
        actual_columns = {
            (col.name, col.dataType, col.isPartition)
            for col in spark.catalog.listColumns(name)
        }
        if actual_columns != {
            (field.name, field.dataType.simpleString(), field.name == column)
            for field in schema
        }:
            raise ValueError(
                f"{name} has other columns or partitions than this job keeps"
            )
        return cls(
            spark, get_table_location(spark, name), schema, [column], name, wide=wide
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions (all by default) from their current catalog locations."""
        self.spark.catalog.refreshTable(self.name)
        rows = self.spark.table(self.name).selectExpr(*self.schema.names)
        return rows if partitions is None else rows.filter(self._among(partitions))

    def copies(self) -> list[PartitionedStore]:
        """Return this store, both sides, and the table's root folder, where a plain INSERT writes new partitions."""
        return [self, *self._sides, self._plain(self.path)]

    def on_disk(self) -> DataFrame:
        """Return every row on either side, in the table's root folder or in staging."""
        return reduce(
            DataFrame.union,
            (copy.on_disk() for copy in self.copies()[1:]),
            self._staged_rows.read(),
        )

    def properties(self) -> dict[str, object]:
        """Return the properties stored on the catalog table."""
        return get_table_properties(self.spark, self.name)

    def set_properties(self, values: Mapping[str, object]) -> None:
        """Merge ``values`` into the table properties, each encoded as JSON."""
        set_table_properties(self.spark, self.name, values)

    def replace(self, rows: DataFrame, partitions: Collection) -> None:
        """Write all the partitions to their inactive sides, then switch their catalog locations one at a time."""
        registered = {
            name for (name,) in self._sql("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        }
        existing = {
            partition
            for partition in partitions
            if self._folder_name(partition) in registered
        }
        on_first_side = {
            partition for partition in existing if self._is_on_first_side(partition)
        }
        first_side, second_side = self._sides
        schema = extend_schema(self.schema, side=INT)
        store = PartitionedStore(
            self.spark,
            f"{self.path}/_sides",
            schema,
            ["side", *self.partition_by],
            wide=self.wide,
        )
        output_df = rows.filter(self._among(partitions)).withColumn(
            "side", self._among(on_first_side).cast("int")
        )
        with first_side._replacing(
            set(partitions) - on_first_side
        ), second_side._replacing(on_first_side):
            store.overwrite(output_df, rebalance=len(partitions) > _FILES_PER_TASK)

        def location_sql(partition: object) -> str:
            return f"LOCATION {text_sql((second_side if partition in on_first_side else first_side).folder_of(partition))}"

        for partition in sorted(existing):
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) {self._spec(partition)} SET {location_sql(partition)}"
            )
        if new_specs := " ".join(
            f"{self._spec(value)} {location_sql(value)}"
            for value in set(partitions) - existing
        ):
            self._sql(f"ALTER TABLE IDENTIFIER(:name) ADD {new_specs}")
        self.spark.catalog.refreshTable(self.name)

    def recover(self) -> None:
        """Complete any pending rewrite of this store or its copies."""
        for copy in self.copies()[1:]:
            copy.recover()
        super().recover()

    @property
    def _sides(self) -> list[PartitionedStore]:
        return [self._plain(f"{self.path}/_sides/side={side}") for side in (0, 1)]

    def _plain(self, path: str) -> PartitionedStore:
        return PartitionedStore(
            self.spark, path, self.schema, self.partition_by, wide=self.wide
        )

    @property
    def _staging(self) -> str:
        return f"{self.path}/_sides/_staged"

    def _files_to_move(self, partitions: Collection) -> dict[str, list[str]]:
        return {}

    def _is_on_first_side(self, partition: object) -> bool:
        details = self._sql(
            f"DESCRIBE TABLE EXTENDED IDENTIFIER(:name) {self._spec(partition)}"
        ).collect()
        return (
            next(row.data_type for row in details if row.col_name == "Location").split(
                "/"
            )[-2]
            == "side=0"
        )

    def _spec(self, partition: object) -> str:
        return f"PARTITION ({self.partition_by[0]} = {text_sql(str(partition))})"

    def _sql(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.name})


def _move_file(spark: SparkSession, source: str, target: str) -> None:
    fs, path = get_file_system(spark, source)
    if not fs.rename(path, get_file_system(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def _overwrite_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> None:
    writer = rows.write.options(partitionOverwriteMode="static", **(options or {}))
    writer.parquet(folder, "overwrite", list(partition_by))
