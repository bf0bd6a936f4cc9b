"""Tests for schema validation, the partitioned store and the shared checkpoint directory."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from crewledger import Warehouse
from crewledger.plans.compensation.queries import daily_variable_pay
from crewledger.sources.schemas import INT, LOANS, TEXT, SchemaMismatchError, record
from crewledger.sources.stores import PartitionedStore
from crewledger.sources.workspace import CHECKPOINT_SETTING, get_shared_folder
from tests.building import make_df, write_sources
from tests.comparing import collect_rows

LOAN = {
    "loan_id": 1,
    "person_id": 2,
    "repayments": [{"payment_num": 3, "saldo_main_amount": 4}],
}


@pytest.fixture
def loans(spark, tmp_path):
    return Warehouse.from_folder(
        spark, write_sources(tmp_path / "clean", loans=[LOAN])
    )["loans"]


def test_schema_mismatch_error_reports_table_and_all_invalid_columns(
    spark, tmp_path, loans
):
    invalid_df = loans.drop("loan_month").withColumn(
        "loan_id", loans.loan_id.cast("string")
    )
    invalid_df.write.parquet(f"{tmp_path}/loans.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="loans.loan_id is string, expected bigint; loans.loan_month is missing",
    ):
        Warehouse.from_folder(spark, str(tmp_path))["loans"]


def test_query_raises_on_missing_column_instead_of_reading_nulls(spark, tmp_path):
    path = f"{write_sources(tmp_path)}/payments.parquet"
    pq.write_table(pq.read_table(path).drop_columns("tax"), path)
    with pytest.raises(SchemaMismatchError, match="payments.tax is missing"):
        daily_variable_pay(spark, str(tmp_path))


def test_catalog_table_columns_are_resolved_by_name(spark, loans):
    loans.selectExpr(
        "'ignored' AS extra", *reversed(loans.columns)
    ).createOrReplaceGlobalTempView("loans")
    actual_df = Warehouse.from_catalog(spark, "global_temp")["loans"]
    assert (actual_df.columns, actual_df.collect()) == (LOANS.names, loans.collect())


def test_store_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    store = PartitionedStore(
        spark, str(tmp_path / "a store"), record(name=TEXT, value=INT), ["name"]
    )
    assert store.read().isEmpty()
    special_chars_name = "ИЮН/25 = 100%"
    store.overwrite(
        make_df(
            spark,
            "name string, value int",
            [("007", 1), ("replaced", 2), (special_chars_name, 3), ("", 4)],
        )
    )
    assert ("", 4) in collect_rows(store.read())
    unaffected_files = [
        file for file in store.read().inputFiles() if "name=007" in file
    ]

    for _ in range(2):
        updates_df = make_df(
            spark, "name string, value int", [("replaced", 20), ("007", 10)]
        )
        store.replace(updates_df, ["replaced", special_chars_name, "", "never written"])
        assert sorted(collect_rows(store.read())) == [("007", 1), ("replaced", 20)]
    assert set(unaffected_files) < set(store.read().inputFiles())


def test_failed_write_leaves_store_unchanged(spark, tmp_path):
    store = PartitionedStore(
        spark, str(tmp_path), record(name=TEXT, value=INT), ["name"]
    )
    store.overwrite(make_df(spark, "name string, value int", [("a", 1), ("b", 2)]))
    failing_df = store.read().selectExpr(
        "name", "IF(value = 2, raise_error('task failed'), 5) AS value"
    )
    with pytest.raises(Exception, match="task failed"):
        store.replace(failing_df, ["a", "b"])
    assert sorted(collect_rows(store.read())) == [("a", 1), ("b", 2)]


def mock_cluster_session(conf):
    """Return a mock cluster-mode SparkSession with no checkpoint directory set yet."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    assert (
        get_shared_folder(mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_cluster_session({}))
