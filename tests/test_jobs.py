"""Tests for table publishing, backfills and the CLI."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from crewledger.cli import main
from crewledger.jobs.backfill import get_income_store
from crewledger.jobs.publishing import publish_table
from crewledger.jobs.queries import compensation_report_publish
from crewledger.plans.compensation.descriptions import TABLE_DESCRIPTION
from crewledger.sources.schemas import SCHEMAS
from crewledger.statements import SqlStatements
from tests.building import (
    make_assignment,
    month_range,
    make_payment,
    period,
    make_salary,
    snapshot,
    make_period_status,
    write_sources,
    write_table,
)
from tests.comparing import assert_matches_sql, collect_rows
from tests.sessions import sample


def test_published_table_matches_report_and_column_catalog(spark):
    catalog_df = compensation_report_publish(
        spark, sample("sf0.001"), table="published"
    )
    catalog_rows = catalog_df.orderBy("column_position").collect()
    published_df = spark.table("published")
    assert_matches_sql(
        published_df, SqlStatements()["compensation_report"], sample("sf0.001")
    )
    assert spark.catalog.getTable("published").description == TABLE_DESCRIPTION

    stored_columns = [
        (column.name, column.dataType, column.description)
        for column in spark.catalog.listColumns("published")
    ]
    assert [
        (entry.column_name, entry.data_type, entry.description)
        for entry in catalog_rows
    ] == stored_columns
    assert (
        len({entry.description for entry in catalog_rows if entry.description}) == 131
    )
    for entry, column in zip(catalog_rows, zip(*collect_rows(published_df))):
        values = [value for value in column if value is not None]
        assert entry.filled_rows == len(values)
        assert entry.control_total == (
            sum(values) if values and isinstance(values[0], Decimal) else None
        )


def test_publish_refuses_to_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="precious"):
        publish_table(
            spark.range(1), "precious", str(tmp_path), "A table", {"id": "An id"}
        )
    assert spark.table("precious").count() == 3


def test_failed_publish_leaves_previous_version_readable(spark, tmp_path, monkeypatch):
    def publish(df, description="A table"):
        publish_table(
            df, "edition", f"{tmp_path}/a folder", description, {"id": "An id"}
        )

    def fail_once(*_):
        monkeypatch.undo()
        raise OSError("the catalog went away")

    publish(spark.range(1))
    publish(spark.range(3))
    with pytest.raises(Exception, match="task failed"):
        publish(spark.range(1).selectExpr("bigint(raise_error('task failed')) AS id"))
    monkeypatch.setattr(type(spark.catalog), "createTable", fail_once)
    with pytest.raises(OSError):
        publish(spark.range(5), "Described anew")
    assert (
        spark.table("edition").count(),
        spark.catalog.getTable("edition").description,
    ) == (3, "A table")


def test_publish_retains_latest_versions_and_ignores_unrelated_files(spark, tmp_path):
    def publish(df, name="kept"):
        publish_table(df, name, str(tmp_path), "A table", {"id": "An id"}, keep=3)

    def get_version_row_counts():
        return sorted(
            spark.read.schema("id long").parquet(str(path)).count()
            for path in tmp_path.glob("kept-*")
        )

    (tmp_path / "notes.txt").write_text("not an edition")
    publish(spark.range(99), "neighbour")
    for size in range(1, 6):
        publish(spark.range(size))
    assert (get_version_row_counts(), spark.table("kept").count()) == ([3, 4, 5], 5)
    for _ in range(3):
        with pytest.raises(Exception, match="task failed"):
            publish(
                spark.range(1).selectExpr("bigint(raise_error('task failed')) AS id")
            )
    assert (get_version_row_counts(), spark.table("kept").count()) == ([0, 4, 5], 5)
    assert (tmp_path / "notes.txt").exists() and spark.table("neighbour").count() == 99


def test_publish_validates_namespace_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="no namespace nowhere"):
        publish_table(
            spark.range(1), "nowhere.report", str(tmp_path), "A table", {"id": "An id"}
        )
    assert not list(tmp_path.iterdir())


def test_nightly_command_reads_and_writes_catalog_tables(spark, tmp_path):
    months = month_range("2025-05", 2)
    source_dir = write_sources(
        tmp_path / "sources",
        gl_periods=[
            period(month, statuses=[make_period_status("O", None)]) for month in months
        ],
        headcount_snapshots=[snapshot(months[0], 1), snapshot(months[1], 2)],
        assignments=[
            make_assignment(1, "anna", assignment_status_type_id=8),
            make_assignment(2, "boris"),
        ],
    )
    (tmp_path / "rules.json").write_text('{"ended_status_ids": [3, 8]}')
    command = [
        "nightly",
        "--namespace",
        "hr",
        "--target",
        "marts",
        "--labels",
        "--rules",
        f"{tmp_path}/rules.json",
    ]
    for namespace in ("hr", "marts"):
        spark.sql(f"CREATE NAMESPACE {namespace}")
    with pytest.raises(Exception, match="assignments"):
        main(command)
    assert spark.sql("SHOW TABLES IN marts").filter("NOT isTemporary").isEmpty()

    for table in SCHEMAS:
        spark.catalog.createTable(
            f"hr.{table}", f"{source_dir}/{table}.parquet", "parquet"
        )
    for day in (14, 15):
        main([*command, "--at", f"2025-07-{day}"])
        assert sorted(collect_rows(spark.table("marts.refresh_log"))) == [
            (name, datetime(2025, 7, day)) for name in months
        ]
    causes = collect_rows(
        spark.table("marts.ledger").orderBy("period_name", "party_id").select("cause")
    )
    assert causes == [(None,), ("увольнение",), ("найм",)]
    assert collect_rows(spark.table("marts.report").select("login")) == [("boris",)]


def test_unknown_periods_share_one_quarantine_partition(spark, tmp_path):
    rows = [snapshot("2024-01", i, period_name=f"junk {i}") for i in range(50)]
    source_dir = write_sources(
        tmp_path / "sources", gl_periods=[period("2024-01")], headcount_snapshots=rows
    )
    main(["load", "--source", source_dir, "--store", f"{tmp_path}/store"])
    (partition,) = (tmp_path / "store" / "quarantine").glob("*=*")
    assert (
        spark.read.parquet(str(partition)).select("period_name").distinct().count()
        == 50
    )


def test_backfill_overwrites_only_requested_run_dates(spark, tmp_path):
    def run_backfill(name, amount, *run_dates, **overrides):
        assignments = [make_assignment(1, "anna", **overrides)]
        salaries = [make_salary(1, "anna", "2024-06", amount)]
        source_dir = write_sources(
            tmp_path / name, assignments=assignments, salary_details=salaries
        )
        main(
            [
                "backfill",
                "--source",
                source_dir,
                "--store",
                store.path,
                "--run-dates",
                *run_dates,
            ]
        )
        return dict(
            collect_rows(
                store.read()
                .filter("basis = 'cal' AND income > 0")
                .select("run_date", "income")
            )
        )

    store = get_income_store(spark, str(tmp_path / "income"))
    assert run_backfill("first", 100, "2025-02-15", "2025-03-15") == {
        date(2025, 2, 15): 100,
        date(2025, 3, 15): 100,
    }
    assert run_backfill(
        "left since", 200, "2025-03-15", effective_end_date="2025-01-31"
    ) == {date(2025, 2, 15): 100}


def test_load_refresh_and_query_commands(spark, tmp_path):
    months = month_range("2024-01", 2)
    periods = [
        period(month, statuses=[make_period_status("O", None)]) for month in months
    ]
    rows = [snapshot(months[0], 1), snapshot(months[1], 2)]
    source_args = [
        "--source",
        write_sources(
            tmp_path / "sources", gl_periods=periods, headcount_snapshots=rows
        ),
    ]

    main(
        ["load", *source_args, "--store", f"{tmp_path}/loaded", "--periods", months[1]]
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/loaded/snapshots").select("party_id")
    ) == [(2,)]
    main(["refresh", "--all", *source_args, "--store", f"{tmp_path}/store"])
    ledger_df = spark.read.parquet(f"{tmp_path}/store/ledger")
    assert {row.cause for row in ledger_df.select("cause").collect()} == {
        None,
        "hire",
        "termination",
    }
    main(
        [
            "query",
            "refresh_plan",
            *source_args,
            "--at",
            "2024-02-10",
            "--output",
            f"{tmp_path}/plan",
        ]
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/plan").select("period_name")
    ) == [(months[0],)]


def test_erase_history_and_impact_commands(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "sources",
        gl_periods=[period("2024-01")],
        headcount_snapshots=[
            snapshot("2024-01", 1, login="anna"),
            snapshot("2024-01", 2, login="boris"),
        ],
        assignments=[make_assignment(1, "anna")],
    )
    spark.sql("CREATE NAMESPACE archive")
    main(["refresh", "--all", "--source", source_dir, "--target", "archive"])
    main(
        [
            "erase",
            "--source",
            source_dir,
            "--target",
            "archive",
            "--cut-off",
            "2024-02-01",
        ]
    )
    assert dict(
        collect_rows(spark.table("archive.ledger").select("party_id", "login"))
    ) == {1: "anna", 2: None}

    main(["history", "--source", source_dir, "--output", f"{tmp_path}/versions"])
    assert len(spark.read.parquet(f"{tmp_path}/versions").columns) == 7 + 81

    (tmp_path / "strict.json").write_text('{"ended_status_ids": [1]}')
    main(
        [
            "impact",
            f"{tmp_path}/strict.json",
            "--source",
            source_dir,
            "--output",
            f"{tmp_path}/impact",
        ]
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/impact")) == [
        ("strict", "anna", "population", 0, None)
    ]


def test_stream_command_processes_available_data_and_exits(spark, tmp_path):
    write_table(
        tmp_path / "feed" / "1.parquet",
        "payments",
        [make_payment(1, "2025-01-10", 5)] * 2,
    )
    path_args = [
        "--source",
        str(tmp_path),
        "--feed",
        f"{tmp_path}/feed",
        "--store",
        f"{tmp_path}/store",
    ]
    main(["stream", "payment-landing", *path_args])
    assert spark.read.parquet(f"{tmp_path}/store/payments").count() == 1
