"""Builders for small source tables and their rows. All people and amounts are synthetic test data."""

import calendar
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from crewledger.config import DEFAULT_RULES, OPEN_END_DATE
from crewledger.sources.schemas import SCHEMAS

RATE_TYPE = DEFAULT_RULES.default_rate_type


def write_table(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to one Parquet file. Omitted columns are null; strings are cast to dates and numbers to decimals."""
    schema = SCHEMAS[table]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [_coerce_value(row, schema) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )


def write_sources(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables and return their directory. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, with ``columns`` as the DDL schema string."""
    schema = StructType.fromDDL(columns)
    records = [_coerce_value(dict(zip(schema.names, row)), schema) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def period(month: str, **columns) -> dict:
    """Build a monthly accounting period, using ``month`` (yyyy-mm) as the period name."""
    start, end = _get_month_bounds(month)
    return {
        "period_name": month,
        "period_set_name": DEFAULT_RULES.calendar_name,
        "period_year": start.year,
        "period_num": start.month,
        "adjustment_period_flag": "N",
        "start_date": start,
        "end_date": end,
    } | columns


def make_period_status(
    closing_status: str, updated_at: str | None, application_id: int = 101
) -> dict:
    """Build a status record for an accounting period."""
    return {
        "application_id": application_id,
        "closing_status": closing_status,
        "last_update_date": updated_at,
    }


def snapshot(
    month: str, party_id: int | None, headcount: float | None = 1, **columns
) -> dict:
    """Build a person's monthly snapshot row. Assignment, position and budget position IDs derive from ``party_id``."""
    start, end = _get_month_bounds(month)
    return {
        "period_name": month,
        "mth_id": start.year * 100 + start.month,
        "mth_desc_us": f"{calendar.month_name[start.month]} {start.year}",
        "mth_start_dt": start,
        "mth_end_dt": end,
        "year_id": start.year,
        "insert_date": end.isoformat(),
        "party_id": party_id,
        "assignment_id": party_id,
        "position_id": party_id,
        "concat_key": "A",
        "bp_list": f"B{party_id}",
        "data_type": "actual",
        "actual_headcount": headcount,
        "is_intern": 0,
        "is_maternity": 0,
        "is_outstaff": 0,
    } | columns


def make_assignment(assignment_id: int, login: str | None, **columns) -> dict:
    """Build an open-ended, full-time main staff assignment whose person and party IDs equal ``assignment_id``."""
    return {
        "assignment_id": assignment_id,
        "login": login,
        "person_id": assignment_id,
        "party_id": assignment_id,
        "effective_start_date": "2015-01-01",
        "effective_end_date": OPEN_END_DATE,
        "assignment_status_type_id": 1,
        "assignment_status_name": "working",
        "main_asg_flag": "Y",
        "rep_salary_rate": 1,
        "irc_flag": 0,
        "people_group_id": 10,
    } | columns


def make_salary(
    assignment_id: int,
    login: str | None,
    month: str,
    amount: float | None = 1000,
    **columns,
) -> dict:
    """Build a salary row in RUB that covers a full month."""
    start, end = _get_month_bounds(month)
    return {
        "assignment_id": assignment_id,
        "login": login,
        "mth_id": start.year * 100 + start.month,
        "from_day_dt": start,
        "to_day_dt": end,
        "universal_salary_amount": amount,
        "salary_amount": amount,
        "rep_currency_id": "RUB",
        "main_rep_currency_id": "RUB",
    } | columns


def make_payment(
    assignment_id: int | None, day: str | None, amount: float | None, **columns
) -> dict:
    """Build a bonus payment in RUB that arrived on its payment day."""
    return {
        "assignment_id": assignment_id,
        "payment_day_dt": day,
        "amount": amount,
        "currency_id": "RUB",
        "element_group_name_ru": DEFAULT_RULES.variable_pay_groups[0],
        "element_name_ru": "Annual bonus",
        "tax": "T",
        "insert_date": day or "2025-01-01",
    } | columns


def make_grant(
    login: str, units: float = 10, day: str = "2024-10-01", **columns
) -> dict:
    """Build a grant priced at 5 USD, with the same single tranche in a current and an expired schedule."""
    tranches = [{"schedule_date": day, "schedule_amount": units}]
    return {
        "grant_id": f"{login}/{columns}",
        "holder_login": login.upper(),
        "entity_id": "P",
        "class_code": "listed",
        "grant_price": 5,
        "grant_currency": "USD",
        "grant_status": "ACTIVE",
        "declared": "Y",
        "schedules": [
            {
                "schedule_status": "AGREED",
                "date_to": OPEN_END_DATE,
                "tranches": tranches,
            },
            {
                "schedule_status": "AGREED",
                "date_to": "2024-01-01",
                "tranches": tranches,
            },
        ],
    } | columns


def make_loan(
    borrower_id: int,
    loan_type: int,
    day: str,
    amount: float,
    balances: Iterable = (50, 0),
    **columns,
) -> dict:
    """Build a RUB loan with ``borrower_id`` as its person and assignment ID, and its balance after each repayment."""
    repayments = [
        {"payment_num": n, "saldo_main_amount": balance}
        for n, balance in enumerate(balances)
    ]
    ids = {
        "loan_id": borrower_id * 100 + loan_type,
        "person_id": borrower_id,
        "assignment_id": borrower_id,
        "loan_type_id": loan_type,
    }
    terms = {
        "loan_contr_day_dt": day,
        "loan_amount": amount,
        "currency_id": "RUB",
        "repayments": repayments[::-1],
    }
    return ids | terms | columns


def make_review(login: str, start: str = "2025-07-01", **columns) -> dict:
    """Build an announced review with a new salary of 1200 and a bonus of 500."""
    outcome = {
        "status": "announced",
        "salary_after_review_val": 1200,
        "bonus_absolute": 500,
    }
    return {"subject_login": login, "review_start_date": start} | outcome | columns


def make_fx_rate(
    currency: str, start_date: str, end_date: str | date, rate: float | None
) -> dict:
    """Build an exchange rate to RUB with the default rate type."""
    return {
        "legal_entity_convert_type": RATE_TYPE,
        "from_currency_id": currency,
        "to_currency_id": "RUB",
        "conversion_day": start_date,
        "conversion_day_to": end_date,
        "rate": rate,
    }


def make_lookup(lookup_id: int, lookup_type: str, **columns) -> dict:
    """Build a lookup entry whose code is its ID as a string."""
    entry = {
        "lookup_id": lookup_id,
        "lookup_type": lookup_type,
        "language": "RU",
        "lookup_code": str(lookup_id),
    }
    return entry | columns


def month_range(start_month: str, count: int) -> list[str]:
    """Return ``count`` consecutive months from ``start_month``, formatted as yyyy-mm."""
    start = int(start_month[:4]) * 12 + int(start_month[5:]) - 1
    return [
        f"{index // 12}-{index % 12 + 1:02}" for index in range(start, start + count)
    ]


def _get_month_bounds(month: str) -> tuple[date, date]:
    start = date.fromisoformat(f"{month}-01")
    return start, start.replace(day=calendar.monthrange(start.year, start.month)[1])


def _coerce_value(value, data_type: DataType):
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return {
            name: _coerce_value(item, data_type[name].dataType)
            for name, item in value.items()
        }
    if isinstance(data_type, ArrayType):
        return [_coerce_value(item, data_type.elementType) for item in value]
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    return value
