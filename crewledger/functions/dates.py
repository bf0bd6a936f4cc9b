"""Month arithmetic and date literals that do not depend on the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_sql(value: date | None) -> str:
    """Return a SQL date literal, or a typed NULL for ``None``."""
    return f"DATE '{value.isoformat()}'" if value else "CAST(NULL AS DATE)"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, matching the type used in the source tables."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def month_id(date_expr: str) -> Column:
    """Return the month of a date as a yyyymm integer."""
    return F.expr(f"year({date_expr}) * 100 + month({date_expr})")


def month_start(mth_id: str) -> Column:
    """Return the first day of a yyyymm month, or null if the value is not a valid month."""
    year = f"{mth_id} div 100"
    month = f"{mth_id} % 100"
    return F.expr(
        f"CASE WHEN {year} BETWEEN 1 AND 9999 AND {month} BETWEEN 1 AND 12 THEN make_date({year}, {month}, 1) END"
    )


def month_number(date_expr: str) -> Column:
    """Return a sequential month index for a date, so that consecutive months differ by one."""
    return F.expr(f"year({date_expr}) * 12 + month({date_expr}) - 1")


def month_number_to_id(month_index: str) -> Column:
    """Convert a :func:`month_number` index to a yyyymm integer."""
    return F.expr(
        f"CAST(({month_index}) div 12 * 100 + ({month_index}) % 12 + 1 AS INT)"
    )


def add_months_keeping_month_end(date_expr: str, months: int) -> Column:
    """Shift a date by whole months, so that 28 February 2023 plus twelve is 29 February 2024."""
    shifted = f"add_months({date_expr}, {months})"
    return F.expr(
        f"IF({date_expr} = last_day({date_expr}), last_day({shifted}), {shifted})"
    )
