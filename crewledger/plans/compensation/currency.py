"""Exchange rate lookups for currency conversion.

Input amounts must have the :data:`RATE_KEY` columns. Amounts already in the main currency get rate 1. Other amounts
produce one row per distinct matching rate row, and are dropped by default if none matches. Rates are never inverted.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.operators.temporal import DateBins, point_in_time_join, filter_valid_at

RATE_KEY = ("currency_id", "main_currency", "rate_type")


def deduplicate_rates(fx_rates: DataFrame) -> DataFrame:
    """Return the distinct rates between different currencies as an interval table keyed by :data:`RATE_KEY`.

    The row count is bounded by currencies and dates, so deduplication runs in a single partition to avoid a shuffle.
    """
    return (
        fx_rates.filter("from_currency_id <> to_currency_id")
        .selectExpr(
            "from_currency_id AS currency_id",
            "to_currency_id AS main_currency",
            "legal_entity_convert_type AS rate_type",
            "conversion_day AS valid_from",
            "conversion_day_to AS valid_to",
            "rate",
        )
        .coalesce(1)
        .distinct()
    )


def with_rate_on_day(
    amounts: DataFrame,
    rates: DataFrame,
    as_of_date: date,
    *,
    keep_unconverted: bool = False
) -> DataFrame:
    """Add the ``rate`` valid on ``as_of_date``, regardless of when each amount was paid."""
    valid_rates = _with_match_flag(filter_valid_at(rates, as_of_date)).drop(
        "valid_from", "valid_to"
    )
    return _resolve_rates(
        amounts.join(valid_rates, list(RATE_KEY), "left"), keep_unconverted
    )


def with_rate_on_row_date(
    amounts: DataFrame,
    rates: DataFrame,
    date_col: str,
    bins: DateBins,
    *,
    keep_unconverted: bool = False
) -> DataFrame:
    """Add the ``rate`` valid on the date in each row's ``date_col`` column."""
    return _resolve_rates(
        point_in_time_join(amounts, _with_match_flag(rates), RATE_KEY, date_col, bins),
        keep_unconverted,
    )


def _with_match_flag(rates: DataFrame) -> DataFrame:
    """Add a ``quoted`` flag so that a matched row with a null rate can be distinguished from an unmatched row."""
    return rates.selectExpr("*", "true AS quoted")


def _resolve_rates(joined: DataFrame, keep_unconverted: bool) -> DataFrame:
    filtered = (
        joined
        if keep_unconverted
        else joined.filter("quoted OR currency_id = main_currency")
    )
    return filtered.withColumn(
        "rate", F.expr("IF(currency_id = main_currency, 1, rate)")
    ).drop("quoted")
