"""Equity valuation at vesting: units multiplied by the share price's gain over the grant price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.config import DEFAULT_RULES, OPEN_END_DATE, Rules
from crewledger.functions.conditions import all_pass
from crewledger.functions.dates import date_sql
from crewledger.functions.money import (
    cents,
    multiply_precise_by_count,
    multiply_precise_by_rate,
)
from crewledger.functions.text import parse_price
from crewledger.operators.temporal import (
    DateBins,
    point_in_time_join,
    points_to_intervals,
)
from crewledger.plans.compensation.currency import with_rate_on_row_date
from crewledger.plans.compensation.windows import ReportCalendar, sum_by_window
from crewledger.sources.lookups import filter_lookups


def get_manual_prices(lookups: DataFrame) -> DataFrame:
    """Return manually entered share prices as an interval table keyed by ``class_code``."""
    return (
        filter_lookups(lookups, "GRANT_PRICE", "RU")
        .withColumn("price", parse_price("description"))
        .selectExpr(
            "attribute1 AS class_code",
            "'manual' AS price_source",
            "start_date_active AS valid_from",
            f"coalesce(end_date_active, {date_sql(OPEN_END_DATE)}) AS valid_to",
            "price",
        )
    )


def get_market_prices(lookups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return daily closing prices, each valid until the next. All market-priced share classes use the same series."""
    closing_prices = (
        filter_lookups(lookups, "SHARE_CLOSE")
        .filter("start_date_active IS NOT NULL")
        .groupBy("lookup_type", F.expr("start_date_active AS valid_from"))
        .agg(F.max(parse_price("description")).alias("price"))
    )
    market_classes = (
        filter_lookups(lookups, "SHARE_CLASS", "US")
        .filter(F.col("attribute1") == rules.market_class_marker)
        .agg(F.collect_list("lookup_code"))
    )
    return (
        points_to_intervals(closing_prices, ["lookup_type"], OPEN_END_DATE)
        .withColumn("classes", market_classes.scalar())
        .selectExpr("*", "explode_outer(classes) AS class_code")
        .filter("class_code IS NOT NULL")
        .selectExpr(
            "class_code", "'market' AS price_source", "valid_from", "valid_to", "price"
        )
    )


def build_price_book(lookups: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Union the manual and market prices. Neither takes precedence where they overlap."""
    return get_manual_prices(lookups).unionByName(get_market_prices(lookups, rules))


def grant_eligibility_checks(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the conditions a grant must satisfy, keyed by failure reason.

    A grant is excluded if all of its deals exchanged it for another grant, because the successor is counted instead.
    """
    return {
        "undeclared": F.expr("declared = 'Y'"),
        "void": _is_not_void("grant_status", rules),
        "exchanged": F.expr(
            "coalesce(array_size(deals), 0) = 0 OR exists(deals.grant_id_to, id -> id IS NULL)"
        ),
    }


def filter_eligible_grants(
    equity_grants: DataFrame, lookups: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the grants that pass :func:`grant_eligibility_checks`, with the holder's ``login`` and the issuer name."""
    issuers = filter_lookups(lookups, "VEST_ENTITY", "US").selectExpr(
        "lookup_code AS entity_id", "meaning AS vest_legal_entity_name"
    )
    eligible_grants = equity_grants.filter(
        all_pass(grant_eligibility_checks(rules).values())
    )
    return eligible_grants.selectExpr("*", "lower(holder_login) AS login").join(
        issuers, "entity_id", "left"
    )


def get_vesting_tranches(
    grants: DataFrame, calendar: ReportCalendar, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Explode current schedules into one row per tranche in the report range, with ``schedule_date`` and ``units``."""
    return (
        grants.selectExpr("*", "inline(schedules)")
        .filter(f"date_to = {date_sql(rules.max_date)}")
        .filter(_is_not_void("schedule_status", rules))
        .selectExpr("*", "inline(tranches)")
        .filter(
            f"schedule_date >= {date_sql(calendar.first_day)} AND schedule_date <= {date_sql(calendar.last_day)}"
        )
        .withColumnRenamed("schedule_amount", "units")
        .drop("schedules", "deals", "tranches")
    )


def value_tranches(tranches: DataFrame, prices: DataFrame, bins: DateBins) -> DataFrame:
    """Add the ``price`` on the vest date (0 if missing) and the resulting ``amount`` in the grant currency."""
    return (
        point_in_time_join(tranches, prices, ["class_code"], "schedule_date", bins)
        .withColumn("price", F.expr("coalesce(price, 0.0)"))
        .selectExpr(
            "*", "units * (greatest(price, grant_price) - grant_price) AS amount"
        )
    )


def vesting_sums(
    valued_tranches: DataFrame,
    rates: DataFrame,
    calendar: ReportCalendar,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum ``vest_le`` per login, issuer and reporting window, converting at each vest date's exchange rate.

    The tranches must include the holder's main currency, rate type and ``profile_rows`` count.
    """
    amounts = valued_tranches.withColumnsRenamed(
        {"grant_currency": "currency_id", "schedule_date": "pay_date"}
    )
    entries = (
        with_rate_on_row_date(
            amounts,
            rates,
            "pay_date",
            calendar.bins,
            keep_unconverted=rules.keep_unconverted,
        )
        .withColumn(
            "amount", F.expr(multiply_precise_by_count("amount", "profile_rows"))
        )
        .withColumns(
            {
                "amount": F.expr(multiply_precise_by_rate("amount", "rate")),
                "measure": F.lit("vest_le"),
            }
        )
    )
    return sum_by_window(entries, ["vest_le"], calendar, per=["vest_legal_entity_name"])


def sum_vesting_by_person(
    issuer_sums: DataFrame, calendar: ReportCalendar
) -> DataFrame:
    """Aggregate the already rounded issuer sums per login: their total as ``vest`` and the breakdown as ``issuers``.

    The collected array is bounded by the size of the small issuer lookup.
    """
    totals_sql = ", ".join(
        f"{index}, {cents(f'sum(vest_le[{index}])')}"
        for index in range(len(calendar.windows))
    )
    return issuer_sums.groupBy("login").agg(
        F.expr(f"map({totals_sql}) AS vest"),
        F.expr("collect_list(struct(vest_legal_entity_name, vest_le)) AS issuers"),
    )


def _is_not_void(status_col: str, rules: Rules) -> Column:
    status = F.col(status_col)
    return all_pass(
        [
            status.isNotNull(),
            *(~status.like(pattern) for pattern in rules.void_status_patterns),
        ]
    )
