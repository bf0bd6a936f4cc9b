"""Share price scenarios for equity, and the lineage of exchanged grants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.functions.dates import month_id
from crewledger.functions.money import cents
from crewledger.operators.graph import find_reachable_sinks
from crewledger.operators.temporal import DateBins, flatten_intervals_by_max
from crewledger.plans.compensation.equity import value_tranches

PRICE_PERCENTS = (50, 75, 100, 125, 150)


def compute_price_scenarios(
    tranches: DataFrame,
    prices: DataFrame,
    bins: DateBins,
    percents: Sequence[int] = PRICE_PERCENTS,
) -> DataFrame:
    """Value tranches per month, issuer and currency, with the day's highest share price scaled by each percentage.

    Tranches with the same share price and grant price are aggregated before being exploded into scenarios.
    """
    group_keys = ("mth_id", "vest_legal_entity_name", "grant_currency")
    max_prices = flatten_intervals_by_max(prices, ["class_code"], "price", bins)
    return (
        value_tranches(
            tranches.dropna(subset=["grant_price", "units"]), max_prices, bins
        )
        .withColumn("mth_id", month_id("schedule_date"))
        .groupBy(*group_keys, "price", "grant_price")
        .agg(
            F.expr("count(*) AS tranches"),
            F.expr("CAST(sum(units) AS DECIMAL(18,4)) AS units"),
        )
        .withColumn("price_percent", F.explode(F.lit(list(percents))))
        .selectExpr(
            "*",
            "CAST(price * price_percent * 0.01 - grant_price AS DECIMAL(19,10)) AS gain",
        )
        .groupBy("price_percent", *group_keys)
        .agg(
            F.expr("sum(tranches) AS tranche_count"),
            F.expr("sum(IF(gain <= 0, tranches, 0)) AS underwater_count"),
            F.expr(cents("sum(units * IF(gain > 0, gain, 0.0))", 28)).alias(
                "vest_value"
            ),
        )
    )


def trace_grant_lineage(equity_grants: DataFrame) -> DataFrame:
    """Map each exchanged grant to all of its final replacements, or to nulls if its exchanges lead only to cycles."""
    edges = equity_grants.selectExpr(
        "grant_id AS src", "explode(deals.grant_id_to) AS dst"
    ).join(equity_grants.selectExpr("grant_id AS dst"), "dst", "left_semi")
    exchanged_grants = edges.select("src").distinct()
    lineage = exchanged_grants.join(find_reachable_sinks(edges), "src", "left")
    return lineage.selectExpr("src AS grant_id", "dst AS final_grant_id", "hops")
