"""Tests for column expressions, using exact Python arithmetic and hand-picked strings. Malformed values are synthetic."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from crewledger.functions import dates, money, text
from tests.building import make_df


def evaluate(spark, expression, schema, inputs):
    return dict(make_df(spark, schema, zip(inputs)).select("*", expression).collect())


def test_multiplying_by_rate_preserves_precision(spark):
    rng = random.Random(1)
    pairs = [
        (f"{rng.randint(-(10**24), 10**24)}e-12", f"{rng.randint(1, 10**11)}e-8")
        for _ in range(200)
    ]
    df = make_df(spark, "amount decimal(28,12), rate decimal(15,8)", pairs).withColumn(
        "coarse", F.round("amount", 2)
    )
    products_df = df.selectExpr(
        "*",
        money.multiply_precise_by_rate("amount", "rate"),
        money.multiply_by_rate("coarse", "rate"),
    )
    for row in products_df.collect():
        amount, rate, rounded_amount, precise_product, rounded_amount_product = map(
            Fraction, row
        )
        assert (precise_product, rounded_amount_product) == (
            amount * rate,
            rounded_amount * rate,
        )


def test_multiplying_by_large_count_preserves_precision(spark):
    expression = F.expr(money.multiply_precise_by_count("amount", "50000000001L"))
    assert evaluate(
        spark, expression, "amount decimal(29,12)", ["-2.000000000001"]
    ) == {Decimal("-2.000000000001"): Decimal("-100000000002.050000000001")}


def test_gross_up_rounding_matches_exact_division(spark):
    cases = {
        "870000000000.00435": "1000000000000.01",
        "870000000000.0043499999": "1000000000000",
        "-0.00435": "-0.01",
    }
    expected = {Decimal(net): Decimal(gross) for net, gross in cases.items()}
    expression = F.expr(money.cents(money.gross_up("net", Decimal("0.87"))))
    assert evaluate(spark, expression, "net decimal(38,10)", expected) == expected


def test_parse_price_returns_null_for_malformed_input(spark):
    expected = {
        " 12,5 ": Decimal("12.5"),
        "0.00000001": Decimal("1e-8"),
        "9999999": 9999999,
    }
    malformed = [
        "12345678",
        "1.123456789",
        "-1",
        "1e3",
        "1.",
        ".5",
        "1 000",
        "5\n",
        "\t5",
        "n/a",
        "",
        None,
    ]
    expected |= dict.fromkeys(malformed)
    assert (
        evaluate(spark, text.parse_price("price"), "price string", expected) == expected
    )


def test_parse_date_returns_null_for_malformed_input(spark):
    expected = {" 2024-02-29 ": date(2024, 2, 29)}
    malformed = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 10:00",
        "2024-02-09\n",
        "0000-01-01",
        "soon",
        None,
    ]
    expected |= dict.fromkeys(malformed)
    assert evaluate(spark, text.parse_date("day"), "day string", expected) == expected


def test_collapse_spaces_ignores_other_whitespace(spark):
    expected = {
        "  a   b ": "a b",
        " a": "a",
        "a\t\tb ": "a\t\tb ",
        "   ": "",
        None: None,
    }
    assert (
        evaluate(spark, text.collapse_spaces("name"), "name string", expected)
        == expected
    )


def test_sql_string_literal_escapes_quotes_and_backslashes(spark):
    raw_text = 'it\'s a \\n, "quoted" \\'
    assert spark.range(1).selectExpr(text.text_sql(raw_text)).first()[0] == raw_text


def test_month_start_returns_null_for_invalid_month_id(spark):
    expected = {202402: date(2024, 2, 1)} | dict.fromkeys(
        [202400, 202413, 5, -202401, 2**31 - 1, None]
    )
    assert (
        evaluate(spark, dates.month_start("mth_id"), "mth_id int", expected) == expected
    )
