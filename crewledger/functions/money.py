"""Exact decimal arithmetic.

Spark silently reduces the scale of a product whose precision would exceed 38 digits. Operands are
cast to narrower types to prevent this, and amounts are rounded only once, by :func:`cents`.
The functions return SQL strings, so they compose and are cheap to build for hundreds of columns.
"""

from decimal import Decimal


def cents(amount: str, precision: int = 18) -> str:
    """Round to two decimal places, with ties rounded away from zero (HALF_UP)."""
    return f"CAST(round({amount}, 2) AS DECIMAL({precision},2))"


def multiply_by_count(amount: str, count: str) -> str:
    """Multiply a scale-2 amount by an integer count."""
    return f"({amount} * CAST({count} AS DECIMAL(19,0)))"


def multiply_by_rate(amount: str, rate: str) -> str:
    """Multiply a scale-2 amount by an exchange rate, keeping all 10 decimal places."""
    return f"(CAST({amount} AS DECIMAL(22,2)) * CAST({rate} AS DECIMAL(15,8)))"


def multiply_precise_by_count(amount: str, count: str) -> str:
    """Multiply a scale-12 amount by an integer count."""
    return f"CAST(IF({count} = 1, {amount}, {_split_product(amount, count, 12)}) AS DECIMAL(30,12))"


def multiply_precise_by_rate(amount: str, rate: str) -> str:
    """Multiply a scale-12 amount by an exchange rate, keeping all 20 decimal places."""
    return _split_product(amount, f"CAST({rate} AS DECIMAL(15,8))", 20)


def gross_up(net_amount: str, net_factor: Decimal) -> str:
    """Return the pre-tax amount, with enough scale for :func:`cents` to round it like the exact quotient."""
    return (
        f"(CAST({net_amount} AS DECIMAL(28,10)) / CAST({net_factor} AS DECIMAL(5,4)))"
    )


def _split_product(amount: str, factor: str, scale: int) -> str:
    """Multiply the integer and fractional parts separately, since a single product would exceed 38 digits."""
    integer_part = f"CAST(CAST({amount} AS BIGINT) AS DECIMAL(18,0))"
    fractional_part = f"CAST({amount} - {integer_part} AS DECIMAL(12,12))"
    products = (
        f"CAST({part} * {factor} AS DECIMAL(37,{scale}))"
        for part in (integer_part, fractional_part)
    )
    return f"({' + '.join(products)})"
