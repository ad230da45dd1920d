"""Decimal rules.

Spark keeps at most 38 digits; when a product or sum would need more it
drops fraction digits.  Operands are therefore narrowed to bounded widths
before arithmetic so that every intermediate result stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(col: Column | str, precision: int, scale: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({precision},{scale})")


def round_to(col: Column | str, scale: int, precision: int = 38) -> Column:
    """A decimal rounded half away from zero, with the type decimal(precision, scale).

    The cast alone rounds that way, and costs nothing where the type fits already.
    """
    return dec(col, precision, scale)


def div0(numerator: Column, denominator: Column) -> Column:
    """Ratio that is 0 for a zero divisor and NULL when an operand is NULL."""
    return (
        F.when(numerator.isNull() | denominator.isNull(), F.lit(None))
        .when(denominator == 0, F.lit(0))
        .otherwise(F.try_divide(numerator, denominator))
    )


def rounded_share(part: Column, whole: Column) -> Column:
    """Part of a whole, both with 6 decimals, rounded once to 4 decimals; 0 for a whole of zero.

    Computed in whole units of the sixth decimal, since a decimal quotient is
    itself rounded before it could be rounded to 4 decimals.
    """
    a, b = (F.abs(dec(c, 24, 6) * 1_000_000).cast("decimal(24,0)") for c in (part, whole))
    steps = F.call_function("div", a * 20_000 + b, F.nullif(b, F.lit(0).cast("decimal(24,0)")) * 2)
    sign = F.when((part < 0) != (whole < 0), -1).otherwise(1)
    return F.when(part.isNull() | whole.isNull(), F.lit(None)).when(whole == 0, F.lit(0)).otherwise(steps * sign).cast("decimal(34,0)") * F.lit("0.0001").cast("decimal(4,4)")


def times_rate(price: Column, rate: Column) -> Column:
    """Price decimal(38,6) times a rate decimal(38,10), exact: decimal(37,16)."""
    return dec(price, 18, 6) * dec(rate, 18, 10)


SHARES_AT_ONCE = 10**11


def shares_times_price(shares: Column, price16: Column) -> Column:
    """Shares times a 16-decimal price, exact: decimal(38,16).

    One product has room for 11 digits of shares.  The digits of a larger holding above
    those are multiplied on their own, by the price with its point moved, and added.
    """
    once = dec(shares, 11, 0) * dec(price16, 26, 16)
    rest = dec(shares % SHARES_AT_ONCE, 11, 0) * dec(price16, 26, 16)
    above = F.call_function("div", shares, F.lit(SHARES_AT_ONCE)).cast("decimal(11,0)")
    moved = (dec(price16, 25, 16) * F.lit(SHARES_AT_ONCE).cast("decimal(12,0)")).cast("decimal(26,5)")
    return F.when(F.abs(shares) < SHARES_AT_ONCE, once).otherwise(dec(rest, 37, 16) + dec(above * moved, 37, 16))


def value_plus_cash(value16: Column, cash6: Column) -> Column:
    """A 16-decimal amount plus a 6-decimal amount, exact: decimal(38,16)."""
    return dec(value16, 37, 16) + dec(cash6, 27, 6)
