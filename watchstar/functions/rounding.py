"""Exact rounding as column expressions.

Ratios are rounded with integer arithmetic, never by rounding a double, so a
result does not depend on how the quotient happened to be represented in
binary. All helpers stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(numerator: Column, denominator: Column | int) -> Column:
    """Integral division of 64-bit integers, truncating toward zero."""
    den = denominator if isinstance(denominator, Column) else F.lit(denominator)
    return F.call_function("div", numerator, den)


def round_ratio(numerator: Column, denominator: Column, digits: int, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded to ``digits`` decimals, halves away from zero.

    Both inputs are integers. The result is a double, NULL when the denominator is
    NULL or not positive. Exact for any 64-bit inputs that do not overflow.
    """
    unit = 10**digits
    magnitude = int_div(F.abs(numerator) * (2 * scale * unit) + denominator, denominator * 2)
    signed = F.when(numerator < 0, -magnitude).otherwise(magnitude)
    return F.when(denominator > 0, signed / F.lit(float(unit)))


def round_half_even_div(numerator: Column, denominator: int) -> Column:
    """``numerator / denominator`` rounded to an integer, halves to even (as Python's round)."""
    magnitude = F.abs(numerator)
    quotient = int_div(magnitude, denominator)
    twice_rest = (magnitude - quotient * denominator) * 2
    up = (twice_rest > denominator) | ((twice_rest == denominator) & (quotient % 2 == 1))
    rounded = quotient + F.when(up, 1).otherwise(0)
    return F.when(numerator < 0, -rounded).otherwise(rounded)


def minutes_to_tenths_of_hours(minutes: Column) -> Column:
    """Hours to one decimal, rounded as Python rounds the double ``minutes / 60``.

    Python rounds the exact binary value of the double, ties to even. For whole
    minutes the decimal quotient lands on a tie exactly when ``minutes % 6 == 3``;
    there the double sits just above or below the tie (or on it for multiples of
    15) and that decides. ``64x - m`` and ``4x`` are both exact in binary, so
    comparing them compares ``60x`` with ``m`` without rounding error.
    """
    m = F.abs(minutes)
    x = m.cast("double") / F.lit(60.0)
    tenths = int_div(m, 6)
    rest = m - tenths * 6
    above = x * 64.0 - m.cast("double")
    four_x = x * 4.0
    round_up = (
        F.when(rest > 3, True)
        .when(rest < 3, False)
        .when(above > four_x, True)
        .when(above < four_x, False)
        .otherwise(tenths % 2 == 1)
    )
    rounded = tenths + F.when(round_up, 1).otherwise(0)
    signed = F.when(minutes < 0, -rounded).otherwise(rounded)
    return signed / F.lit(10.0)
