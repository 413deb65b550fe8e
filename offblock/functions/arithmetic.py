"""Arithmetic helpers, mainly for exact integer division.

KPIs are rounded once, half away from zero. Floating-point and decimal averages round twice and
get some ties wrong, so division uses integers until the final scaling to decimal.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, least, lit, when, xxhash64


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def divide_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient x rounded half away from zero, computed as trunc(2x) - trunc(x)."""
    return truncating_divide(dividend * 2, divisor) - truncating_divide(
        dividend, divisor
    )


def from_hundredths(hundredths: Column) -> Column:
    """Convert integer hundredths to decimal(18,2); null on overflow."""
    return (hundredths.try_cast("decimal(18,0)") * lit(Decimal("0.01"))).cast(
        "decimal(18,2)"
    )


def ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` as decimal(18,2); null if ``count`` is 0 or on overflow."""
    hundredths = truncating_divide(total, count) * 100 + divide_half_up(
        total % count * 100, count
    )
    fits_bigint = F.abs(total.cast("double")) < F.abs(count) * 9e16
    return when(fits_bigint, from_hundredths(hundredths))


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as decimal(5,2); null if ``total`` is 0."""
    return ratio(part.cast("bigint") * 100, total).cast("decimal(5,2)")


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``. The value must not be null."""
    return least(greatest(value, lit(lower)), lit(upper))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1] that is stable across task retries."""
    return xxhash64(*columns) / 2.0**64 + 0.5
