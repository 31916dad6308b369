"""Numeric measures: rounding, money sums and temperature conversion.

Rounding is half away from zero.  Where a result must be exact (means of
integers, sums of two-decimal prices, Celsius-to-Fahrenheit of tenths) the
arithmetic runs in integers or decimals so the order in which Spark adds
partial results cannot change the rounded value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to add money exactly; ten places keep any landed fraction.
MONEY = "decimal(30,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round a number to ``scale`` places, ties away from zero, as a double.

    The value is rounded as a decimal, so a double such as ``1.005`` (whose
    shortest text is ``1.005``) rounds to ``1.01``.
    """
    c = _col(c)
    # Numbers too large for the decimal have no places to round.
    return F.coalesce(F.round(c.try_cast("decimal(38,12)"), scale).cast("double"), c.cast("double"))


def exact_mean_rounded(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """``total / count`` of integers, rounded half away from zero, exactly.

    Integer division avoids any binary fraction: with ``m = 10**scale`` the
    result is ``sign(total) * ((2*m*|total| + count) div (2*count)) / m``.
    Null when ``count`` is zero or null.
    """
    total, count = _col(total).cast("long"), _col(count).cast("long")
    m = 10**scale
    magnitude = (F.lit(2 * m) * F.abs(total) + count).cast("long")
    # The floor of a double quotient can be one off for very large magnitudes;
    # the two integer checks below correct it so the result is exact.
    q = F.floor(F.try_divide(magnitude, F.lit(2) * count)).cast("long")
    q = F.when(q * (F.lit(2) * count) > magnitude, q - 1).otherwise(q)
    q = F.when((q + 1) * (F.lit(2) * count) <= magnitude, q + 1).otherwise(q)
    signed = F.when(total < 0, -q).otherwise(q)
    return F.when(count > 0, signed.cast("double") / F.lit(float(m)))


def money(c: Column | str) -> Column:
    """A price or amount as an exact decimal (null if it does not fit without loss)."""
    c = _col(c)
    exact = c.try_cast(MONEY)
    return F.when(exact.cast("double") == c.cast("double"), exact)


def exact_sum(c: Column | str) -> Column:
    """The sum of prices or amounts as a double, in whatever order they are added.

    Values that fit a decimal are summed exactly; the others, too large or
    with too many places, are added as doubles.  Null without any value.
    """
    c = _col(c)
    exact, rest = F.sum(money(c)), F.sum(F.when(money(c).isNull(), c.cast("double")))
    return F.when(rest.isNull(), exact.cast("double")).otherwise(rest + F.coalesce(exact.cast("double"), F.lit(0.0)))


def fahrenheit_from_tenths(c: Column | str, scale: int = 2) -> Column:
    """Tenths of a degree Celsius to Fahrenheit, rounded half away from zero.

    ``t * 0.1 * 1.8 + 32`` is evaluated in decimal arithmetic: -148 gives
    5.36, 0 gives 32.0 and 50 gives 41.0.  Values too large for the decimal are
    converted as doubles; NaN gives null.
    """
    c = _col(c)
    t = c.try_cast("decimal(24,6)")
    f = t * F.lit(0.18).cast("decimal(4,2)") + F.lit(32)
    large = F.when(~F.isnan(c.cast("double")), c.cast("double") * 0.18 + 32)
    return F.coalesce(F.round(f, scale).cast("double"), large)
