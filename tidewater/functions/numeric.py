"""Exact rounding helpers.

Means are rounded from exact decimal sums rather than from a floating-point average,
so the fourth decimal does not depend on summation order or partitioning. Values too
large for these decimals (1e12 and more) are summed as doubles beside them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values are carried as decimal(20, 8) while summing: 12 integer digits, 8 fractional.
VALUE_DECIMAL = "decimal(20,8)"
_INT = "decimal(38,0)"


def exact(c: Column) -> Column:
    """A double as an exact decimal; NaN, null and out-of-range values become null."""
    return F.when(~F.isnan(c), c.try_cast(VALUE_DECIMAL))


def outsized(c: Column) -> Column:
    """A double that ``exact`` can't hold; null for all other values."""
    return F.when(c.isNotNull() & ~F.isnan(c) & exact(c).isNull(), c)


def mean_with_outsized(total: Column, n: Column, large: Column, digits: int = 4) -> Column:
    """The mean of ``n`` values: ``total`` sums the exact ones, ``large`` the outsized ones (null without any)."""
    inexact = F.round((F.coalesce(total.cast("double"), F.lit(0.0)) + large) / n, digits)
    return F.when(large.isNull(), mean_half_up(total, n, digits)).otherwise(inexact)


def mean_of(c: Column, digits: int = 4) -> Column:
    """Aggregate: the rounded mean of the non-null, non-NaN values of a double."""
    usable = F.count(F.when(~F.isnan(c), c))
    return mean_with_outsized(F.sum(exact(c)), usable, F.sum(outsized(c)), digits)


def mean_half_up(total: Column, n: Column, digits: int = 4, frac_digits: int = 10) -> Column:
    """Round ``total / n`` half away from zero to ``digits`` places; null when ``n`` is 0.

    ``total`` is an exact decimal sum with at most ``frac_digits`` fractional digits. The
    quotient ``(2*|total|*10^digits + n) / (2n)`` is taken with an exact integer remainder,
    so no intermediate rounding happens whatever the group size.
    """
    f = 10 ** frac_digits
    mag = (F.abs(total) * F.lit(f)).cast(_INT)
    den = (n.cast(_INT) * F.lit(2 * f)).cast(_INT)
    num = (mag * F.lit(2 * 10 ** digits) + n.cast(_INT) * F.lit(f)).cast(_INT)
    q = ((num - num % den) / den).cast(_INT)
    signed = F.when(total < 0, -q).otherwise(q)
    return F.when(n > 0, (signed / F.lit(10 ** digits)).cast("double"))


def units(c: Column, digits: int = 4) -> Column:
    """A value already rounded to ``digits`` places as an exact decimal."""
    return F.round(c, digits).try_cast(VALUE_DECIMAL)
