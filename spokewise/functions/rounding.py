"""Exact decimal rounding of doubles, in native expressions.

Spark's ``round``/``bround`` act on the shortest decimal text of a double,
not on its exact binary value, so 2.675 rounds to 2.68 although the double is
2.67499999...  ``round2_half_even_exact`` rounds the exact binary value to two
places, halves to even, which is what Python's ``round(x, 2)`` returns.

Means of durations are computed from whole hundredths summed as integers:
the result does not depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dekker's splitting constant 2**27 + 1 for IEEE doubles.
_SPLITTER = 134217729.0


def round2_half_even_exact(c: Column | str) -> Column:
    """Round a double to 2 places on its exact binary value, halves to even.

    p = x * 100 is rounded; only when p lands exactly on a half can that
    rounding have moved the true product across the tie.  The exact error
    of the product is recovered with Dekker's split (x = hi + lo, hi*100 and
    lo*100 exact), and decides the direction.
    """
    x = F.col(c) if isinstance(c, str) else c
    p = x * F.lit(100.0)
    split = x * F.lit(_SPLITTER)
    hi = split - (split - x)
    lo = x - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    tie = (p - F.floor(p).cast("double")) == F.lit(0.5)
    scaled = (F.when(tie & (err > 0), F.ceil(p).cast("double"))
              .when(tie & (err < 0), F.floor(p).cast("double"))
              .otherwise(F.rint(p)))
    return scaled / F.lit(100.0)


def hundredths(c: Column | str) -> Column:
    """A value already rounded to 2 places as a whole number of hundredths (BIGINT)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.rint(x * F.lit(100.0)).cast("long")


def mean_from_hundredths(total: Column, n: Column) -> Column:
    """Mean of values given the exact sum of their hundredths and their count (one rounding)."""
    return total.cast("double") / (n * F.lit(100)).cast("double")


def round_hundredths_half_away(total: Column, n: Column) -> Column:
    """Mean rounded to 2 places with halves away from zero, from a hundredths sum and a count.

    Exact integer arithmetic: round(|S| / n) = floor((2|S| + n) / 2n).
    """
    magnitude = floor_div(F.abs(total) * F.lit(2) + n, n * F.lit(2))
    signed = F.when(total < 0, -magnitude).otherwise(magnitude)
    return signed.cast("double") / F.lit(100.0)


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative BIGINTs, rounded down.

    a - (a mod b) is an exact multiple of b, so the division is exact.
    """
    return ((a - F.pmod(a, b)) / b).cast("long")
