"""Rounding that agrees with Python's ``round(x, n)`` bit for bit.

Python rounds the exact binary value of a double to ``n`` decimals, with ties
to even.  Spark's ``round`` rounds the shortest decimal form half-up, so the
two differ on values such as 0.5005.  Here the product ``x * 10**n`` is
computed together with its exact rounding error (Dekker's two-product), which
decides on which side of the half the true product lies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26/27-bit halves


def round_half_even(x: Column, digits: int) -> Column:
    """``x`` rounded to ``digits`` decimals exactly as Python's ``round`` does."""
    scale = float(10 ** digits)
    a = F.abs(x)
    y = a * F.lit(scale)
    c = a * F.lit(_SPLITTER)
    hi = c - (c - a)
    lo = a - hi
    err = (hi * F.lit(scale) - y) + lo * F.lit(scale)
    whole = F.floor(y).cast("double")
    beyond_half = (y - whole - F.lit(0.5)) + err
    up = (F.when(beyond_half > 0, F.lit(1.0))
          .when(beyond_half < 0, F.lit(0.0))
          .otherwise(F.pmod(whole, F.lit(2.0))))
    return F.signum(x) * ((whole + up) / F.lit(scale))
