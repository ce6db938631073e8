"""Rounding rules.

Three rounding conventions meet in this domain and they disagree on ties:

* ``round_half_even`` scales by 10^d, rounds the binary value half to even and
  scales back (the dataframe-library convention used for unit prices, distances,
  percent errors and model figures);
* ``round_half_away`` rounds half away from zero on the decimal value (the SQL
  ``ROUND`` used by the market reports).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, decimals: int = 0) -> Column:
    if decimals == 0:
        return F.rint(col)
    scale = float(10 ** decimals)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def round_half_away(col: Column, decimals: int = 0) -> Column:
    return F.round(col, decimals)


def scaled_long(col: Column, decimals: int) -> Column:
    """A value with known decimals as an exact integer count of 10^-d units.

    Summing these integers is exact and independent of row order, so means of
    rounded values agree across engines and partitionings.
    """
    return F.rint(col * F.lit(float(10 ** decimals))).cast("bigint")


def exact_mean_half_even(col: Column, decimals: int) -> Column:
    """Mean of values with ``decimals`` decimals, rounded half to even, computed exactly.

    Values are summed as integer units of 10^-d (exact and order-free), so a
    mean lying exactly on a rounding tie is rounded the same way on every
    engine and partitioning.  An aggregate expression; null without values.
    """
    units = F.sum(scaled_long(col, decimals))
    n = F.count(col)
    return F.when(n > 0, F.rint(units / n) / F.lit(float(10 ** decimals)))
