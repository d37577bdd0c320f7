"""Rounding that matches the warehouse semantics of the summary models.

Values are rounded per row, halves away from zero, on the double value. Spark's
``round(x, 0)`` on a double rounds HALF_UP on its decimal form, which is away from zero,
so rounding to an integer is exact. Rounding to ``p`` places is done by scaling by
``10**p`` first, rounding to an integer and unscaling; that avoids the differences
between engines in how they round a double to a number of decimal places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column) -> Column:
    """Nearest integer (as a double), halves away from zero; NULL stays NULL."""
    return F.round(col, 0)


def rounded_units(col: Column, divisor: float, scale: float) -> Column:
    """``round(col / divisor * scale)`` as a ``long``: the integer unit the summaries add.

    Summing these integers and dividing once keeps totals exact and independent of the
    order in which partitions are combined.
    """
    return round_half_away(col.cast("double") / F.lit(float(divisor)) * F.lit(float(scale))).cast("long")


def scaled_round(col: Column, divisor: float, places: int) -> Column:
    """``round(col / divisor, places)`` as a double, computed by scale, round and unscale."""
    scale = float(10 ** places)
    return round_half_away(col.cast("double") / F.lit(float(divisor)) * F.lit(scale)) / F.lit(scale)


def is_finite(col: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor positive or negative infinity."""
    c = col.cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
