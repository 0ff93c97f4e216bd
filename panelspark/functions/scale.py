"""Scaling of values for bars and colour ramps, and null-aware differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bar_length(value: Column, hi: Column) -> Column:
    """``value / hi``: a bar against the slice maximum; null when the maximum is 0."""
    return F.try_divide(value, hi)


def intensity(value: Column, lo: Column, hi: Column) -> Column:
    """Position of ``value`` between ``lo`` and ``hi``; null when they are equal."""
    return F.when(hi != lo, (value - lo) / (hi - lo))


def subtract_fill_zero(a: Column, b: Column) -> Column:
    """``a - b`` where one missing side counts as 0 and two missing sides stay missing."""
    zero = F.lit(0.0)
    return F.when(F.coalesce(a, b).isNotNull(), F.coalesce(a, zero) - F.coalesce(b, zero))
