"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_change(now: Column, then: Column) -> Column:
    """``(now / then - 1) * 100``; null when ``then`` is 0 or null."""
    return (F.try_divide(now, F.nullif(then, F.lit(0.0))) - F.lit(1.0)) * F.lit(100.0)


def seconds_half_even(ms: Column) -> Column:
    """Epoch milliseconds to whole seconds, x.500 going to the even second."""
    return F.bround(ms.cast("decimal(20,0)") / F.lit(1000), 0).cast("long")
