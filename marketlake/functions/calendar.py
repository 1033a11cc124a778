"""Calendar expressions, all evaluated in the UTC session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of type-2 validity intervals.
EPOCH_START = "1970-01-01 00:00:00"
END_OF_TIME = "9999-12-31 23:59:59"


def epoch_start() -> Column:
    return F.to_timestamp(F.lit(EPOCH_START))


def end_of_time() -> Column:
    return F.to_timestamp(F.lit(END_OF_TIME))


def date_key(col: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date or timestamp, as a long."""
    return F.date_format(col, "yyyyMMdd").cast("long")


def hour_of_day(col: Column) -> Column:
    """UTC hour 0-23 of a timestamp, as a long."""
    return F.hour(col).cast("long")


def sunday_week_of_year(col: Column) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first Sunday are week 0."""
    return F.floor((F.dayofyear(col) + F.lit(7) - F.dayofweek(col)) / F.lit(7)).cast("long")


def minus_micro(col: Column) -> Column:
    """The instant one microsecond earlier."""
    return col - F.expr("INTERVAL 0.000001 SECOND")
