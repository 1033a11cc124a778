"""The date spine and the calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.calendar import date_key, sunday_week_of_year

CALENDAR_START = dt.date(2022, 1, 1)

DIM_DATE_COLUMNS = [
    "date_id", "datestamp", "year", "month", "day_of_month", "day_of_week", "is_weekend",
    "week_of_year", "calendar_quarter", "year_quarter", "year_month",
]


def spine_days(as_of: dt.date, start: dt.date = CALENDAR_START) -> int:
    """Number of days in the spine ending with ``as_of``'s year."""
    return max((dt.date(as_of.year + 1, 1, 1) - start).days, 0)


def date_spine(spark: SparkSession, as_of: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """One row per day from ``start`` up to, not including, 1 January after ``as_of``'s year."""
    n = spine_days(as_of, start)
    return spark.range(n).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("datestamp")
    )


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar attributes keyed by the integer ``yyyyMMdd`` date id."""
    d = F.col("datestamp")
    return spine.select(
        date_key(d).alias("date_id"),
        d.alias("datestamp"),
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        sunday_week_of_year(d).alias("week_of_year"),
        F.quarter(d).cast("long").alias("calendar_quarter"),
        F.date_format(d, "yyyy-'Q'Q").alias("year_quarter"),
        F.date_format(d, "yyyy-MMM").alias("year_month"),
    )
