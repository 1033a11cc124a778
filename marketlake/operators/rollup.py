"""Roll observations up to coarser time grains with one hash aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_rollup(
    df: DataFrame, group: Sequence[Column | str], ts: str, means: Sequence[str]
) -> DataFrame:
    """Per group: the earliest timestamp and the unweighted mean of each measure.

    The group's time is its earliest observation, not the top of the period.
    Means ignore nulls; an all-null mean is null.
    """
    aggs = [F.min(ts).alias(ts)] + [F.avg(m).alias(m) for m in means]
    return df.groupBy(*group).agg(*aggs)


def candle_rollup(
    df: DataFrame,
    group: Sequence[Column | str],
    ts: str,
    out_ts: str | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Per group: an OHLCV candle over the rows, in one partial and final aggregate.

    Open is the open of the earliest row and close the close of the latest row,
    even when null; high, low and volume are max, min and sum ignoring nulls.
    ``ts`` must be unique within a group, which holds after deduplication.
    """
    out_ts = out_ts or ts
    aggs = [
        F.min(ts).alias(out_ts),
        F.min_by("open", ts).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", ts).alias("close"),
        F.sum("volume").alias("volume"),
    ]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*group).agg(*aggs)
