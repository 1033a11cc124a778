"""Top-1 per group: keep the latest version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_first(cols: Sequence[str]) -> list[Column]:
    """Sort expressions that put the largest value first and nulls last."""
    return [F.col(c).desc_nulls_last() for c in cols]


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order``.

    ``row_number() == 1`` lets Catalyst drop most losers before the shuffle.
    ``cluster_by``, a subset of ``keys``, shuffles all rows by that coarser key
    instead, so a following aggregation or window on a superset of it reuses the
    same partitioning: one exchange, not two. That pays where few rows lose.
    Null keys form a group like any other value.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
