"""Type-2 slowly changing dimensions from ordered snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.calendar import end_of_time, epoch_start, minus_micro


def attribute_fingerprint(df: DataFrame, key: str, attrs: Sequence[str], out: str = "scd_hash") -> DataFrame:
    """Distinct rows with a hash of the key and tracked attributes, not the time.

    The hash serializes the values as JSON, nulls kept, so a null and an empty
    string hash differently; change detection itself compares the values.
    """
    payload = F.to_json(
        F.struct(F.col(key), *[F.col(a) for a in attrs]), {"ignoreNullFields": "false"}
    )
    return df.distinct().withColumn(out, F.md5(payload))


def compact_changes(df: DataFrame, key: str, ts: str, attrs: Sequence[str]) -> DataFrame:
    """Keep each entity's first row and every row whose attributes differ from the row before.

    A, A, B, A gives A, B, A. Attributes compare null-safely: null equals null
    and differs from any value; text compares exactly.
    """
    w = Window.partitionBy(key).orderBy(ts)
    cur = F.struct(*[F.col(a) for a in attrs])
    prev = F.lag(cur).over(w)
    return (
        df.withColumn("_prev", prev)
        .where(F.col("_prev").isNull() | ~cur.eqNullSafe(F.col("_prev")))
        .drop("_prev")
    )


def validity_intervals(
    df: DataFrame, key: str, ts: str, prefix: str = "row_"
) -> DataFrame:
    """Turn each entity's versions into inclusive validity intervals.

    The first version is backdated to 1970-01-01 00:00:00 so earlier facts still
    resolve; each version ends one microsecond before the next starts; the last
    ends at 9999-12-31 23:59:59 and is the current one.
    """
    w = Window.partitionBy(key).orderBy(ts)
    nxt = F.lead(ts).over(w)
    first = F.row_number().over(w) == 1
    return (
        df.withColumn("_next", nxt)
        .withColumn("_first", first)
        .withColumn(
            f"{prefix}effective_time", F.when(F.col("_first"), epoch_start()).otherwise(F.col(ts))
        )
        .withColumn(
            f"{prefix}expiration_time",
            F.when(F.col("_next").isNull(), end_of_time()).otherwise(minus_micro(F.col("_next"))),
        )
        .withColumn("current_row_indicator", F.col("_next").isNull())
        .drop("_next", "_first")
    )


def scd2_versions(df: DataFrame, key: str, ts: str, attrs: Sequence[str]) -> DataFrame:
    """Compacted versions with validity intervals; both windows share one shuffle by ``key``."""
    return validity_intervals(compact_changes(df, key, ts, attrs), key, ts)
