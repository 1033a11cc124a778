"""Joins of the star schema: point-in-time lookup, exact look-back, denormalization."""

from __future__ import annotations

import weakref
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import percent_change

# Largest dimension, in rows, that is shipped whole to every task: under 100 MB even at
# 500 bytes a row, which names, URLs and validity columns stay well below.
BROADCAST_MAX_ROWS = 200_000


_KNOWN_ROWS: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def remember_rows(df: DataFrame, rows: int) -> DataFrame:
    """Record the counted size of a saved table so later broadcast checks need no job."""
    _KNOWN_ROWS[df] = rows
    return df


def row_count(df: DataFrame) -> int:
    """Rows of ``df``: the recorded count of a saved table, else a count job."""
    known = _KNOWN_ROWS.get(df)
    return known if known is not None else df.count()


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None
) -> tuple[DataFrame, bool]:
    """Broadcast hint for ``df`` only when its counted size is within ``max_rows``."""
    small = (rows if rows is not None else row_count(df)) <= max_rows
    return (F.broadcast(df) if small else df), small


def point_in_time_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    ts: str,
    take: Mapping[str, str],
    lo: str = "row_effective_time",
    hi: str = "row_expiration_time",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left-join each fact to the dimension version valid at its time.

    A version matches when its natural key equals ``fact_key`` and
    ``lo <= ts <= hi``. ``take`` maps output names to dimension columns. The
    equality always stays in the join, so the plan is a hash or sort-merge join,
    never a nested loop. A dimension within ``max_broadcast_rows`` is broadcast.
    A larger one is merged with the facts in time order instead, in parts of one
    key and UTC day, so a hot entity's facts spread over all its days. The
    versions of a key must not overlap.
    """
    d = dim.select(
        F.col(dim_key).alias("_pk"),
        F.col(lo).alias("_lo"),
        F.col(hi).alias("_hi"),
        *[F.col(src).alias(dst) for dst, src in take.items()],
    )
    d, small = broadcast_if_small(d, max_broadcast_rows, row_count(dim))
    if small:
        cond = (F.col(fact_key) == F.col("_pk")) & F.col(ts).between(F.col("_lo"), F.col("_hi"))
        return fact.join(d, cond, "left").drop("_pk", "_lo", "_hi")
    return as_of_join(fact, d, fact_key, ts, list(take))


def as_of_join(fact: DataFrame, versions: DataFrame, fact_key: str, ts: str, take: Sequence[str]) -> DataFrame:
    """Merge facts and versions in time order and carry the last version forward, day by day.

    Each (key, day) is a part of its own. What is valid when a day begins comes
    from a summary with one row per key and day, so no row is copied except one
    version per part. Reads the versions' key ``_pk``, their first and last time
    ``_lo`` and ``_hi``, and ``take``; of overlapping ones the latest counts.
    """
    place = lambda key, at, kind: [
        F.col(key).alias("_key"), F.to_date(at).alias("_day"), F.col(at).alias("_at"), F.lit(kind).alias("_kind")
    ]
    facts = fact.select(*place(fact_key, ts, 2), F.struct(*[F.col(c) for c in fact.columns]).alias("_fact"))
    opened = versions.where(F.col("_pk").isNotNull()).select(
        *place("_pk", "_lo", 1), F.struct("_lo", "_hi", *take).alias("_version")
    )
    days = facts.select("_key", "_day", F.lit(True).alias("_used")).distinct().unionByName(
        opened.groupBy("_key", "_day").agg(F.max_by("_version", "_at").alias("_latest")), allowMissingColumns=True
    ).groupBy("_key", "_day").agg(F.first("_latest", ignorenulls=True).alias("_latest"), F.max("_used").alias("_used"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        days.select("_key", "_day", "_used", F.last("_latest", ignorenulls=True).over(earlier).alias("_version"))
        .where(F.col("_used") & F.col("_version").isNotNull())
        .select("_key", "_day", F.col("_day").cast("timestamp").alias("_at"), F.lit(0).alias("_kind"), "_version")
    )
    merged = facts.unionByName(opened.unionByName(carried), allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_day").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    matched = merged.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).where("_kind = 2")
    valid = F.col("_at") <= F.col("_version._hi")
    return matched.select("_fact.*", *[F.when(valid, F.col("_version")[name]).alias(name) for name in take])


def lookback_change(
    df: DataFrame, key: str, ts: str, value: str, seconds: int, out: str
) -> DataFrame:
    """Percent change of ``value`` against the same key's row exactly ``seconds`` earlier.

    The earlier row must have exactly ``ts - seconds``; a row a few minutes off
    does not count. Null when there is no such row, its value is 0 or null, or
    the key is null. It is an equi-join on (key, time), which spreads a hot key
    over all its timestamps rather than one window partition.
    """
    earlier = df.select(
        F.col(key).alias("_lk"),
        (F.col(ts) + F.expr(f"INTERVAL {int(seconds)} SECONDS")).alias("_lt"),
        F.col(value).alias("_lv"),
    )
    cond = (F.col(key) == F.col("_lk")) & (F.col(ts) == F.col("_lt"))
    return (
        df.join(earlier, cond, "left")
        .withColumn(out, percent_change(F.col(value), F.col("_lv")))
        .drop("_lk", "_lt", "_lv")
    )


def denormalize(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    take: Mapping[str, str],
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left-join a dimension on its surrogate key, bringing ``take`` (output name -> column)."""
    d = dim.select(
        F.col(dim_key).alias("_dk"), *[F.col(src).alias(dst) for dst, src in take.items()]
    )
    d, _ = broadcast_if_small(d, max_broadcast_rows, row_count(dim))
    return fact.join(d, F.col(fact_key) == F.col("_dk"), "left").drop("_dk")
