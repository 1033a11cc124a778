"""Raw-zone addressing and landing of replies.

Every reply with a body lands, valid or not, under
``<feed>/year=YYYY/month=MM/day=DD/``. A history reply is named by its entity
and the start day of the requested interval, so a re-request replaces the
earlier object; a snapshot is named by its own time in seconds, so snapshots
accumulate. In the raw zone many objects share a file: each row carries its
object name, and the latest landing of a name wins on read.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketlake.feeds import HISTORY_FEEDS
from marketlake.functions.numeric import seconds_half_even
from marketlake.operators.dedup import keep_latest
from marketlake.plans.ingest.envelopes import with_payload
from marketlake.sources.lake import json_scan

log = logging.getLogger(__name__)

RAW_COLUMNS = [
    "object_name", "feed", "entity_id", "landing_day", "response_id", "fetched_at",
    "is_valid", "payload",
]
# What each line of the raw zone holds; the folders add feed, year, month and day.
RAW_SCHEMA = StructType(
    [
        StructField("object_name", StringType()),
        StructField("entity_id", StringType()),
        StructField("landing_day", DateType()),
        StructField("response_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("is_valid", BooleanType()),
        StructField("payload", StringType()),
    ]
)


def history_day() -> Column:
    """Landing day of a history reply: that of the requested interval, or of its arrival without one."""
    return F.coalesce(
        F.to_date(F.timestamp_millis(F.col("interval_start_ms"))), F.to_date(F.col("fetched_at"))
    )


def with_landing_address(replies: DataFrame) -> DataFrame:
    """Add ``landing_day`` and ``object_name`` to validated replies (see ``with_payload``)."""
    history = F.col("feed").isin(*HISTORY_FEEDS)
    snap_s = F.coalesce(
        seconds_half_even(F.col("address_ms")), F.unix_seconds(F.col("fetched_at"))
    )
    day = F.when(history, history_day()).otherwise(F.to_date(F.timestamp_seconds(snap_s)))
    stamp = F.date_format(F.col("landing_day"), "yyyyMMdd")
    name = F.when(
        history, F.concat_ws("_", F.col("feed"), F.col("entity_id"), stamp)
    ).otherwise(
        F.concat_ws("_", F.col("feed"), F.col("entity_id"), stamp, snap_s.cast("string"))
    )
    folder = F.concat(
        F.col("feed"),
        F.lit("/year="), F.date_format("landing_day", "yyyy"),
        F.lit("/month="), F.date_format("landing_day", "MM"),
        F.lit("/day="), F.date_format("landing_day", "dd"),
        F.lit("/"),
    )
    return replies.withColumn("landing_day", day).withColumn(
        "object_name", F.concat(folder, name, F.lit(".json"))
    )


def addressed_replies(replies: DataFrame, keep_missing: bool = False) -> DataFrame:
    """Replies with a body, validated, normalized and addressed; on request also those without."""
    return with_landing_address(with_payload(replies, keep_missing))


def landing_addresses(replies: DataFrame) -> DataFrame:
    """Each reply's raw-zone day and object name, valid or not."""
    return addressed_replies(replies).select(
        "response_id", "feed", "entity_id", "landing_day", "object_name"
    )


def latest_per_object(landed: DataFrame) -> DataFrame:
    """The winning reply of each object name: latest ``fetched_at``, then larger id."""
    return keep_latest(
        landed, ["object_name"], [F.col("fetched_at").desc(), F.col("response_id").desc()]
    )


def land_raw(addressed: DataFrame, raw_root: str) -> None:
    """Append addressed replies with a body to the raw zone as JSON lines under feed/year/month/day."""
    out = addressed.where(F.col("body").isNotNull()).select(
        *RAW_COLUMNS,
        F.date_format("landing_day", "yyyy").alias("year"),
        F.date_format("landing_day", "MM").alias("month"),
        F.date_format("landing_day", "dd").alias("day"),
    )
    folders = ["feed", "year", "month", "day"]
    out.hint("rebalance", *folders).write.mode("append").partitionBy(*folders).json(raw_root)


def read_raw(
    spark: SparkSession,
    raw_root: str,
    start_day: dt.date | None = None,
    end_day: dt.date | None = None,
    feed: str | None = None,
    cells: Mapping[str, Collection[dt.date]] | None = None,
) -> DataFrame:
    """Winning objects landed in ``[start_day, end_day]``, from one scan of that day range.

    ``cells`` may name single landing days of each feed instead. The day and feed filters are on the partition columns, so folders outside
    them are never listed or read; they apply before the latest-landing
    window, which cannot pass a filter on a column it does not partition by.
    """
    df = json_scan(spark, raw_root, RAW_SCHEMA)
    if "feed" not in df.columns:  # nothing has landed yet
        return spark.createDataFrame([], RAW_SCHEMA).select("*", F.lit(None).cast("string").alias("feed")).select(*RAW_COLUMNS)
    if feed is not None:
        df = df.where(F.col("feed") == feed)
    day = _raw_day()
    if start_day is not None:
        df = df.where(day >= F.lit(start_day))
    if end_day is not None:
        df = df.where(day <= F.lit(end_day))
    if cells is not None:
        chosen = F.lit(False)
        for name, days in cells.items():
            chosen = chosen | ((F.col("feed") == name) & day.isin(*days))
        df = df.where(chosen)
    return latest_per_object(df.select(*RAW_COLUMNS))


def _raw_day() -> Column:
    return F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))


def landed_days(
    spark: SparkSession, raw_root: str, start_day: dt.date, end_day: dt.date
) -> set[dt.date]:
    """Landing days in ``[start_day, end_day]`` that hold any object (bounded by the range)."""
    days = (
        json_scan(spark, raw_root, RAW_SCHEMA)
        .where((_raw_day() >= F.lit(start_day)) & (_raw_day() <= F.lit(end_day)))
        .select(_raw_day().alias("d"))
        .distinct()
    )
    return {r["d"] for r in days.collect()}


def warn_empty(empty: DataFrame) -> None:
    """Log each valid history reply that brought no data; rows come to the log one partition at a time."""
    for row in empty.select("response_id", "feed", "entity_id").toLocalIterator(prefetchPartitions=True):
        log.warning("reply %d of %s for %s is empty", row["response_id"], row["feed"], row["entity_id"])
