"""Type-2 dimensions whose snapshots arrive late, in any order and any grouping.

A late snapshot can split a version, move its bounds or join two, so the
dimension keeps every entity's last snapshot of each day, each with the version
that it opens, if any. A batch puts its snapshots into these chains and derives
the versions of the entities it touches anew. A version's key belongs to the
snapshot that opens it: it is given once, when the snapshot arrives, and never
to another.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from marketlake.functions.calendar import end_of_time, epoch_start, minus_micro
from marketlake.operators.dedup import keep_latest, latest_first
from marketlake.operators.scd2 import attribute_fingerprint
from marketlake.plans.marts import conform
from marketlake.plans.marts.star import ASSET_ATTRIBUTES, EXCHANGE_ATTRIBUTES, VALIDITY
from marketlake.sources.versions import partition_name, read_versions, replace_partitions
from marketlake.streaming.merge import with_bucket

#: Hash buckets of a dimension: the part of it that a late snapshot rewrites. One suits a few million daily snapshots.
BUCKETS = 8


@dataclass(frozen=True)
class Snapshots:
    """How the snapshots of one kind of entity make up its dimension."""

    entity: str
    day: str
    time: str
    attributes: list[str]
    order: list[str]  # what decides between snapshots of a day, most important first


ASSETS = Snapshots(
    "asset_id", "date", "timestamp_utc", ASSET_ATTRIBUTES,
    ["timestamp_utc", *[c for c in conform.ASSET_INFO_COLUMNS if c not in ("asset_id", "date", "timestamp_utc")]],
)
EXCHANGES = Snapshots(
    "exchange_id", "date_updated", "timestamp_updated_utc", EXCHANGE_ATTRIBUTES,
    ["timestamp_updated_utc", "timestamp_request_utc", "full_name", "rank", "percent_total_volume", "volume_usd",
     "num_trading_pairs", "exchange_url"],
)


def stored_schema(rows: DataFrame, kind: Snapshots) -> StructType:
    """What the table of a dimension holds: snapshots, their keys, and the bounds of versions they open."""
    given = {field.name: field for field in rows.schema.fields}
    return StructType([
        *[given[name] for name in (kind.entity, kind.day, *kind.order)],
        StructField("fingerprint", StringType()),
        StructField("version_key", LongType()),
        *[StructField(name, TimestampType()) for name in VALIDITY[:2]],
        StructField(VALIDITY[2], BooleanType()),
        StructField("opens", BooleanType()),
        StructField("bucket", IntegerType()),
    ])


def with_versions(chain: DataFrame, kind: Snapshots) -> DataFrame:
    """Mark the snapshots that open a version and add its bounds, as a rebuild from all snapshots gives them."""
    ordered = Window.partitionBy("bucket", kind.entity).orderBy(kind.time)
    later = ordered.rowsBetween(1, Window.unboundedFollowing)
    marked = chain.withColumn("_first", F.row_number().over(ordered) == 1).withColumn(
        "opens", ~F.col("fingerprint").eqNullSafe(F.lag("fingerprint").over(ordered))
    )
    bounded = marked.withColumn("_next", F.min(F.when(F.col("opens"), F.col(kind.time))).over(later))
    begins = F.when(F.col("_first"), epoch_start()).otherwise(F.col(kind.time))
    ends = F.when(F.col("_next").isNull(), end_of_time()).otherwise(minus_micro(F.col("_next")))
    values = dict(zip(VALIDITY, (begins, ends, F.col("_next").isNull())))
    return bounded.withColumns({name: F.when(F.col("opens"), value) for name, value in values.items()}).drop("_first", "_next")


def apply_batch(rows: DataFrame, path: str, kind: Snapshots, buckets: int = BUCKETS) -> None:
    """Put a batch of conformed snapshots into the dimension at ``path``.

    Only the hash buckets of its entities are read and rewritten; every step
    works within a bucket, so rows are shuffled once. Of a day's snapshots,
    stored or new, the last one counts. New ones get keys above all that their
    bucket has given. Applying a batch again changes nothing.
    """
    spark, schema = rows.sparkSession, stored_schema(rows, kind)
    identity = [kind.entity, kind.day, *kind.order]
    rows = attribute_fingerprint(rows.select(*identity), kind.entity, kind.attributes, "fingerprint")
    rows = with_bucket(rows, [kind.entity], buckets)
    touched = [partition_name(["bucket"], row) for row in rows.select("bucket").distinct().collect()]
    if not touched:
        return
    stored = read_versions(spark, path, schema, touched)
    # An unchanged snapshot that was requested again is still the same snapshot, so its key goes to the later request.
    same = Window.partitionBy("bucket", kind.entity, kind.day, kind.time, "fingerprint")
    both = stored.select(*identity, "fingerprint", "bucket", "version_key").unionByName(rows, allowMissingColumns=True)
    keyed = both.repartition("bucket").withColumn("version_key", F.max("version_key").over(same)).withColumn(
        "_given", F.max("version_key").over(Window.partitionBy("bucket"))
    )
    chain = keep_latest(keyed, ["bucket", kind.entity, kind.day], latest_first(kind.order))
    fresh = F.col("version_key").isNull()
    place = F.row_number().over(Window.partitionBy("bucket", fresh).orderBy(kind.entity, kind.day))
    key = F.coalesce("_given", F.col("bucket") - buckets) + place * buckets
    numbered = chain.withColumn("version_key", F.when(fresh, key).otherwise(F.col("version_key")).cast("long"))
    replace_partitions(with_versions(numbered.drop("_given"), kind).select(*schema.fieldNames()), path, ["bucket"])


def versions(spark: SparkSession, path: str, empty: DataFrame, kind: Snapshots) -> DataFrame:
    """The dimension's versions with their keys; ``empty`` gives the schema of its snapshots."""
    table = read_versions(spark, path, stored_schema(empty, kind))
    return table.where("opens").select("version_key", kind.entity, *kind.attributes, *VALIDITY)


def conform_exchange_info(exchange_snapshots: DataFrame) -> DataFrame:
    """Exchange snapshots under the names of the marts, with the time of their request."""
    return exchange_snapshots.select(
        F.col("exchange_name").alias("exchange_id"),
        F.col("event_date").alias("date_updated"),
        F.col("timestamp_utc").alias("timestamp_updated_utc"),
        "timestamp_request_utc",
        F.col("full_exchange_name").alias("full_name"),
        "rank", "percent_total_volume", "volume_usd",
        F.col("trading_pairs").alias("num_trading_pairs"),
        "exchange_url",
    )


def backfill(snapshots: DataFrame, path: str, kind: Snapshots, batches: Iterable | None = None) -> DataFrame:
    """Apply conformed snapshots to the dimension at ``path`` and return its versions.

    ``batches`` are conditions that each select one batch; by default each day is
    one, the latest first.
    """
    if batches is None:
        days = sorted((row[0] for row in snapshots.select(kind.day).distinct().collect()), reverse=True)
        batches = [F.col(kind.day) == F.lit(day) for day in days]
    for batch in batches:
        apply_batch(snapshots.where(batch), path, kind)
    return versions(snapshots.sparkSession, path, snapshots, kind)
