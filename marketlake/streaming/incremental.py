"""Incremental maintenance of the dimensions and the candle fact.

Instead of rebuilding, each new day's snapshots are applied to the persisted
dimension as type-2 changes, and newly staged hours are upserted into the
candle fact; keys already handed out never change. Only the hash buckets whose
entities changed, or the dates that were staged again, are rewritten. The
table notes the last day applied, so a later run applies only newer days and a
run that stopped goes on where it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType, TimestampType

from marketlake.functions.calendar import date_key, end_of_time, epoch_start, minus_micro
from marketlake.operators.joins import point_in_time_join
from marketlake.plans.marts import conform
from marketlake.plans.marts.star import (
    ASSET_ATTRIBUTES,
    DIM_ASSETS_COLUMNS,
    DIM_EXCHANGES_COLUMNS,
    EXCHANGE_ATTRIBUTES,
    FCT_MARKET_HISTORY_COLUMNS,
)
from marketlake.session import materialize
from marketlake.sources.versions import listing, partition_name, read_versions, replace_partitions
from marketlake.streaming.merge import with_bucket

# Hash buckets of a dimension: the part of it that a changed entity rewrites.
DIM_BUCKETS = 8


def apply_snapshots(
    dim: DataFrame | None,
    snapshots: DataFrame,
    entity: str,
    ts: str,
    attrs: Sequence[str],
    key: str,
    columns: Sequence[str],
    key_base: int,
    buckets: int = DIM_BUCKETS,
) -> DataFrame:
    """Apply one day's snapshots (at most one per entity, later than its current version).

    A snapshot whose attributes equal the entity's current version adds
    nothing; a change closes the current version one microsecond before the
    snapshot time and opens a current one; an entity seen for the first time
    opens a version starting 1970-01-01. Each entity has one current version
    and at most one snapshot, so the step is two joins on the entity, not a
    window over its history. New versions are numbered within their hash bucket
    above ``key_base``, and existing keys never move.
    """
    new = snapshots.select(entity, ts, F.struct(*attrs).alias("_attrs"))
    held = dim.where(F.col("current_row_indicator")).select(entity, F.struct(*attrs).alias("_held"))
    joined = new.join(held, entity, "left")
    is_new = F.col("_held").isNull()
    changed = is_new | ~F.col("_attrs").eqNullSafe(F.col("_held"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(entity)) - 1
    opened = with_bucket(joined.where(changed), [entity], buckets, "_bucket").select(
        (F.lit(key_base) + place * buckets + F.col("_bucket") + 1).cast("long").alias(key),
        entity,
        *[F.col(f"_attrs.{a}").alias(a) for a in attrs],
        F.when(is_new, epoch_start()).otherwise(F.col(ts)).alias("row_effective_time"),
        end_of_time().alias("row_expiration_time"),
        F.lit(True).alias("current_row_indicator"),
    )
    closes = joined.where(~is_new & changed).select(entity, F.col(ts).alias("_close_at"))
    closing = F.col("current_row_indicator") & F.col("_close_at").isNotNull()
    updated = (
        dim.join(closes, entity, "left")
        .withColumn(
            "row_expiration_time",
            F.when(closing, minus_micro(F.col("_close_at"))).otherwise(F.col("row_expiration_time")),
        )
        .withColumn("current_row_indicator", F.col("current_row_indicator") & ~closing)
        .drop("_close_at")
    )
    return updated.select(*columns).unionByName(opened.select(*columns))


def day_key_base(day: dt.date) -> int:
    """Key block of one applied day: days since 1970 in the high 32 bits.

    Keys of versions opened by different days never collide, and no count or
    maximum has to be read back before a day is applied.
    """
    return (day - dt.date(1970, 1, 1)).days << 32


def _dim_schema(daily: DataFrame, key: str, entity: str, attrs: Sequence[str]) -> StructType:
    kinds = {f.name: f.dataType for f in daily.schema.fields}
    return StructType(
        [StructField(key, LongType())]
        + [StructField(name, kinds[name]) for name in (entity, *attrs)]
        + [StructField(name, TimestampType()) for name in ("row_effective_time", "row_expiration_time")]
        + [StructField("current_row_indicator", BooleanType())]
    )


def _apply_days(spark: SparkSession, daily: DataFrame, day_col: str, root: str, apply, schema: StructType, entity: str) -> DataFrame:
    """Apply the days of ``daily`` that the dimension at ``root`` has not seen, in date order.

    The daily rows are saved once, so each day's step reads a small saved
    table instead of recomputing the daily regrain from the raw snapshots. A day
    reads and rewrites only the buckets of entities whose attributes it changes.
    """
    stored = StructType([*schema.fields, StructField("bucket", IntegerType())])
    through = listing(spark, root).through
    if through is not None:
        daily = daily.where(F.col(day_col) > F.lit(through).cast("date"))
    daily = materialize(daily)
    for day in sorted(row[0] for row in daily.select(day_col).distinct().collect()):
        rows = with_bucket(daily.where(F.col(day_col) == F.lit(day)), [entity], DIM_BUCKETS)
        current = read_versions(spark, root, stored).where("current_row_indicator")
        shared = [f for f in schema.fieldNames() if f in rows.columns]
        news = rows.join(current.select(*[F.col(c).alias(f"_{c}") for c in shared]), _all_equal(shared), "left_anti")
        touched = sorted(row[0] for row in news.select("bucket").distinct().collect())
        if not touched:
            continue
        dim = read_versions(spark, root, stored, [partition_name(["bucket"], [b]) for b in touched]).drop("bucket")
        step = apply(dim, rows.where(F.col("bucket").isin(touched)).drop("bucket"), day_key_base(day))
        replace_partitions(with_bucket(step, [entity], DIM_BUCKETS), root, ["bucket"], through=day.isoformat())
    return read_versions(spark, root, stored).select(*schema.fieldNames())


def _all_equal(names: Sequence[str]):
    same = F.lit(True)
    for name in names:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    return same


def apply_asset_day(dim: DataFrame, day_rows: DataFrame, key_base: int) -> DataFrame:
    """Apply one day of ``daily_asset_info`` to the asset dimension."""
    return apply_snapshots(
        dim, day_rows, "asset_id", "timestamp_utc", ASSET_ATTRIBUTES, "asset_key", DIM_ASSETS_COLUMNS, key_base
    )


def apply_exchange_day(dim: DataFrame, day_rows: DataFrame, key_base: int) -> DataFrame:
    """Apply one update day of ``daily_exchange_info`` to the exchange dimension."""
    return apply_snapshots(
        dim, day_rows, "exchange_id", "timestamp_updated_utc", EXCHANGE_ATTRIBUTES, "exchange_key",
        DIM_EXCHANGES_COLUMNS, key_base,
    )


def incremental_dim_assets(spark: SparkSession, daily_assets: DataFrame, root: str) -> DataFrame:
    """The asset dimension at ``root`` after applying every new day of ``daily_asset_info`` in order."""
    schema = _dim_schema(daily_assets, "asset_key", "asset_id", ASSET_ATTRIBUTES)
    return _apply_days(spark, daily_assets, "date", root, apply_asset_day, schema, "asset_id")


def incremental_dim_exchanges(spark: SparkSession, daily_exchanges: DataFrame, root: str) -> DataFrame:
    """The exchange dimension at ``root`` after applying every new update day in order."""
    schema = _dim_schema(daily_exchanges, "exchange_key", "exchange_id", EXCHANGE_ATTRIBUTES)
    return _apply_days(spark, daily_exchanges, "date_updated", root, apply_exchange_day, schema, "exchange_id")


FACT_NATURAL_KEY = ["exchange_id", "base_asset_id", "date", "hour_utc"]
FACT_STORE_COLUMNS = [*FCT_MARKET_HISTORY_COLUMNS, *FACT_NATURAL_KEY]


def upsert_market_facts(
    fact: DataFrame | None, hourly: DataFrame, assets: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """The facts of the dates in ``hourly``, keeping the period ids that ``fact`` has for them.

    ``hourly`` holds all hourly candles of those dates and ``fact`` the rows
    stored for them, if any. A row whose (exchange, asset, date, hour) is
    stored keeps its ``period_id``; new rows are numbered above the largest id of
    their date, which starts in a block of its own, so dates never collide.
    Dimension keys are resolved again against the given dimensions.
    """
    keyed = point_in_time_join(
        hourly, exchanges, "exchange_id", "exchange_id", "period_start_utc",
        {"exchange_key": "exchange_key"},
    )
    keyed = point_in_time_join(
        keyed, assets, "base_asset_id", "asset_id", "period_start_utc",
        {"base_asset_key": "asset_key"},
    )
    keyed = keyed.withColumn("date_id", date_key(F.col("period_start_utc")))
    block = F.shiftleft(F.unix_date("date").cast("long"), 32)
    if fact is None:
        keyed = keyed.withColumn("period_id", F.lit(None).cast("long")).withColumn("_top", block)
    else:
        tops = fact.groupBy("date").agg(F.max("period_id").alias("_stored_top"))
        keyed = (
            keyed.join(fact.select(*FACT_NATURAL_KEY, "period_id"), FACT_NATURAL_KEY, "left")
            .join(tops, "date", "left")
            .withColumn("_top", F.coalesce("_stored_top", block))
        )
    fresh = F.col("period_id").isNull()
    order = Window.partitionBy("date", fresh).orderBy("period_start_utc", "exchange_id", "base_asset_id")
    return keyed.withColumn(
        "period_id", F.coalesce("period_id", F.col("_top") + F.row_number().over(order)).cast("long")
    ).select(*FACT_STORE_COLUMNS)


def incremental_fct_market_history(
    spark: SparkSession,
    candles: DataFrame,
    assets: DataFrame,
    exchanges: DataFrame,
    root: str,
    batch_days: int = 7,
) -> DataFrame:
    """Upsert staged candles, a few event days at a time, into the candle fact at ``root``.

    Each batch recomputes the hourly candles of its days from every staged
    request of those days, and rewrites the fact's partitions of those dates only.
    ``candles`` may hold just the days that were staged again since the last run;
    other dates keep their files.
    """
    deduped = conform.dedup_market_history(candles)
    days = sorted(r[0] for r in candles.select("event_date").distinct().collect())
    schema = None
    for i in range(0, len(days), batch_days):
        chunk = days[i:i + batch_days]
        hourly = conform.hourly_market_history(deduped.where(F.col("date").isin(*chunk)))
        names = [partition_name(["date"], [day]) for day in chunk]
        stored = None
        if listing(spark, root).folders.keys() & set(names):
            schema = schema or upsert_market_facts(None, hourly.limit(0), assets, exchanges).schema
            stored = read_versions(spark, root, schema, names)
        facts = upsert_market_facts(stored, hourly, assets, exchanges)
        schema = schema or facts.schema
        replace_partitions(facts, root, ["date"])
    if schema is None:
        empty = conform.hourly_market_history(deduped)
        schema = upsert_market_facts(None, empty, assets, exchanges).schema
    return read_versions(spark, root, schema).select(*FCT_MARKET_HISTORY_COLUMNS)
