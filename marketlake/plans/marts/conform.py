"""Conform staged feeds: rename, keep the latest request, regrain to hours and days.

Each function takes the staged table as read (see ``marketlake.feeds``) and
returns a lazily planned DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.calendar import hour_of_day
from marketlake.operators.dedup import keep_latest, latest_first
from marketlake.operators.rollup import candle_rollup, mean_rollup

DEDUP_ASSET_HISTORY_COLUMNS = ["asset_id", "date", "timestamp_utc", "supply", "price_usd"]
DEDUP_MARKET_HISTORY_COLUMNS = [
    "exchange_id", "base_asset_id", "date", "period_start_utc",
    "open", "high", "low", "close", "volume",
]
# What makes two requests the same price point or candle, and which of them counts.
ASSET_HISTORY_KEY = ["asset_id", "timestamp_utc", "date"]
ASSET_HISTORY_ORDER = ["timestamp_request_utc", "price_usd", "supply"]
MARKET_HISTORY_KEY = ["exchange_id", "base_asset_id", "period_start_utc", "date"]
MARKET_HISTORY_ORDER = ["timestamp_request_utc", "open", "high", "low", "close", "volume"]
DEDUP_EXCHANGE_INFO_COLUMNS = [
    "exchange_id", "date_updated", "timestamp_updated_utc", "full_name", "rank",
    "percent_total_volume", "volume_usd", "num_trading_pairs", "exchange_url",
]
ASSET_INFO_COLUMNS = [
    "asset_id", "date", "timestamp_utc", "rank", "symbol", "full_name", "available_supply",
    "max_supply", "volume_usd_24hr", "volume_weighted_avg_price_24hr", "explorer_url",
]


def conform_asset_history(price_points: DataFrame) -> DataFrame:
    """Staged price points under the names of the marts, request time last."""
    return price_points.select(
        F.col("asset_name").alias("asset_id"),
        F.col("event_date").alias("date"),
        "timestamp_utc",
        F.col("circulating_supply").alias("supply"),
        "price_usd",
        "timestamp_request_utc",
    )


def conform_market_history(candles: DataFrame) -> DataFrame:
    """Staged candles under the names of the marts, request time last."""
    return candles.select(
        F.col("exchange_name").alias("exchange_id"),
        F.col("asset_name").alias("base_asset_id"),
        F.col("event_date").alias("date"),
        "period_start_utc", "open", "high", "low", "close", "volume", "timestamp_request_utc",
    )


def dedup_asset_history(price_points: DataFrame) -> DataFrame:
    """Latest request of each price point per (asset, point time, date).

    Ties on the request time go to the larger price, then supply, nulls last,
    so exact repeats collapse. Rows are clustered by (asset, date), which the
    hourly roll-up reuses, so dedup and roll-up share one shuffle.
    """
    return keep_latest(
        conform_asset_history(price_points), ASSET_HISTORY_KEY, latest_first(ASSET_HISTORY_ORDER),
        cluster_by=["asset_id", "date"],
    ).select(*DEDUP_ASSET_HISTORY_COLUMNS)


def dedup_market_history(candles: DataFrame) -> DataFrame:
    """Latest request of each candle per (exchange, asset, period, date); ties on the values."""
    return keep_latest(
        conform_market_history(candles), MARKET_HISTORY_KEY, latest_first(MARKET_HISTORY_ORDER),
        cluster_by=["exchange_id", "base_asset_id", "date"],
    ).select(*DEDUP_MARKET_HISTORY_COLUMNS)


def dedup_exchange_info(exchange_snapshots: DataFrame) -> DataFrame:
    """Latest request per (exchange, update day, update time); ties on the reported values."""
    kept = keep_latest(
        exchange_snapshots,
        ["exchange_name", "event_date", "timestamp_utc"],
        latest_first([
            "timestamp_request_utc", "full_exchange_name", "rank", "percent_total_volume",
            "volume_usd", "trading_pairs", "exchange_url",
        ]),
        cluster_by=["exchange_name", "event_date"],
    )
    return kept.select(
        F.col("exchange_name").alias("exchange_id"),
        F.col("event_date").alias("date_updated"),
        F.col("timestamp_utc").alias("timestamp_updated_utc"),
        F.col("full_exchange_name").alias("full_name"),
        "rank",
        "percent_total_volume",
        "volume_usd",
        F.col("trading_pairs").alias("num_trading_pairs"),
        "exchange_url",
    )


def conform_asset_info(asset_snapshots: DataFrame) -> DataFrame:
    """Asset snapshots renamed to the 11 conformed columns; price and market cap dropped."""
    return asset_snapshots.select(
        F.col("asset_name").alias("asset_id"),
        F.col("event_date").alias("date"),
        "timestamp_utc",
        "rank",
        "symbol",
        F.col("full_asset_name").alias("full_name"),
        F.col("supply").alias("available_supply"),
        "max_supply",
        "volume_usd_24hr",
        F.col("vwap_24hr").alias("volume_weighted_avg_price_24hr"),
        F.col("explorer").alias("explorer_url"),
    )


def dedup_asset_info(asset_snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots over the 11 conformed columns; rows differing only in dropped ones collapse."""
    return conform_asset_info(asset_snapshots).distinct()


def daily_asset_info(asset_info: DataFrame) -> DataFrame:
    """Each asset's whole last snapshot of each day; the 24-hour metrics are never averaged.

    Rows are clustered by asset, at most one per asset and day, so the type-2
    dimension built on top reuses the partitioning for its windows and keys.

    ``asset_info`` is ``conform_asset_info`` or ``dedup_asset_info``: since the
    tie order covers every column, top-1 after a distinct equals top-1 alone,
    so the distinct need not cost its own shuffle.
    """
    rest = [c for c in ASSET_INFO_COLUMNS if c not in ("asset_id", "date", "timestamp_utc")]
    return keep_latest(
        asset_info,
        ["asset_id", "date"],
        latest_first(["timestamp_utc", *rest]),
        cluster_by=["asset_id"],
    ).select(*ASSET_INFO_COLUMNS)


def daily_exchange_info(exchange_info: DataFrame) -> DataFrame:
    """Each exchange's whole last update of each update day, clustered by exchange."""
    rest = [
        c for c in DEDUP_EXCHANGE_INFO_COLUMNS
        if c not in ("exchange_id", "date_updated", "timestamp_updated_utc")
    ]
    return keep_latest(
        exchange_info,
        ["exchange_id", "date_updated"],
        latest_first(["timestamp_updated_utc", *rest]),
        cluster_by=["exchange_id"],
    ).select(*DEDUP_EXCHANGE_INFO_COLUMNS)


def hourly_asset_history(points: DataFrame) -> DataFrame:
    """One row per (asset, date, UTC hour): earliest time, mean price, mean supply.

    ``points`` is ``dedup_asset_history``. A null asset forms its own group;
    hours without points give no row.
    """
    return mean_rollup(
        points,
        ["asset_id", "date", hour_of_day(F.col("timestamp_utc")).alias("hour_utc")],
        "timestamp_utc",
        ["price_usd", "supply"],
    ).select("asset_id", "date", "hour_utc", "timestamp_utc", "price_usd", "supply")


def hourly_market_history(candles: DataFrame) -> DataFrame:
    """Hourly OHLCV per (exchange, base asset, date, hour) from candles of any interval.

    ``candles`` is ``dedup_market_history``. Candles with a null id are dropped.
    """
    return candle_rollup(
        candles.where(F.col("exchange_id").isNotNull() & F.col("base_asset_id").isNotNull()),
        [
            "exchange_id", "base_asset_id", "date",
            hour_of_day(F.col("period_start_utc")).alias("hour_utc"),
        ],
        "period_start_utc",
    ).select(
        "exchange_id", "base_asset_id", "date", "hour_utc", "period_start_utc",
        "open", "high", "low", "close", "volume",
    )
