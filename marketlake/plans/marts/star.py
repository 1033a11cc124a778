"""The star schema: type-2 dimensions, facts with point-in-time keys, wide tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.calendar import date_key
from marketlake.operators.joins import denormalize, lookback_change, point_in_time_join
from marketlake.operators.keys import dense_keys
from marketlake.operators.scd2 import scd2_versions
from marketlake.plans.marts.calendar import DIM_DATE_COLUMNS
from marketlake.session import materialize

ASSET_ATTRIBUTES = ["full_name", "symbol", "max_supply", "explorer_url", "rank"]
EXCHANGE_ATTRIBUTES = ["full_name", "exchange_url", "rank", "num_trading_pairs"]
VALIDITY = ["row_effective_time", "row_expiration_time", "current_row_indicator"]

DIM_ASSETS_COLUMNS = ["asset_key", "asset_id", *ASSET_ATTRIBUTES, *VALIDITY]
DIM_EXCHANGES_COLUMNS = ["exchange_key", "exchange_id", *EXCHANGE_ATTRIBUTES, *VALIDITY]
FCT_ASSET_HISTORY_COLUMNS = [
    "timepoint_id", "date_id", "asset_key", "timestamp_utc", "price_usd", "supply",
    "marketcap_usd", "price_percent_change_24hr",
]
FCT_ASSET_DAILYSTATS_COLUMNS = [
    "dailystat_id", "date_id", "asset_key", "timestamp_utc", "available_supply",
    "volume_usd_24hr", "volume_weighted_avg_price_24hr",
]
FCT_EXCHANGE_DAILYSTATS_COLUMNS = [
    "dailystat_id", "date_updated_id", "exchange_key", "timestamp_updated_utc", "volume_usd",
    "percent_total_volume",
]
FCT_MARKET_HISTORY_COLUMNS = [
    "period_id", "date_id", "exchange_key", "base_asset_key", "period_start_utc",
    "open", "high", "low", "close", "volume",
]
CALENDAR_ATTRIBUTES = [c for c in DIM_DATE_COLUMNS if c != "date_id"]
ASSET_OBT_ATTRIBUTES = ["asset_id", *ASSET_ATTRIBUTES]
EXCHANGE_OBT_ATTRIBUTES = ["exchange_id", *EXCHANGE_ATTRIBUTES]
MARKET_OBT_ASSET = {
    "asset_id": "asset_id",
    "asset_full_name": "full_name",
    "asset_symbol": "symbol",
    "asset_max_supply": "max_supply",
    "asset_explorer_url": "explorer_url",
    "asset_rank": "rank",
}
MARKET_OBT_EXCHANGE = {
    "exchange_id": "exchange_id",
    "exchange_full_name": "full_name",
    "exchange_url": "exchange_url",
    "exchange_rank": "rank",
    "exchange_num_trading_pairs": "num_trading_pairs",
}


def dim_assets(daily_assets: DataFrame) -> DataFrame:
    """Asset versions from each day's last snapshot, keyed 1..N by (asset, time).

    A change that reverts within a day is invisible; a version starts at its
    snapshot time, and the first is backdated to 1970.
    """
    versions = scd2_versions(daily_assets, "asset_id", "timestamp_utc", ASSET_ATTRIBUTES)
    return dense_keys(
        versions, "asset_key", ["asset_id", "timestamp_utc"], nullable=False
    ).select(*DIM_ASSETS_COLUMNS)


def dim_exchanges(daily_exchanges: DataFrame) -> DataFrame:
    """Exchange versions from each update day's last snapshot, keyed 1..N by (exchange, time)."""
    versions = scd2_versions(
        daily_exchanges.withColumnRenamed("timestamp_updated_utc", "timestamp_utc"),
        "exchange_id",
        "timestamp_utc",
        EXCHANGE_ATTRIBUTES,
    )
    return dense_keys(
        versions, "exchange_key", ["exchange_id", "timestamp_utc"], nullable=False
    ).select(*DIM_EXCHANGES_COLUMNS)


def fct_asset_history(hourly_assets: DataFrame, assets: DataFrame) -> DataFrame:
    """Hourly price, supply, market cap and exact 24-hour change with the valid asset version.

    Market cap is the product of the hourly mean price and mean supply.
    """
    with_change = lookback_change(
        hourly_assets, "asset_id", "timestamp_utc", "price_usd", 24 * 3600,
        "price_percent_change_24hr",
    )
    keyed = point_in_time_join(
        with_change, assets, "asset_id", "asset_id", "timestamp_utc", {"asset_key": "asset_key"}
    )
    return dense_keys(
        materialize(keyed), "timepoint_id", ["timestamp_utc", "asset_id"], nullable=False, span=F.to_date
    ).select(
        "timepoint_id",
        date_key(F.col("timestamp_utc")).alias("date_id"),
        "asset_key",
        "timestamp_utc",
        "price_usd",
        "supply",
        (F.col("price_usd") * F.col("supply")).alias("marketcap_usd"),
        "price_percent_change_24hr",
    )


def fct_asset_dailystats(daily_assets: DataFrame, assets: DataFrame) -> DataFrame:
    """Daily supply, 24-hour volume and reported VWAP from the day's last snapshot."""
    keyed = point_in_time_join(
        daily_assets, assets, "asset_id", "asset_id", "timestamp_utc", {"asset_key": "asset_key"}
    )
    return dense_keys(
        materialize(keyed), "dailystat_id", ["timestamp_utc", "asset_id"],
        bucket=F.to_date("timestamp_utc"), nullable=False,
    ).select(
        "dailystat_id",
        date_key(F.col("timestamp_utc")).alias("date_id"),
        "asset_key",
        "timestamp_utc",
        "available_supply",
        "volume_usd_24hr",
        "volume_weighted_avg_price_24hr",
    )


def fct_exchange_dailystats(daily_exchanges: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Daily reported volume and volume share from the day's last update."""
    keyed = point_in_time_join(
        daily_exchanges, exchanges, "exchange_id", "exchange_id", "timestamp_updated_utc",
        {"exchange_key": "exchange_key"},
    )
    return dense_keys(
        materialize(keyed), "dailystat_id", ["timestamp_updated_utc", "exchange_id"],
        bucket=F.to_date("timestamp_updated_utc"), nullable=False,
    ).select(
        "dailystat_id",
        date_key(F.col("date_updated")).alias("date_updated_id"),
        "exchange_key",
        "timestamp_updated_utc",
        "volume_usd",
        "percent_total_volume",
    )


def fct_market_history(
    hourly_candles: DataFrame, assets: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Hourly candles with the exchange and base-asset versions valid at each period."""
    keyed = point_in_time_join(
        hourly_candles, exchanges, "exchange_id", "exchange_id", "period_start_utc",
        {"exchange_key": "exchange_key"},
    )
    keyed = point_in_time_join(
        keyed, assets, "base_asset_id", "asset_id", "period_start_utc",
        {"base_asset_key": "asset_key"},
    )
    return dense_keys(
        materialize(keyed), "period_id", ["period_start_utc", "exchange_id", "base_asset_id"],
        nullable=False, span=F.to_date,
    ).select(
        "period_id",
        date_key(F.col("period_start_utc")).alias("date_id"),
        "exchange_key",
        "base_asset_key",
        "period_start_utc",
        "open", "high", "low", "close", "volume",
    )


def _with_calendar(fact: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    return denormalize(
        fact, calendar, date_col, "date_id", {c: c for c in CALENDAR_ATTRIBUTES}
    )


def obt_asset_history(
    fact: DataFrame, assets: DataFrame, calendar: DataFrame
) -> DataFrame:
    """The hourly asset fact with its asset version and calendar attributes inlined."""
    wide = denormalize(fact, assets, "asset_key", "asset_key", {c: c for c in ASSET_OBT_ATTRIBUTES})
    wide = _with_calendar(wide, "date_id", calendar)
    keep = [c for c in FCT_ASSET_HISTORY_COLUMNS if c not in ("date_id", "asset_key")]
    return wide.select(*keep, *ASSET_OBT_ATTRIBUTES, *CALENDAR_ATTRIBUTES)


def obt_asset_dailystats(
    fact: DataFrame, assets: DataFrame, calendar: DataFrame
) -> DataFrame:
    """The daily asset fact with its asset version and calendar attributes inlined."""
    wide = denormalize(fact, assets, "asset_key", "asset_key", {c: c for c in ASSET_OBT_ATTRIBUTES})
    wide = _with_calendar(wide, "date_id", calendar)
    keep = [c for c in FCT_ASSET_DAILYSTATS_COLUMNS if c not in ("date_id", "asset_key")]
    return wide.select(*keep, *ASSET_OBT_ATTRIBUTES, *CALENDAR_ATTRIBUTES)


def obt_exchange_dailystats(
    fact: DataFrame, exchanges: DataFrame, calendar: DataFrame
) -> DataFrame:
    """The daily exchange fact with its exchange version and calendar attributes inlined."""
    wide = denormalize(
        fact, exchanges, "exchange_key", "exchange_key", {c: c for c in EXCHANGE_OBT_ATTRIBUTES}
    )
    wide = _with_calendar(wide, "date_updated_id", calendar)
    keep = [
        c for c in FCT_EXCHANGE_DAILYSTATS_COLUMNS if c not in ("date_updated_id", "exchange_key")
    ]
    return wide.select(*keep, *EXCHANGE_OBT_ATTRIBUTES, *CALENDAR_ATTRIBUTES)


def obt_market_history(
    fact: DataFrame, assets: DataFrame, exchanges: DataFrame, calendar: DataFrame
) -> DataFrame:
    """The hourly candle fact with prefixed asset and exchange attributes and the calendar."""
    wide = denormalize(fact, assets, "base_asset_key", "asset_key", MARKET_OBT_ASSET)
    wide = denormalize(wide, exchanges, "exchange_key", "exchange_key", MARKET_OBT_EXCHANGE)
    wide = _with_calendar(wide, "date_id", calendar)
    keep = [
        c for c in FCT_MARKET_HISTORY_COLUMNS
        if c not in ("date_id", "exchange_key", "base_asset_key")
    ]
    return wide.select(*keep, *MARKET_OBT_ASSET, *MARKET_OBT_EXCHANGE, *CALENDAR_ATTRIBUTES)
