"""Declarations of the four market feeds and the tables built from them.

One place holds the staged table schemas, the raw reply field contracts and the
entity keys, so the readers, validators and checks all derive from it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(), "date": DateType(), "timestamp": TimestampType(),
    "long": LongType(), "double": DoubleType(), "int": IntegerType(), "boolean": BooleanType(),
}


def _schema(ddl: str) -> StructType:
    """A flat schema from ``"name type, ..."``; usable before any Spark session exists."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

# Staged tables: one row per observation per request, as written by staging.
PRICE_POINTS = _schema(
    "asset_name string, event_date date, timestamp_utc timestamp, timestamp_unix_ms long, "
    "circulating_supply double, price_usd double, timestamp_request_utc timestamp"
)
CANDLES = _schema(
    "exchange_name string, asset_name string, event_date date, period_start_utc timestamp, "
    "open double, high double, low double, close double, volume double, "
    "timestamp_request_utc timestamp"
)
ASSET_SNAPSHOTS = _schema(
    "asset_name string, event_date date, timestamp_utc timestamp, rank long, symbol string, "
    "full_asset_name string, supply double, max_supply double, market_cap_usd double, "
    "volume_usd_24hr double, price_usd double, change_percent_24hr double, vwap_24hr double, "
    "explorer string"
)
EXCHANGE_SNAPSHOTS = _schema(
    "exchange_name string, event_date date, timestamp_utc timestamp, full_exchange_name string, "
    "rank long, percent_total_volume double, volume_usd double, trading_pairs long, "
    "socket boolean, exchange_url string, timestamp_request_utc timestamp"
)
API_RESPONSES = _schema(
    "response_id long, feed string, entity_id string, interval_start_ms long, "
    "interval_end_ms long, fetched_at timestamp, http_status int, body string"
)
WATCHLIST = _schema(
    "watch_id long, feed string, entity_id string, exchange_id string, asset_id string, "
    "fetch_interval string, active_from date, active_to date"
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "price_points": PRICE_POINTS,
    "candles": CANDLES,
    "asset_snapshots": ASSET_SNAPSHOTS,
    "exchange_snapshots": EXCHANGE_SNAPSHOTS,
    "api_responses": API_RESPONSES,
    "watchlist": WATCHLIST,
}

# Staged tables, their entity partition columns and the event-date column.
STAGED_PARTITIONS: dict[str, list[str]] = {
    "price_points": ["asset_name", "event_date"],
    "candles": ["exchange_name", "asset_name", "event_date"],
    "asset_snapshots": ["asset_name", "event_date"],
    "exchange_snapshots": ["exchange_name", "event_date"],
}

# Feed name of each staged table.
FEED_OF_TABLE = {
    "price_points": "asset_history",
    "candles": "market_history",
    "asset_snapshots": "asset_info",
    "exchange_snapshots": "exchange_info",
}
TABLE_OF_FEED = {feed: table for table, feed in FEED_OF_TABLE.items()}

HISTORY_FEEDS = ("asset_history", "market_history")
SNAPSHOT_FEEDS = ("asset_info", "exchange_info")
FEEDS = ("asset_history", "asset_info", "exchange_info", "market_history")

# Field contract of each feed's data object, in the upstream API's field order.
# Kinds: "str" any text; "url" absolute http(s) URL; "num" finite number >= 0;
# "num_any" finite number of any sign; "num_null" like "num" but may be null;
# "int_pos" integer > 0; "int_nonneg" integer >= 0; "bool" JSON boolean;
# "epoch_ms" integer epoch milliseconds; "iso" ISO 8601 timestamp text.
FEED_FIELDS: dict[str, list[tuple[str, str]]] = {
    "asset_info": [
        ("id", "str"),
        ("rank", "int_pos"),
        ("symbol", "str"),
        ("name", "str"),
        ("supply", "num"),
        ("maxSupply", "num_null"),
        ("marketCapUsd", "num"),
        ("volumeUsd24Hr", "num"),
        ("priceUsd", "num"),
        ("changePercent24Hr", "num_any"),
        ("vwap24Hr", "num"),
        ("explorer", "url"),
    ],
    "exchange_info": [
        ("exchangeId", "str"),
        ("name", "str"),
        ("rank", "int_pos"),
        ("percentTotalVolume", "num"),
        ("volumeUsd", "num"),
        ("tradingPairs", "int_nonneg"),
        ("socket", "bool"),
        ("exchangeUrl", "url"),
        ("updated", "epoch_ms"),
    ],
    "asset_history": [
        ("priceUsd", "num"),
        ("time", "int_nonneg"),
        ("circulatingSupply", "num"),
        ("date", "iso"),
    ],
    "market_history": [
        ("open", "num"),
        ("high", "num"),
        ("low", "num"),
        ("close", "num"),
        ("volume", "num"),
        ("period", "epoch_ms"),
    ],
}

ENVELOPE_FIELDS = ("data", "timestamp")
