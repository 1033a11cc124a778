"""Independent DuckDB SQL stating what each audit returns."""

from marketlake.plans.marts.expected_sql import (
    DAILY_ASSET_INFO_CTE,
    DAILY_EXCHANGE_INFO_CTE,
    DEDUP_ASSET_HISTORY_CTE,
    DEDUP_ASSET_INFO_CTE,
    DEDUP_EXCHANGE_INFO_CTE,
    DEDUP_MARKET_HISTORY_CTE,
    DIM_ASSETS_CTE,
    DIM_DATE_CTE,
    DIM_EXCHANGES_CTE,
    FCT_ASSET_DAILYSTATS_CTE,
    FCT_ASSET_HISTORY_CTE,
    FCT_EXCHANGE_DAILYSTATS_CTE,
    FCT_MARKET_HISTORY_CTE,
    HOURLY_ASSET_HISTORY_CTE,
    HOURLY_MARKET_HISTORY_CTE,
)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_ALL = (
    DEDUP_ASSET_HISTORY_CTE, HOURLY_ASSET_HISTORY_CTE, DEDUP_MARKET_HISTORY_CTE,
    HOURLY_MARKET_HISTORY_CTE, DEDUP_ASSET_INFO_CTE, DAILY_ASSET_INFO_CTE, DIM_ASSETS_CTE,
    DEDUP_EXCHANGE_INFO_CTE, DAILY_EXCHANGE_INFO_CTE, DIM_EXCHANGES_CTE, DIM_DATE_CTE,
    FCT_ASSET_HISTORY_CTE, FCT_ASSET_DAILYSTATS_CTE, FCT_EXCHANGE_DAILYSTATS_CTE,
    FCT_MARKET_HISTORY_CTE,
)


def _not_null(model: str, col: str) -> str:
    return (
        f"SELECT '{model}' AS model, '{col}' AS column_name, 'not_null' AS check_type, "
        f"count(*) FILTER (WHERE {col} IS NULL) AS failures FROM {model}"
    )


def _unique(model: str, col: str) -> str:
    return (
        f"SELECT '{model}', '{col}', 'unique', coalesce(sum(n), 0)::BIGINT FROM ("
        f"SELECT count(*) AS n FROM {model} WHERE {col} IS NOT NULL GROUP BY {col} "
        f"HAVING count(*) > 1)"
    )


_NOT_NULL = [
    ("dim_date", c) for c in (
        "date_id", "datestamp", "year", "month", "day_of_month", "day_of_week", "is_weekend",
        "week_of_year", "calendar_quarter", "year_quarter", "year_month")
] + [
    ("dim_assets", c) for c in (
        "asset_key", "asset_id", "full_name", "symbol", "row_effective_time",
        "row_expiration_time", "current_row_indicator")
] + [
    ("dim_exchanges", c) for c in (
        "exchange_key", "exchange_id", "full_name", "row_effective_time",
        "row_expiration_time", "current_row_indicator")
] + [
    ("fct_asset_history", c) for c in ("timepoint_id", "date_id", "asset_key", "timestamp_utc")
] + [
    ("fct_asset_dailystats", c) for c in ("dailystat_id", "date_id", "asset_key", "timestamp_utc")
] + [
    ("fct_market_history", c) for c in (
        "period_id", "date_id", "exchange_key", "base_asset_key", "period_start_utc")
] + [
    ("fct_exchange_dailystats", c) for c in (
        "dailystat_id", "date_updated_id", "exchange_key", "timestamp_updated_utc")
]
_UNIQUE = [
    ("fct_asset_history", "timepoint_id"), ("fct_asset_dailystats", "dailystat_id"),
    ("fct_market_history", "period_id"), ("fct_exchange_dailystats", "dailystat_id"),
    ("dim_assets", "asset_key"), ("dim_exchanges", "exchange_key"),
    ("dim_date", "date_id"), ("dim_date", "datestamp"),
]

MART_DATA_TESTS_SQL = _with(*_ALL) + "\nUNION ALL\n".join(
    [_not_null(m, c) for m, c in _NOT_NULL]
    + [_unique(m, c) for m, c in _UNIQUE]
    + [
        "SELECT 'dim_date', 'day_of_week', 'accepted_values', count(*) FILTER (WHERE "
        "day_of_week IS NOT NULL AND day_of_week NOT IN ('Monday', 'Tuesday', 'Wednesday', "
        "'Thursday', 'Friday', 'Saturday', 'Sunday')) FROM dim_date",
        "SELECT 'dim_date', 'calendar_quarter', 'accepted_values', count(*) FILTER (WHERE "
        "calendar_quarter IS NOT NULL AND calendar_quarter NOT IN (1, 2, 3, 4)) FROM dim_date",
    ]
)

ORPHAN_FACTS_SQL = _with(*_ALL) + """
SELECT 'fct_asset_history' AS fact_table, 'asset_key' AS key_column, date_id,
       count(*) AS fact_rows
FROM fct_asset_history WHERE asset_key IS NULL GROUP BY date_id
UNION ALL
SELECT 'fct_asset_dailystats', 'asset_key', date_id, count(*)
FROM fct_asset_dailystats WHERE asset_key IS NULL GROUP BY date_id
UNION ALL
SELECT 'fct_exchange_dailystats', 'exchange_key', date_updated_id, count(*)
FROM fct_exchange_dailystats WHERE exchange_key IS NULL GROUP BY date_updated_id
UNION ALL
SELECT 'fct_market_history', 'exchange_key', date_id, count(*)
FROM fct_market_history WHERE exchange_key IS NULL GROUP BY date_id
UNION ALL
SELECT 'fct_market_history', 'base_asset_key', date_id, count(*)
FROM fct_market_history WHERE base_asset_key IS NULL GROUP BY date_id"""

DIM_INTERVAL_AUDIT_SQL = _with(
    DEDUP_ASSET_INFO_CTE, DAILY_ASSET_INFO_CTE, DIM_ASSETS_CTE,
    DEDUP_EXCHANGE_INFO_CTE, DAILY_EXCHANGE_INFO_CTE, DIM_EXCHANGES_CTE,
) + """,
versions AS (
    SELECT 'dim_assets' AS dimension, asset_id AS entity_id, row_effective_time,
           row_expiration_time, current_row_indicator FROM dim_assets
    UNION ALL
    SELECT 'dim_exchanges', exchange_id, row_effective_time, row_expiration_time,
           current_row_indicator FROM dim_exchanges
),
flagged AS (
    SELECT *, lag(row_expiration_time) OVER (
        PARTITION BY dimension, entity_id ORDER BY row_effective_time) AS prev_end
    FROM versions
)
SELECT dimension, entity_id, count(*) AS versions,
       count(*) FILTER (WHERE current_row_indicator) AS current_versions,
       min(row_effective_time) AS first_effective, max(row_expiration_time) AS last_expiration,
       count(*) FILTER (WHERE prev_end IS NOT NULL
                        AND row_effective_time <> prev_end + INTERVAL 1 MICROSECOND) AS breaks
FROM flagged GROUP BY dimension, entity_id"""

CANDLE_SANITY_REPORT_SQL = _with(DEDUP_MARKET_HISTORY_CTE) + """,
coded AS (
    SELECT exchange_id, base_asset_id, period_start_utc, list_sort(list_filter([
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN open < low OR open > high THEN 'open_outside_range' END,
        CASE WHEN close < low OR close > high THEN 'close_outside_range' END,
        CASE WHEN open IS NULL THEN 'null_open' END,
        CASE WHEN close IS NULL THEN 'null_close' END,
        CASE WHEN volume = 0 THEN 'zero_volume' END,
        CASE WHEN exchange_id IS NULL OR base_asset_id IS NULL THEN 'null_id' END
    ], lambda x: x IS NOT NULL)) AS problems
    FROM dedup_market_history
)
SELECT * FROM coded WHERE len(problems) > 0"""

REVISED_POINTS_REPORT_SQL = """
WITH grouped AS (
    SELECT asset_name AS asset_id, timestamp_utc, count(*) AS requests,
           count(DISTINCT price_usd) AS distinct_prices, min(price_usd) AS min_price,
           max(price_usd) AS max_price,
           count(DISTINCT (coalesce(CAST(price_usd AS VARCHAR), '<null>'),
                           coalesce(CAST(circulating_supply AS VARCHAR), '<null>'))) AS variants
    FROM price_points WHERE asset_name IS NOT NULL
    GROUP BY asset_name, timestamp_utc
),
latest AS (
    SELECT asset_name AS asset_id, timestamp_utc, price_usd AS latest_price
    FROM price_points WHERE asset_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY asset_name, timestamp_utc, event_date
        ORDER BY timestamp_request_utc DESC NULLS LAST, price_usd DESC NULLS LAST,
                 circulating_supply DESC NULLS LAST) = 1
)
SELECT g.asset_id, g.timestamp_utc, g.requests, g.distinct_prices, g.min_price, g.max_price,
       l.latest_price
FROM grouped g JOIN latest l USING (asset_id, timestamp_utc)
WHERE g.variants > 1"""

STALE_EXCHANGE_UPDATES_SQL = """
SELECT exchange_name AS exchange_id, CAST(timestamp_request_utc AS DATE) AS request_date,
       count(*) AS stale_requests,
       max(CAST(floor((epoch_us(timestamp_request_utc) - epoch_us(timestamp_utc)) / 1000000)
                AS BIGINT)) AS max_lag_seconds
FROM exchange_snapshots
WHERE CAST(timestamp_utc AS DATE) < CAST(timestamp_request_utc AS DATE)
GROUP BY exchange_name, CAST(timestamp_request_utc AS DATE)"""

SERIES_GAPS_SQL = _with(DEDUP_ASSET_HISTORY_CTE, HOURLY_ASSET_HISTORY_CTE) + """,
hours AS (
    SELECT asset_id, date_trunc('hour', timestamp_utc) AS h,
           lead(date_trunc('hour', timestamp_utc)) OVER (
               PARTITION BY asset_id ORDER BY date_trunc('hour', timestamp_utc)) AS next_h
    FROM hourly_asset_history WHERE asset_id IS NOT NULL
)
SELECT asset_id, h + INTERVAL 1 HOUR AS gap_start, next_h - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(next_h) - epoch(h)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM hours WHERE next_h > h + INTERVAL 1 HOUR"""

PAIR_ACTIVITY_SPANS_SQL = _with(DEDUP_MARKET_HISTORY_CTE) + """,
seen AS (
    SELECT exchange_id, base_asset_id, min(period_start_utc) AS first_period,
           max(period_start_utc) AS last_period, count(*) AS candles,
           count(DISTINCT date) AS active_days
    FROM dedup_market_history
    WHERE exchange_id IS NOT NULL AND base_asset_id IS NOT NULL
    GROUP BY exchange_id, base_asset_id
),
tracked AS (
    SELECT exchange_id, asset_id AS base_asset_id, min(active_from) AS tracked_from,
           CASE WHEN bool_or(active_to IS NULL) THEN NULL ELSE max(active_to) END AS tracked_to
    FROM watchlist WHERE feed = 'market_history'
    GROUP BY exchange_id, asset_id
)
SELECT coalesce(s.exchange_id, t.exchange_id) AS exchange_id,
       coalesce(s.base_asset_id, t.base_asset_id) AS base_asset_id,
       s.first_period, s.last_period, coalesce(s.candles, 0) AS candles,
       coalesce(s.active_days, 0) AS active_days, t.tracked_from, t.tracked_to
FROM seen s FULL OUTER JOIN tracked t
    ON s.exchange_id = t.exchange_id AND s.base_asset_id = t.base_asset_id"""


def _wholly_null(table: str, cols: list[str]) -> str:
    checks = "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, event_date, '{c}' AS column_name FROM {table} "
        f"GROUP BY event_date HAVING count({c}) = 0"
        for c in cols
    )
    return checks


ALL_NULL_COLUMNS_SQL = "\nUNION ALL\n".join([
    _wholly_null("price_points", [
        "asset_name", "event_date", "timestamp_utc", "timestamp_unix_ms", "circulating_supply",
        "price_usd", "timestamp_request_utc"]),
    _wholly_null("candles", [
        "exchange_name", "asset_name", "event_date", "period_start_utc", "open", "high", "low",
        "close", "volume", "timestamp_request_utc"]),
    _wholly_null("asset_snapshots", [
        "asset_name", "event_date", "timestamp_utc", "rank", "symbol", "full_asset_name",
        "supply", "market_cap_usd", "volume_usd_24hr", "price_usd", "change_percent_24hr",
        "vwap_24hr", "explorer"]),
    _wholly_null("exchange_snapshots", [
        "exchange_name", "event_date", "timestamp_utc", "full_exchange_name", "rank",
        "percent_total_volume", "volume_usd", "trading_pairs", "socket", "exchange_url",
        "timestamp_request_utc"]),
])
