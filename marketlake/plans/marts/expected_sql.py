"""Independent DuckDB SQL stating what each mart returns.

The tests run these over the same Parquet tables, registered as views under
their table names, and compare them with the Spark jobs. Each ``*_SQL``
constant is a complete query; the ``_CTE`` fragments are shared steps.
"""

DEDUP_ASSET_HISTORY_CTE = """
dedup_asset_history AS (
    SELECT asset_name AS asset_id, event_date AS date, timestamp_utc,
           circulating_supply AS supply, price_usd
    FROM price_points
    QUALIFY row_number() OVER (
        PARTITION BY asset_name, timestamp_utc, event_date
        ORDER BY timestamp_request_utc DESC NULLS LAST, price_usd DESC NULLS LAST,
                 circulating_supply DESC NULLS LAST) = 1
)"""

HOURLY_ASSET_HISTORY_CTE = """
hourly_asset_history AS (
    SELECT asset_id, date, CAST(hour(timestamp_utc) AS BIGINT) AS hour_utc,
           min(timestamp_utc) AS timestamp_utc, avg(price_usd) AS price_usd,
           avg(supply) AS supply
    FROM dedup_asset_history
    GROUP BY asset_id, date, hour(timestamp_utc)
)"""

DEDUP_MARKET_HISTORY_CTE = """
dedup_market_history AS (
    SELECT exchange_name AS exchange_id, asset_name AS base_asset_id, event_date AS date,
           period_start_utc, open, high, low, close, volume
    FROM candles
    QUALIFY row_number() OVER (
        PARTITION BY exchange_name, asset_name, period_start_utc, event_date
        ORDER BY timestamp_request_utc DESC NULLS LAST, open DESC NULLS LAST,
                 high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
                 volume DESC NULLS LAST) = 1
)"""

HOURLY_MARKET_HISTORY_CTE = """
hourly_market_history AS (
    SELECT exchange_id, base_asset_id, date, CAST(hour(period_start_utc) AS BIGINT) AS hour_utc,
           min(period_start_utc) AS period_start_utc,
           arg_min_null(open, period_start_utc) AS open, max(high) AS high, min(low) AS low,
           arg_max_null(close, period_start_utc) AS close, sum(volume) AS volume
    FROM dedup_market_history
    WHERE exchange_id IS NOT NULL AND base_asset_id IS NOT NULL
    GROUP BY exchange_id, base_asset_id, date, hour(period_start_utc)
)"""

DEDUP_EXCHANGE_INFO_CTE = """
dedup_exchange_info AS (
    SELECT exchange_name AS exchange_id, event_date AS date_updated,
           timestamp_utc AS timestamp_updated_utc, full_exchange_name AS full_name, rank,
           percent_total_volume, volume_usd, trading_pairs AS num_trading_pairs, exchange_url
    FROM exchange_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY exchange_name, event_date, timestamp_utc
        ORDER BY timestamp_request_utc DESC NULLS LAST, full_exchange_name DESC NULLS LAST,
                 rank DESC NULLS LAST, percent_total_volume DESC NULLS LAST,
                 volume_usd DESC NULLS LAST, trading_pairs DESC NULLS LAST,
                 exchange_url DESC NULLS LAST) = 1
)"""

DAILY_EXCHANGE_INFO_CTE = """
daily_exchange_info AS (
    SELECT * FROM dedup_exchange_info
    QUALIFY row_number() OVER (
        PARTITION BY exchange_id, date_updated
        ORDER BY timestamp_updated_utc DESC NULLS LAST, full_name DESC NULLS LAST,
                 rank DESC NULLS LAST, percent_total_volume DESC NULLS LAST,
                 volume_usd DESC NULLS LAST, num_trading_pairs DESC NULLS LAST,
                 exchange_url DESC NULLS LAST) = 1
)"""

DEDUP_ASSET_INFO_CTE = """
dedup_asset_info AS (
    SELECT DISTINCT asset_name AS asset_id, event_date AS date, timestamp_utc, rank, symbol,
           full_asset_name AS full_name, supply AS available_supply, max_supply,
           volume_usd_24hr, vwap_24hr AS volume_weighted_avg_price_24hr,
           explorer AS explorer_url
    FROM asset_snapshots
)"""

DAILY_ASSET_INFO_CTE = """
daily_asset_info AS (
    SELECT * FROM dedup_asset_info
    QUALIFY row_number() OVER (
        PARTITION BY asset_id, date
        ORDER BY timestamp_utc DESC NULLS LAST, rank DESC NULLS LAST, symbol DESC NULLS LAST,
                 full_name DESC NULLS LAST, available_supply DESC NULLS LAST,
                 max_supply DESC NULLS LAST, volume_usd_24hr DESC NULLS LAST,
                 volume_weighted_avg_price_24hr DESC NULLS LAST,
                 explorer_url DESC NULLS LAST) = 1
)"""

DIM_ASSETS_CTE = """
asset_changes AS (
    SELECT *,
        row_number() OVER w = 1
        OR full_name IS DISTINCT FROM lag(full_name) OVER w
        OR symbol IS DISTINCT FROM lag(symbol) OVER w
        OR max_supply IS DISTINCT FROM lag(max_supply) OVER w
        OR explorer_url IS DISTINCT FROM lag(explorer_url) OVER w
        OR rank IS DISTINCT FROM lag(rank) OVER w AS changed
    FROM daily_asset_info
    WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp_utc)
),
asset_versions AS (
    SELECT *, row_number() OVER w AS version_no, lead(timestamp_utc) OVER w AS next_time
    FROM asset_changes WHERE changed
    WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp_utc)
),
dim_assets AS (
    SELECT row_number() OVER (ORDER BY asset_id, timestamp_utc) AS asset_key,
        asset_id, full_name, symbol, max_supply, explorer_url, rank,
        CASE WHEN version_no = 1 THEN TIMESTAMPTZ '1970-01-01 00:00:00+00'
             ELSE timestamp_utc END AS row_effective_time,
        CASE WHEN next_time IS NULL THEN TIMESTAMPTZ '9999-12-31 23:59:59+00'
             ELSE next_time - INTERVAL 1 MICROSECOND END AS row_expiration_time,
        next_time IS NULL AS current_row_indicator
    FROM asset_versions
)"""

DIM_EXCHANGES_CTE = """
exchange_changes AS (
    SELECT *,
        row_number() OVER w = 1
        OR full_name IS DISTINCT FROM lag(full_name) OVER w
        OR exchange_url IS DISTINCT FROM lag(exchange_url) OVER w
        OR rank IS DISTINCT FROM lag(rank) OVER w
        OR num_trading_pairs IS DISTINCT FROM lag(num_trading_pairs) OVER w AS changed
    FROM daily_exchange_info
    WINDOW w AS (PARTITION BY exchange_id ORDER BY timestamp_updated_utc)
),
exchange_versions AS (
    SELECT *, row_number() OVER w AS version_no, lead(timestamp_updated_utc) OVER w AS next_time
    FROM exchange_changes WHERE changed
    WINDOW w AS (PARTITION BY exchange_id ORDER BY timestamp_updated_utc)
),
dim_exchanges AS (
    SELECT row_number() OVER (ORDER BY exchange_id, timestamp_updated_utc) AS exchange_key,
        exchange_id, full_name, exchange_url, rank, num_trading_pairs,
        CASE WHEN version_no = 1 THEN TIMESTAMPTZ '1970-01-01 00:00:00+00'
             ELSE timestamp_updated_utc END AS row_effective_time,
        CASE WHEN next_time IS NULL THEN TIMESTAMPTZ '9999-12-31 23:59:59+00'
             ELSE next_time - INTERVAL 1 MICROSECOND END AS row_expiration_time,
        next_time IS NULL AS current_row_indicator
    FROM exchange_versions
)"""

DIM_DATE_CTE = """
calendar_end AS (
    SELECT make_date(CAST(year(max(d)) AS BIGINT) + 1, 1, 1) AS end_day FROM (
        SELECT max(event_date) AS d FROM price_points
        UNION ALL SELECT max(event_date) FROM candles
        UNION ALL SELECT max(event_date) FROM asset_snapshots
        UNION ALL SELECT max(event_date) FROM exchange_snapshots)
),
date_spine AS (
    SELECT CAST(g.generate_series AS DATE) AS datestamp
    FROM calendar_end,
         generate_series(TIMESTAMP '2022-01-01', CAST(end_day AS TIMESTAMP) - INTERVAL 1 DAY,
                         INTERVAL 1 DAY) AS g
),
dim_date AS (
    SELECT CAST(strftime(datestamp, '%Y%m%d') AS BIGINT) AS date_id, datestamp,
        CAST(year(datestamp) AS BIGINT) AS year, CAST(month(datestamp) AS BIGINT) AS month,
        CAST(day(datestamp) AS BIGINT) AS day_of_month, dayname(datestamp) AS day_of_week,
        dayofweek(datestamp) IN (0, 6) AS is_weekend,
        CAST(strftime(datestamp, '%U') AS BIGINT) AS week_of_year,
        CAST(quarter(datestamp) AS BIGINT) AS calendar_quarter,
        strftime(datestamp, '%Y') || '-Q' || CAST(quarter(datestamp) AS VARCHAR) AS year_quarter,
        strftime(datestamp, '%Y-%b') AS year_month
    FROM date_spine
)"""

FCT_ASSET_HISTORY_CTE = """
fct_asset_history AS (
    SELECT row_number() OVER (ORDER BY h.timestamp_utc, h.asset_id NULLS FIRST) AS timepoint_id,
        CAST(strftime(h.timestamp_utc, '%Y%m%d') AS BIGINT) AS date_id,
        d.asset_key, h.timestamp_utc, h.price_usd, h.supply,
        h.price_usd * h.supply AS marketcap_usd,
        (h.price_usd / NULLIF(p.price_usd, 0) - 1) * 100 AS price_percent_change_24hr
    FROM hourly_asset_history h
    LEFT JOIN hourly_asset_history p
        ON p.asset_id = h.asset_id AND p.timestamp_utc = h.timestamp_utc - INTERVAL 24 HOUR
    LEFT JOIN dim_assets d
        ON d.asset_id = h.asset_id
        AND h.timestamp_utc BETWEEN d.row_effective_time AND d.row_expiration_time
)"""

FCT_ASSET_DAILYSTATS_CTE = """
fct_asset_dailystats AS (
    SELECT row_number() OVER (ORDER BY a.timestamp_utc, a.asset_id NULLS FIRST) AS dailystat_id,
        CAST(strftime(a.timestamp_utc, '%Y%m%d') AS BIGINT) AS date_id,
        d.asset_key, a.timestamp_utc, a.available_supply, a.volume_usd_24hr,
        a.volume_weighted_avg_price_24hr
    FROM daily_asset_info a
    LEFT JOIN dim_assets d
        ON d.asset_id = a.asset_id
        AND a.timestamp_utc BETWEEN d.row_effective_time AND d.row_expiration_time
)"""

FCT_EXCHANGE_DAILYSTATS_CTE = """
fct_exchange_dailystats AS (
    SELECT row_number() OVER (ORDER BY e.timestamp_updated_utc, e.exchange_id NULLS FIRST)
            AS dailystat_id,
        CAST(strftime(e.date_updated, '%Y%m%d') AS BIGINT) AS date_updated_id,
        d.exchange_key, e.timestamp_updated_utc, e.volume_usd, e.percent_total_volume
    FROM daily_exchange_info e
    LEFT JOIN dim_exchanges d
        ON d.exchange_id = e.exchange_id
        AND e.timestamp_updated_utc BETWEEN d.row_effective_time AND d.row_expiration_time
)"""

FCT_MARKET_HISTORY_CTE = """
fct_market_history AS (
    SELECT row_number() OVER (ORDER BY m.period_start_utc, m.exchange_id, m.base_asset_id)
            AS period_id,
        CAST(strftime(m.period_start_utc, '%Y%m%d') AS BIGINT) AS date_id,
        e.exchange_key, a.asset_key AS base_asset_key, m.period_start_utc,
        m.open, m.high, m.low, m.close, m.volume
    FROM hourly_market_history m
    LEFT JOIN dim_exchanges e
        ON e.exchange_id = m.exchange_id
        AND m.period_start_utc BETWEEN e.row_effective_time AND e.row_expiration_time
    LEFT JOIN dim_assets a
        ON a.asset_id = m.base_asset_id
        AND m.period_start_utc BETWEEN a.row_effective_time AND a.row_expiration_time
)"""

CALENDAR_COLUMNS = (
    "c.datestamp, c.year, c.month, c.day_of_month, c.day_of_week, c.is_weekend, "
    "c.week_of_year, c.calendar_quarter, c.year_quarter, c.year_month"
)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_ASSET_HISTORY = (DEDUP_ASSET_HISTORY_CTE, HOURLY_ASSET_HISTORY_CTE)
_MARKET_HISTORY = (DEDUP_MARKET_HISTORY_CTE, HOURLY_MARKET_HISTORY_CTE)
_ASSET_DIM = (DEDUP_ASSET_INFO_CTE, DAILY_ASSET_INFO_CTE, DIM_ASSETS_CTE)
_EXCHANGE_DIM = (DEDUP_EXCHANGE_INFO_CTE, DAILY_EXCHANGE_INFO_CTE, DIM_EXCHANGES_CTE)

DEDUP_ASSET_HISTORY_SQL = _with(DEDUP_ASSET_HISTORY_CTE) + "SELECT * FROM dedup_asset_history"
DEDUP_MARKET_HISTORY_SQL = _with(DEDUP_MARKET_HISTORY_CTE) + "SELECT * FROM dedup_market_history"
DEDUP_EXCHANGE_INFO_SQL = _with(DEDUP_EXCHANGE_INFO_CTE) + "SELECT * FROM dedup_exchange_info"
DEDUP_ASSET_INFO_SQL = _with(DEDUP_ASSET_INFO_CTE) + "SELECT * FROM dedup_asset_info"
DAILY_ASSET_INFO_SQL = (
    _with(DEDUP_ASSET_INFO_CTE, DAILY_ASSET_INFO_CTE) + "SELECT * FROM daily_asset_info"
)
DAILY_EXCHANGE_INFO_SQL = (
    _with(DEDUP_EXCHANGE_INFO_CTE, DAILY_EXCHANGE_INFO_CTE) + "SELECT * FROM daily_exchange_info"
)
HOURLY_ASSET_HISTORY_SQL = _with(*_ASSET_HISTORY) + "SELECT * FROM hourly_asset_history"
HOURLY_MARKET_HISTORY_SQL = _with(*_MARKET_HISTORY) + "SELECT * FROM hourly_market_history"
DIM_ASSETS_SQL = _with(*_ASSET_DIM) + "SELECT * FROM dim_assets"
DIM_EXCHANGES_SQL = _with(*_EXCHANGE_DIM) + "SELECT * FROM dim_exchanges"
DIM_DATE_SQL = _with(DIM_DATE_CTE) + "SELECT * FROM dim_date"
FCT_ASSET_HISTORY_SQL = (
    _with(*_ASSET_HISTORY, *_ASSET_DIM, FCT_ASSET_HISTORY_CTE) + "SELECT * FROM fct_asset_history"
)
FCT_ASSET_DAILYSTATS_SQL = (
    _with(*_ASSET_DIM, FCT_ASSET_DAILYSTATS_CTE) + "SELECT * FROM fct_asset_dailystats"
)
FCT_EXCHANGE_DAILYSTATS_SQL = (
    _with(*_EXCHANGE_DIM, FCT_EXCHANGE_DAILYSTATS_CTE) + "SELECT * FROM fct_exchange_dailystats"
)
FCT_MARKET_HISTORY_SQL = (
    _with(*_MARKET_HISTORY, *_ASSET_DIM, *_EXCHANGE_DIM, FCT_MARKET_HISTORY_CTE)
    + "SELECT * FROM fct_market_history"
)
OBT_ASSET_HISTORY_SQL = _with(
    *_ASSET_HISTORY, *_ASSET_DIM, FCT_ASSET_HISTORY_CTE, DIM_DATE_CTE
) + f"""
SELECT f.timepoint_id, f.timestamp_utc, f.price_usd, f.supply, f.marketcap_usd,
       f.price_percent_change_24hr, d.asset_id, d.full_name, d.symbol, d.max_supply,
       d.explorer_url, d.rank, {CALENDAR_COLUMNS}
FROM fct_asset_history f
LEFT JOIN dim_assets d ON d.asset_key = f.asset_key
LEFT JOIN dim_date c ON c.date_id = f.date_id"""
OBT_ASSET_DAILYSTATS_SQL = _with(*_ASSET_DIM, FCT_ASSET_DAILYSTATS_CTE, DIM_DATE_CTE) + f"""
SELECT f.dailystat_id, f.timestamp_utc, f.available_supply, f.volume_usd_24hr,
       f.volume_weighted_avg_price_24hr, d.asset_id, d.full_name, d.symbol, d.max_supply,
       d.explorer_url, d.rank, {CALENDAR_COLUMNS}
FROM fct_asset_dailystats f
LEFT JOIN dim_assets d ON d.asset_key = f.asset_key
LEFT JOIN dim_date c ON c.date_id = f.date_id"""
OBT_EXCHANGE_DAILYSTATS_SQL = _with(*_EXCHANGE_DIM, FCT_EXCHANGE_DAILYSTATS_CTE, DIM_DATE_CTE) + f"""
SELECT f.dailystat_id, f.timestamp_updated_utc, f.volume_usd, f.percent_total_volume,
       d.exchange_id, d.full_name, d.exchange_url, d.rank, d.num_trading_pairs,
       {CALENDAR_COLUMNS}
FROM fct_exchange_dailystats f
LEFT JOIN dim_exchanges d ON d.exchange_key = f.exchange_key
LEFT JOIN dim_date c ON c.date_id = f.date_updated_id"""
OBT_MARKET_HISTORY_SQL = _with(
    *_MARKET_HISTORY, *_ASSET_DIM, *_EXCHANGE_DIM, FCT_MARKET_HISTORY_CTE, DIM_DATE_CTE
) + f"""
SELECT f.period_id, f.period_start_utc, f.open, f.high, f.low, f.close, f.volume,
       a.asset_id, a.full_name AS asset_full_name, a.symbol AS asset_symbol,
       a.max_supply AS asset_max_supply, a.explorer_url AS asset_explorer_url,
       a.rank AS asset_rank, e.exchange_id, e.full_name AS exchange_full_name,
       e.exchange_url, e.rank AS exchange_rank, e.num_trading_pairs AS exchange_num_trading_pairs,
       {CALENDAR_COLUMNS}
FROM fct_market_history f
LEFT JOIN dim_assets a ON a.asset_key = f.base_asset_key
LEFT JOIN dim_exchanges e ON e.exchange_key = f.exchange_key
LEFT JOIN dim_date c ON c.date_id = f.date_id"""
