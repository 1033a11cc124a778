"""Independent DuckDB SQL stating what each analytic report returns."""

from marketlake.plans.marts.expected_sql import (
    DAILY_ASSET_INFO_CTE,
    DAILY_EXCHANGE_INFO_CTE,
    DEDUP_ASSET_HISTORY_CTE,
    DEDUP_ASSET_INFO_CTE,
    DEDUP_EXCHANGE_INFO_CTE,
    DEDUP_MARKET_HISTORY_CTE,
    DIM_ASSETS_CTE,
    FCT_ASSET_HISTORY_CTE,
    HOURLY_ASSET_HISTORY_CTE,
    HOURLY_MARKET_HISTORY_CTE,
)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_HA = (DEDUP_ASSET_HISTORY_CTE, HOURLY_ASSET_HISTORY_CTE)
_HM = (DEDUP_MARKET_HISTORY_CTE, HOURLY_MARKET_HISTORY_CTE)
_DA = (DEDUP_ASSET_INFO_CTE, DAILY_ASSET_INFO_CTE, DIM_ASSETS_CTE)

LATEST_ASSET_OVERVIEW_SQL = _with(*_HA, *_DA, FCT_ASSET_HISTORY_CTE) + """,
linked AS (
    SELECT d.asset_id, f.timestamp_utc, f.price_usd, f.marketcap_usd, f.price_percent_change_24hr
    FROM fct_asset_history f JOIN dim_assets d ON d.asset_key = f.asset_key
    QUALIFY row_number() OVER (PARTITION BY d.asset_id ORDER BY f.timestamp_utc DESC) = 1
)
SELECT c.asset_id, c.full_name, c.symbol, c.rank, c.max_supply,
       l.timestamp_utc AS last_timestamp_utc, l.price_usd AS last_price_usd,
       l.marketcap_usd AS last_marketcap_usd, l.price_percent_change_24hr AS last_change_24hr
FROM dim_assets c LEFT JOIN linked l ON l.asset_id = c.asset_id
WHERE c.current_row_indicator"""

PRICE_CHANGE_7D_SQL = _with(*_HA) + """
SELECT h.asset_id, h.timestamp_utc, h.price_usd,
       (h.price_usd / NULLIF(p.price_usd, 0) - 1) * 100 AS price_percent_change_7d
FROM hourly_asset_history h
LEFT JOIN hourly_asset_history p
    ON p.asset_id = h.asset_id AND p.timestamp_utc = h.timestamp_utc - INTERVAL 168 HOUR
WHERE h.asset_id IS NOT NULL"""

DAILY_PAIR_OHLCV_SQL = _with(*_HM) + """
SELECT exchange_id, base_asset_id, date, min(period_start_utc) AS first_period_utc,
       arg_min_null(open, period_start_utc) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, period_start_utc) AS close, sum(volume) AS volume,
       count(*) AS hours
FROM hourly_market_history
GROUP BY exchange_id, base_asset_id, date"""

CROSS_EXCHANGE_SPREAD_SQL = _with(*_HM) + """
SELECT base_asset_id, date, hour_utc, count(DISTINCT exchange_id) AS exchanges,
       min(close) AS min_close, max(close) AS max_close,
       (max(close) / NULLIF(min(close), 0) - 1) * 100 AS spread_pct
FROM hourly_market_history
WHERE close IS NOT NULL
GROUP BY base_asset_id, date, hour_utc
HAVING count(DISTINCT exchange_id) >= 2"""

HOURLY_MARKET_SUMMARY_SQL = _with(*_HM) + """
SELECT base_asset_id, date, hour_utc, count(DISTINCT exchange_id) AS exchanges,
       sum(volume) AS total_volume,
       sum(close * volume) FILTER (WHERE close IS NOT NULL AND volume IS NOT NULL)
         / NULLIF(sum(volume) FILTER (WHERE close IS NOT NULL AND volume IS NOT NULL), 0)
         AS vw_close
FROM hourly_market_history
GROUP BY base_asset_id, date, hour_utc"""

ASSET_DAILY_VOLATILITY_SQL = _with(*_HA) + """,
ordered AS (
    SELECT asset_id, date, timestamp_utc, price_usd,
           lag(timestamp_utc) OVER w AS prev_ts, lag(price_usd) OVER w AS prev_price
    FROM hourly_asset_history WHERE asset_id IS NOT NULL
    WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp_utc)
),
r AS (
    SELECT asset_id, date, ln(price_usd / prev_price) AS r FROM ordered
    WHERE timestamp_utc - prev_ts = INTERVAL 3600 SECOND AND price_usd > 0 AND prev_price > 0
)
SELECT asset_id, date, count(*) AS returns, avg(r) AS mean_return, stddev_samp(r) AS volatility
FROM r GROUP BY asset_id, date HAVING count(*) >= 2"""

TOP_MOVERS_DAILY_SQL = _with(*_HA, *_DA, FCT_ASSET_HISTORY_CTE) + """,
last_reading AS (
    SELECT d.asset_id, CAST(f.timestamp_utc AS DATE) AS date, f.timestamp_utc,
           f.price_percent_change_24hr AS change_pct
    FROM fct_asset_history f JOIN dim_assets d ON d.asset_key = f.asset_key
    WHERE f.price_percent_change_24hr IS NOT NULL AND d.asset_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY d.asset_id, CAST(f.timestamp_utc AS DATE) ORDER BY f.timestamp_utc DESC) = 1
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY date ORDER BY change_pct DESC, asset_id ASC) AS up_place,
        row_number() OVER (PARTITION BY date ORDER BY change_pct ASC, asset_id ASC) AS down_place
    FROM last_reading
)
SELECT date, 'up' AS direction, up_place AS place, asset_id, timestamp_utc, change_pct
FROM ranked WHERE up_place <= 10
UNION ALL
SELECT date, 'down', down_place, asset_id, timestamp_utc, change_pct
FROM ranked WHERE down_place <= 10"""

EXCHANGE_CANDLE_VOLUME_SHARE_SQL = _with(*_HM) + """,
per_exchange AS (
    SELECT date, exchange_id, sum(volume) AS volume, count(DISTINCT base_asset_id) AS pairs
    FROM hourly_market_history GROUP BY date, exchange_id
)
SELECT date, exchange_id, volume, pairs,
       100 * volume / NULLIF(sum(volume) OVER (PARTITION BY date), 0) AS share_pct
FROM per_exchange"""

PRICE_VS_CANDLE_DEVIATION_SQL = _with(*_HA, *_HM) + """
SELECT a.asset_id, a.date, a.hour_utc, any_value(a.price_usd) AS price_usd,
       count(*) AS exchanges, avg(m.close) AS mean_close,
       (avg(m.close) / NULLIF(any_value(a.price_usd), 0) - 1) * 100 AS deviation_pct
FROM hourly_asset_history a
JOIN hourly_market_history m
    ON m.base_asset_id = a.asset_id AND m.date = a.date AND m.hour_utc = a.hour_utc
WHERE a.asset_id IS NOT NULL AND m.close IS NOT NULL
GROUP BY a.asset_id, a.date, a.hour_utc"""

EXCHANGE_LISTING_COUNTS_SQL = _with(
    *_HM, DEDUP_EXCHANGE_INFO_CTE, DAILY_EXCHANGE_INFO_CTE
) + """
SELECT e.exchange_id, e.date_updated AS date, e.num_trading_pairs AS reported_pairs,
       (SELECT count(DISTINCT m.base_asset_id) FROM hourly_market_history m
        WHERE m.exchange_id = e.exchange_id AND m.date = e.date_updated) AS observed_pairs
FROM daily_exchange_info e"""

ASSET_RETURN_CORRELATION_SQL = _with(*_HA) + """,
ordered AS (
    SELECT asset_id, date, hour_utc, timestamp_utc, price_usd,
           lag(price_usd) OVER w AS before, lag(timestamp_utc) OVER w AS before_utc
    FROM hourly_asset_history WHERE asset_id IS NOT NULL
    WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp_utc)
),
returns AS (
    SELECT asset_id, date, hour_utc, ln(price_usd / before) AS r FROM ordered
    WHERE timestamp_utc - before_utc = INTERVAL 1 HOUR AND price_usd > 0 AND before > 0
      AND isfinite(price_usd) AND isfinite(before)
)
SELECT a.asset_id AS asset_a, b.asset_id AS asset_b, count(*) AS common_hours,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.date = b.date AND a.hour_utc = b.hour_utc AND a.asset_id < b.asset_id
GROUP BY ALL HAVING count(*) >= 24"""

MARKET_INDEX_SQL = _with(*_HA) + """,
readings AS (
    SELECT asset_id, date, price_usd AS p, price_usd * supply AS c FROM hourly_asset_history
    WHERE asset_id IS NOT NULL AND price_usd > 0 AND supply > 0 AND isfinite(price_usd) AND isfinite(supply)
    QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY timestamp_utc DESC) = 1
),
days AS (
    SELECT date, count(*) AS assets, sum(c) AS total, lag(date) OVER (ORDER BY date) AS before
    FROM readings GROUP BY date
),
steps AS (
    SELECT d.date, sum(o.c * n.p / o.p) / sum(o.c) AS step
    FROM days d JOIN readings n ON n.date = d.date
    JOIN readings o ON o.date = d.before AND o.asset_id = n.asset_id GROUP BY d.date
)
SELECT d.date, d.assets, d.total AS total_marketcap_usd,
       1000 * product(coalesce(s.step, 1)) OVER (ORDER BY d.date) AS index_level
FROM days d LEFT JOIN steps s USING (date)"""

PRICE_OUTLIERS_SQL = _with(*_HA) + """,
priced AS (
    SELECT * FROM hourly_asset_history WHERE asset_id IS NOT NULL AND price_usd IS NOT NULL AND isfinite(price_usd)
),
pairs AS (
    SELECT a.asset_id, a.date, a.hour_utc, a.timestamp_utc, a.price_usd, b.price_usd AS other
    FROM priced a JOIN priced b ON a.asset_id = b.asset_id AND (a.date, a.hour_utc) <> (b.date, b.hour_utc)
        AND b.timestamp_utc BETWEEN a.timestamp_utc - INTERVAL 12 HOUR AND a.timestamp_utc + INTERVAL 12 HOUR
),
middles AS (
    SELECT asset_id, date, hour_utc, count(*) AS neighbours, median(other) AS median_price
    FROM pairs GROUP BY ALL HAVING count(*) >= 6
)
SELECT asset_id, timestamp_utc, price_usd, neighbours, median_price, median(abs(other - median_price)) AS spread
FROM pairs JOIN middles USING (asset_id, date, hour_utc) GROUP BY ALL
HAVING abs(price_usd - median_price) > 10 * median(abs(other - median_price))"""

TECHNICAL_INDICATORS_SQL = "WITH RECURSIVE" + _with(*_HA).removeprefix("WITH") + """,
closes AS (
    SELECT asset_id, date, price_usd AS close, row_number() OVER (PARTITION BY asset_id ORDER BY date) AS n
    FROM (
        SELECT * FROM hourly_asset_history WHERE asset_id IS NOT NULL AND price_usd > 0 AND isfinite(price_usd)
        QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY timestamp_utc DESC) = 1
    )
),
changes AS (
    SELECT *, close - lag(close) OVER (PARTITION BY asset_id ORDER BY date) AS change FROM closes
),
averages AS (
    SELECT asset_id, CAST(15 AS BIGINT) AS n, avg(greatest(change, 0)) AS gain, avg(greatest(-change, 0)) AS loss
    FROM changes WHERE n BETWEEN 2 AND 15 GROUP BY asset_id HAVING count(*) = 14
    UNION ALL
    SELECT c.asset_id, c.n, (13 * a.gain + greatest(c.change, 0)) / 14, (13 * a.loss + greatest(-c.change, 0)) / 14
    FROM averages a JOIN changes c ON c.asset_id = a.asset_id AND c.n = a.n + 1
)
SELECT c.asset_id, c.date, c.close,
       CASE WHEN c.n >= 7 THEN avg(c.close) OVER (w ROWS 6 PRECEDING) END AS sma_7,
       CASE WHEN c.n >= 20 THEN avg(c.close) OVER (w ROWS 19 PRECEDING) END AS sma_20,
       CASE WHEN a.gain + a.loss > 0 THEN 100 * a.gain / (a.gain + a.loss) END AS rsi_14,
       (c.close / max(c.close) OVER (w ROWS UNBOUNDED PRECEDING) - 1) * 100 AS drawdown_pct
FROM changes c LEFT JOIN averages a USING (asset_id, n)
WINDOW w AS (PARTITION BY c.asset_id ORDER BY c.date)"""

SNAPSHOT_RECONCILIATION_SQL = _with(*_HA, *_HM) + """,
snapshots AS (
    SELECT DISTINCT ON (asset_name, timestamp_utc) asset_name AS asset_id, timestamp_utc, price_usd, volume_usd_24hr
    FROM asset_snapshots
),
found AS (
    SELECT s.*, p.price_usd AS history, p.timestamp_utc AS at
    FROM snapshots s LEFT JOIN dedup_asset_history p
        ON p.asset_id = s.asset_id AND p.price_usd IS NOT NULL AND p.timestamp_utc <= s.timestamp_utc
    QUALIFY row_number() OVER (PARTITION BY s.asset_id, s.timestamp_utc ORDER BY p.timestamp_utc DESC, p.date DESC) = 1
),
traded AS (
    SELECT s.asset_id, s.timestamp_utc, sum(m.close * m.volume) AS volume
    FROM snapshots s JOIN hourly_market_history m ON m.base_asset_id = s.asset_id
        AND m.period_start_utc > s.timestamp_utc - INTERVAL 24 HOUR AND m.period_start_utc <= s.timestamp_utc
    WHERE m.close IS NOT NULL AND m.volume IS NOT NULL GROUP BY ALL
)
SELECT f.asset_id, f.timestamp_utc, f.price_usd AS reported_price_usd, f.history AS history_price_usd,
       CAST(floor((epoch_us(f.timestamp_utc) - epoch_us(f.at)) / 1000000) AS BIGINT) AS price_age_seconds,
       CASE WHEN f.history <> 0 THEN (f.price_usd / f.history - 1) * 100 END AS price_deviation_pct,
       f.volume_usd_24hr AS reported_volume_usd, t.volume AS candle_volume_usd,
       CASE WHEN t.volume <> 0 THEN f.volume_usd_24hr / t.volume END AS volume_ratio
FROM found f LEFT JOIN traded t USING (asset_id, timestamp_utc)"""
