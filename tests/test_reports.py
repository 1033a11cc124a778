"""Analytic reports and audits against independent DuckDB SQL on rows with nulls and repeats."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from marketlake.feeds import FEED_OF_TABLE
from marketlake.plans import catalog
from marketlake.plans.analytics import expected_sql as analytics_sql
from marketlake.plans.analytics import jobs as analytics
from marketlake.plans.analytics import prices, reports
from marketlake.plans.audits import expected_sql as audits_sql
from marketlake.plans.audits import jobs as audits
from marketlake.plans.marts import jobs as marts
from marketlake.sources.tables import read_table
from tests.oracle import assert_matches, spark_rows

ANALYTICS = [
    "latest_asset_overview", "price_change_7d", "daily_pair_ohlcv", "cross_exchange_spread",
    "hourly_market_summary", "asset_daily_volatility", "top_movers_daily",
    "exchange_candle_volume_share", "price_vs_candle_deviation", "exchange_listing_counts",
    "asset_return_correlation", "market_index", "price_outliers", "technical_indicators",
    "snapshot_reconciliation",
]
AUDITS = [
    "mart_data_tests", "orphan_facts", "dim_interval_audit", "candle_sanity_report",
    "revised_points_report", "stale_exchange_updates", "series_gaps", "pair_activity_spans",
    "all_null_columns",
]


@pytest.fixture(scope="module")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("name", ANALYTICS)
def test_analytics_match_expected_sql(spark, odd_root, name):
    sql = getattr(analytics_sql, name.upper() + "_SQL")
    assert_matches(getattr(analytics, name)(spark, odd_root), odd_root, sql)


@pytest.mark.parametrize("name", AUDITS)
def test_audits_match_expected_sql(spark, odd_root, name):
    sql = getattr(audits_sql, name.upper() + "_SQL")
    assert_matches(getattr(audits, name)(spark, odd_root), odd_root, sql)


def test_mart_checks_cover_51_declared_checks(spark, small_root):
    rows = audits.mart_data_tests(spark, small_root).collect()
    assert len(rows) == 51
    assert {r.check_type for r in rows} == {"not_null", "unique", "accepted_values"}


def test_volume_shares_add_up_to_100(spark, odd_root):
    from pyspark.sql import functions as F

    shares = analytics.exchange_candle_volume_share(spark, odd_root)
    totals = shares.where(F.col("share_pct").isNotNull()).groupBy("date").agg(F.sum("share_pct").alias("t"))
    assert all(abs(r.t - 100.0) < 1e-6 for r in totals.collect())


def test_every_staged_row_is_accounted_for(spark, odd_root):
    rows = audits.staged_row_balance(spark, odd_root).collect()
    staged = {}
    for row in rows:
        assert row.unexplained_rows == 0 and min(row[2:]) >= 0, row
        staged[row.feed] = staged.get(row.feed, 0) + row.staged_rows
    tables = {feed: read_table(spark, odd_root, table).count() for table, feed in FEED_OF_TABLE.items()}
    assert staged == tables


def hourly(spark, *rows):
    """Hourly prices from made-up (asset, hours since the first midnight, price, supply)."""
    start = dt.datetime(2024, 1, 1)
    made = []
    for asset, hours, price, supply in rows:
        at = start + dt.timedelta(hours=hours)
        made.append((asset, at.date(), at.hour, at, price, supply))
    return spark.createDataFrame(
        made, "asset_id string, date date, hour_utc long, timestamp_utc timestamp, price_usd double, supply double"
    )


def test_index_by_hand(spark):
    """Two assets move the level, a third joins without moving it, and a day without common assets keeps it."""
    prices = hourly(
        spark, ("a", 1, 3.0, 100.0), ("b", 1, 1.0, 100.0), ("a", 2, float("nan"), 100.0),
        ("a", 25, 3.3, 100.0), ("b", 25, 0.9, 100.0), ("c", 25, 50.0, 10.0), ("d", 49, 1.0, 1.0), (None, 49, 9.0, 9.0),
    )
    levels = {r.date.day: (r.assets, round(r.index_level, 9)) for r in reports.market_index(prices).collect()}
    assert levels == {1: (2, 1000.0), 2: (3, 1050.0), 3: (1, 1050.0)}


def test_correlation_by_hand(spark):
    """b moves like a and c against it; d stands still, and e has too few hours."""
    rows = []
    for i in range(30):
        move = 1.0 + 0.1 * (i % 3)
        rows += [("a", i, move, 1.0), ("b", i, 5 * move, 1.0), ("c", i, 1 / move, 1.0), ("d", i, 2.0, 1.0)]
        rows += [("e", i, move, 1.0)] if i < 20 else []
    found = {(r.asset_a, r.asset_b): r for r in reports.asset_return_correlation(hourly(spark, *rows)).collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "d")}
    assert found["a", "b"].common_hours == 29
    assert abs(found["a", "b"].correlation - 1) < 1e-9 and abs(found["b", "c"].correlation + 1) < 1e-9
    assert found["a", "d"].correlation is None


def test_correlation_joins_no_returns_of_different_assets(spark):
    """Made-up prices of 150 assets that miss hours: as numpy has it, without a join that grows with pairs times hours."""
    random = np.random.default_rng(5)
    prices = np.exp(random.normal(0, 0.02, (150, 60)).cumsum(axis=1))
    prices[random.random(prices.shape) < 0.1] = np.nan
    prices[7, :] = 3.0
    prices[8, 30:] = 4.0  # stands still wherever asset 9 has prices
    prices[9, :31] = np.nan
    rows = [(f"c{i}", hour, float(price), 1.0) for i, series in enumerate(prices) for hour, price in enumerate(series) if price == price]
    correlated = reports.asset_return_correlation(hourly(spark, *rows), 20)
    assert "Join" not in correlated._jdf.queryExecution().executedPlan().toString()
    found = {(r.asset_a, r.asset_b): (r.common_hours, r.correlation) for r in correlated.collect()}
    returns = np.diff(np.log(prices), axis=1)
    expected = 0
    for i in range(150):
        for j in range(150):
            common = ~np.isnan(returns[i]) & ~np.isnan(returns[j])
            if f"c{i}" < f"c{j}" and common.sum() >= 20:
                expected += 1
                hours, correlation = found[f"c{i}", f"c{j}"]
                assert hours == common.sum()
                if 7 in (i, j) or {i, j} == {8, 9}:
                    assert correlation is None
                else:
                    assert abs(correlation - np.corrcoef(returns[i][common], returns[j][common])[0, 1]) < 1e-9
    assert len(found) == expected


def test_outliers_sort_each_neighbourhood_twice(spark):
    """Once for the median and once for the distances from it; a made-up zero is found."""
    rows = [("a", i, 0.0 if i == 9 else 100.0 + i % 3, 1.0) for i in range(20)]
    outliers = prices.price_outliers(hourly(spark, *rows))
    assert outliers._jdf.queryExecution().optimizedPlan().toString().count("array_sort") <= 2
    assert [(r.timestamp_utc.hour, r.neighbours, r.median_price, r.spread) for r in outliers.collect()] == [(9, 19, 101.0, 1.0)]


def test_tables_answer_sql_by_name(spark, small_root):
    profile = {(r.schema_name, r.table_name, r.column_name): r for r in catalog.sql_catalog(spark, small_root).collect()}
    assert len({key[:2] for key in profile}) == 14
    candles = read_table(spark, small_root, "candles")
    assert spark_rows(spark.sql("SELECT * FROM stage.market_history")) == spark_rows(candles)
    facts = marts.fct_market_history(spark, small_root)
    assert spark_rows(spark.sql("SELECT * FROM dwh.fct_market_history")) == spark_rows(facts)
    assert spark.table("dwh_reporting.obt_asset_history").columns == marts.obt_asset_history(spark, small_root).columns
    missing = candles.where("open is null").count()
    assert profile["stage", "market_history", "open"].null_values == missing
    assert profile["stage", "market_history", "open"].row_count == candles.count()
