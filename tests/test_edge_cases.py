"""Hand-worked cases on small made-up rows for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.feeds import ASSET_SNAPSHOTS, CANDLES, PRICE_POINTS
from marketlake.plans.marts import calendar, conform, star
from marketlake.plans.marts.model import Marts, StagedFeeds

T = dt.datetime


def points(spark, rows):
    """Price points as (asset, time, price, supply, request time); the rest derived."""
    full = [
        (a, ts.date(), ts, int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), s, p, req)
        for a, ts, p, s, req in rows
    ]
    return spark.createDataFrame(full, PRICE_POINTS)


def candles(spark, rows):
    """Candles as (exchange, asset, period, open, high, low, close, volume, request time)."""
    full = [(e, a, ts.date(), ts, o, h, lo, c, v, req) for e, a, ts, o, h, lo, c, v, req in rows]
    return spark.createDataFrame(full, CANDLES)


def snapshots(spark, rows):
    """Asset snapshots as (asset, time, rank); other attributes fixed."""
    full = [
        (a, ts.date(), ts, r, "SYM", "Name", 1.0, None, 1.0, 1.0, 1.0, 0.0, 1.0, "https://x.example/")
        for a, ts, r in rows
    ]
    return spark.createDataFrame(full, ASSET_SNAPSHOTS)


def test_latest_request_wins(spark):
    ts = T(2024, 1, 1, 10, 0)
    df = points(spark, [("a", ts, 10.0, 1.0, T(2024, 1, 1, 1)), ("a", ts, 11.0, 1.0, T(2024, 1, 1, 2))])
    assert [r.price_usd for r in conform.dedup_asset_history(df).collect()] == [11.0]


def test_hour_keeps_earliest_time_and_unweighted_means(spark):
    req = T(2024, 1, 2)
    df = points(spark, [("a", T(2024, 1, 1, 10, 15), 10.0, 100.0, req),
                        ("a", T(2024, 1, 1, 10, 45), 20.0, 300.0, req)])
    hourly = conform.hourly_asset_history(conform.dedup_asset_history(df))
    r = hourly.collect()[0]
    assert (r.timestamp_utc, r.price_usd, r.supply) == (T(2024, 1, 1, 10, 15), 15.0, 200.0)
    assert r.price_usd * r.supply == 3000.0


def test_candle_rollup_first_open_last_close(spark):
    req = T(2024, 1, 2)
    df = candles(spark, [
        ("x", "a", T(2024, 1, 1, 10, 0), 5.0, 8.0, 4.0, 7.0, 1.0, req),
        ("x", "a", T(2024, 1, 1, 10, 30), 7.0, 9.0, 6.0, 6.0, 2.0, req),
        ("x", "b", T(2024, 1, 1, 10, 0), None, 8.0, 4.0, 7.0, 1.0, req),
        ("x", "b", T(2024, 1, 1, 10, 30), 7.0, 9.0, 6.0, 6.0, 2.0, req),
        (None, "c", T(2024, 1, 1, 10, 0), 5.0, 8.0, 4.0, 7.0, 1.0, req),
    ])
    hourly = {r.base_asset_id: r for r in conform.hourly_market_history(conform.dedup_market_history(df)).collect()}
    a = hourly["a"]
    assert (a.open, a.high, a.low, a.close, a.volume) == (5.0, 9.0, 4.0, 6.0, 3.0)
    assert hourly["b"].open is None
    assert "c" not in hourly


def test_daily_snapshot_is_the_whole_last_row(spark):
    df = snapshots(spark, [("a", T(2024, 1, 1, 8), 2), ("a", T(2024, 1, 1, 20), 3)])
    rows = conform.daily_asset_info(conform.conform_asset_info(df)).collect()
    assert [(r.timestamp_utc, r.rank) for r in rows] == [(T(2024, 1, 1, 20), 3)]


def _feeds(spark, pts, snaps):
    empty_candles = spark.createDataFrame([], CANDLES)
    from marketlake.feeds import EXCHANGE_SNAPSHOTS

    return StagedFeeds(pts, empty_candles, snaps, spark.createDataFrame([], EXCHANGE_SNAPSHOTS))


def test_scd2_versions_and_point_in_time_lookup(spark):
    snaps = snapshots(spark, [("a", T(2024, 1, d, 12), r) for d, r in [(1, 1), (2, 1), (3, 2), (4, 1)]])
    req = T(2024, 2, 1)
    pts = points(spark, [
        ("a", T(2023, 12, 31, 0), 1.0, 1.0, req),
        ("a", T(2024, 1, 3, 11, 59, 59, 999999), 1.0, 1.0, req),
        ("a", T(2024, 1, 3, 12), 1.0, 1.0, req),
        ("orphan", T(2024, 1, 3, 12), 1.0, 1.0, req),
    ])
    m = Marts(spark, _feeds(spark, pts, snaps), dt.date(2024, 1, 31))
    dims = sorted(m.dim_assets.collect(), key=lambda r: r.asset_key)
    assert [(r.rank, r.row_effective_time, r.row_expiration_time, r.current_row_indicator) for r in dims] == [
        (1, T(1970, 1, 1), T(2024, 1, 3, 11, 59, 59, 999999), False),
        (2, T(2024, 1, 3, 12), T(2024, 1, 4, 11, 59, 59, 999999), False),
        (1, T(2024, 1, 4, 12), T(9999, 12, 31, 23, 59, 59), True),
    ]
    facts = {(r.asset_id, r.timestamp_utc): r for r in m.obt_asset_history.collect()}
    assert facts[("a", T(2023, 12, 31))].rank == 1
    assert facts[("a", T(2024, 1, 3, 11, 59, 59, 999999))].rank == 1
    assert facts[("a", T(2024, 1, 3, 12))].rank == 2
    orphan = [r for r in m.obt_asset_history.collect() if r.asset_id is None]
    assert len(orphan) == 1 and orphan[0].full_name is None


def test_exact_24_hour_change(spark):
    req = T(2024, 2, 1)
    pts = points(spark, [
        ("a", T(2024, 1, 1, 10), 100.0, 1.0, req),
        ("a", T(2024, 1, 2, 10), 125.0, 1.0, req),
        ("b", T(2024, 1, 1, 9, 45), 100.0, 1.0, req),
        ("b", T(2024, 1, 2, 10), 125.0, 1.0, req),
        ("c", T(2024, 1, 1, 10), 0.0, 1.0, req),
        ("c", T(2024, 1, 2, 10), 125.0, 1.0, req),
    ])
    snaps = snapshots(spark, [(a, T(2024, 1, 1), 1) for a in "abc"])
    m = Marts(spark, _feeds(spark, pts, snaps), dt.date(2024, 1, 31))
    got = {(r.asset_id, r.timestamp_utc): r.price_percent_change_24hr for r in m.obt_asset_history.collect()}
    assert got[("a", T(2024, 1, 2, 10))] == 25.0
    assert got[("b", T(2024, 1, 2, 10))] is None
    assert got[("c", T(2024, 1, 2, 10))] is None


def test_date_spine_and_sunday_weeks(spark):
    spine = calendar.date_spine(spark, dt.date(2024, 6, 1))
    assert spine.count() == 1096
    assert spine.agg(F.max("datestamp")).first()[0] == dt.date(2024, 12, 31)
    dd = {r.datestamp: r for r in calendar.dim_date(spine).collect()}
    weeks = [dd[dt.date(*d)].week_of_year for d in [(2022, 1, 1), (2022, 1, 2), (2023, 1, 1), (2023, 12, 31)]]
    assert weeks == [0, 1, 1, 53]
    r = dd[dt.date(2022, 1, 1)]
    assert (r.day_of_week, r.is_weekend, r.year_quarter, r.year_month, r.date_id) == (
        "Saturday", True, "2022-Q1", "2022-Jan", 20220101
    )


def test_star_functions_keep_declared_columns(spark):
    snaps = snapshots(spark, [("a", T(2024, 1, 1, 12), 1)])
    dim = star.dim_assets(conform.daily_asset_info(conform.conform_asset_info(snaps)))
    assert dim.columns == star.DIM_ASSETS_COLUMNS
