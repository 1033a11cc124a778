"""Entry points of the analytic reports: each reads the staged feeds under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans.analytics import prices, reports
from marketlake.plans.marts.model import Marts


def latest_asset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Current asset attributes with the most recent hourly price, cap and 24-hour change."""
    m = Marts.read(spark, root)
    return reports.latest_asset_overview(m.fct_asset_history, m.dim_assets)


def price_change_7d(spark: SparkSession, root: str) -> DataFrame:
    """Exact seven-day price change per asset and hour."""
    return reports.price_change_7d(Marts.read(spark, root).hourly_asset_history)


def daily_pair_ohlcv(spark: SparkSession, root: str) -> DataFrame:
    """Daily candles per exchange and base asset."""
    return reports.daily_pair_ohlcv(Marts.read(spark, root).hourly_market_history)


def cross_exchange_spread(spark: SparkSession, root: str) -> DataFrame:
    """Hourly spread of closing prices across exchanges."""
    return reports.cross_exchange_spread(Marts.read(spark, root).hourly_market_history)


def hourly_market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly market-wide volume and volume-weighted close per base asset."""
    return reports.hourly_market_summary(Marts.read(spark, root).hourly_market_history)


def asset_daily_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Daily volatility of hourly log returns per asset."""
    return reports.asset_daily_volatility(Marts.read(spark, root).hourly_asset_history)


def top_movers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily top and bottom assets by 24-hour change."""
    m = Marts.read(spark, root)
    return reports.top_movers_daily(m.fct_asset_history, m.dim_assets)


def exchange_candle_volume_share(spark: SparkSession, root: str) -> DataFrame:
    """Each exchange's share of the day's candle volume."""
    return reports.exchange_candle_volume_share(Marts.read(spark, root).hourly_market_history)


def price_vs_candle_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Hourly reference price against the mean candle close."""
    m = Marts.read(spark, root)
    return reports.price_vs_candle_deviation(m.hourly_asset_history, m.hourly_market_history)


def exchange_listing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reported against observed trading pairs per exchange and day."""
    m = Marts.read(spark, root)
    return reports.exchange_listing_counts(m.daily_exchange_info, m.hourly_market_history)


def asset_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of hourly returns for every pair of assets."""
    return reports.asset_return_correlation(Marts.read(spark, root).hourly_asset_history)


def market_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily capitalization-weighted index of the tracked market."""
    return reports.market_index(Marts.read(spark, root).hourly_asset_history)


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Hourly prices that stand out from the hours around them."""
    return prices.price_outliers(Marts.read(spark, root).hourly_asset_history)


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Daily closes with moving averages, relative strength and drawdown."""
    return prices.technical_indicators(Marts.read(spark, root).hourly_asset_history)


def snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported prices and volumes of asset snapshots against price history and candles."""
    m = Marts.read(spark, root)
    return prices.snapshot_reconciliation(m.feeds.asset_snapshots, m.dedup_asset_history, m.hourly_market_history)
