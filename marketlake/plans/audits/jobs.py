"""Entry points of the audits: each reads the tables under ``root``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from marketlake.plans.audits import reports
from marketlake.plans.marts.model import CORE_TABLES, Marts
from marketlake.session import materialize
from marketlake.sources.tables import read_table

SMALL = ("dim_date", "dim_assets", "dim_exchanges")


def _over_core(spark: SparkSession, root: str, report: Callable[[dict[str, DataFrame]], DataFrame]) -> DataFrame:
    """A small report over the star schema, saved, with each fact computed once for all its checks.

    Facts are cached while the report runs and released with it; their lineage is
    short, since they are read from their saved stage before the key numbering.
    """
    m = Marts.read(spark, root)
    core = {name: getattr(m, name) for name in CORE_TABLES}
    facts = [core[name].persist(StorageLevel.MEMORY_AND_DISK) for name in CORE_TABLES if name not in SMALL]
    result = materialize(report(core))
    for fact in facts:
        fact.unpersist()
    return result


def mart_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """Failures of the declared checks on the star schema."""
    return _over_core(spark, root, reports.mart_data_tests)


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows without an entity, per fact, key and date."""
    return _over_core(spark, root, reports.orphan_facts)


def dim_interval_audit(spark: SparkSession, root: str) -> DataFrame:
    """Tiling of each entity's dimension versions."""
    m = Marts.read(spark, root)
    return reports.dim_interval_audit(m.dim_assets, m.dim_exchanges)


def candle_sanity_report(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated candles with inconsistent or missing values."""
    return reports.candle_sanity_report(Marts.read(spark, root).dedup_market_history)


def revised_points_report(spark: SparkSession, root: str) -> DataFrame:
    """Price points revised between requests."""
    return reports.revised_points_report(read_table(spark, root, "price_points"))


def stale_exchange_updates(spark: SparkSession, root: str) -> DataFrame:
    """Exchange snapshots answered with an earlier day's update time."""
    return reports.stale_exchange_updates(read_table(spark, root, "exchange_snapshots"))


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing hours inside each asset's hourly series."""
    return reports.series_gaps(Marts.read(spark, root).hourly_asset_history)


def pair_activity_spans(spark: SparkSession, root: str) -> DataFrame:
    """Observed candle spans against tracked watchlist periods."""
    m = Marts.read(spark, root)
    return reports.pair_activity_spans(m.dedup_market_history, read_table(spark, root, "watchlist"))


def all_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """Staged columns wholly null within a day."""
    staged = {name: read_table(spark, root, name) for name in reports.STAGED_TABLES}
    return reports.all_null_columns(staged)


def staged_row_balance(spark: SparkSession, root: str) -> DataFrame:
    """Account for every staged row on its way into the facts."""
    m = Marts.read(spark, root)
    m.save(
        "dedup_asset_history", "dedup_market_history", "hourly_asset_history", "hourly_market_history",
        "daily_asset_info", "daily_exchange_info",
    )
    return reports.staged_row_balance(m)
