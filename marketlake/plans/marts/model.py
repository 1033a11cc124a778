"""Wire the staged feeds into every mart, computing each shared input once.

``Marts`` is the model graph: each property is one table, built lazily from
the tables it depends on. Dimensions are small and feed several joins, so they
are computed and counted once and kept in executor memory; their lineage is
short (snapshots to versions), so a lost executor recomputes them cheaply.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.joins import remember_rows
from marketlake.plans.marts import calendar, conform, star
from marketlake.session import cache_counted, materialize
from marketlake.sources.tables import read_table


@dataclass(frozen=True)
class StagedFeeds:
    """The four staged feed tables."""

    price_points: DataFrame
    candles: DataFrame
    asset_snapshots: DataFrame
    exchange_snapshots: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> StagedFeeds:
        return cls(
            read_table(spark, root, "price_points"),
            read_table(spark, root, "candles"),
            read_table(spark, root, "asset_snapshots"),
            read_table(spark, root, "exchange_snapshots"),
        )

    def latest_day(self) -> dt.date | None:
        """The last event date in any feed, in one job over the date columns alone."""
        dates = self.price_points.select("event_date")
        for t in (self.candles, self.asset_snapshots, self.exchange_snapshots):
            dates = dates.unionByName(t.select("event_date"))
        return dates.agg(F.max("event_date")).first()[0]


class Marts:
    """All conformed views, dimensions, facts and wide tables over one set of feeds."""

    def __init__(self, spark: SparkSession, feeds: StagedFeeds, as_of: dt.date | None = None):
        self.spark = spark
        self.feeds = feeds
        self._as_of = as_of

    @classmethod
    def read(cls, spark: SparkSession, root: str, as_of: dt.date | None = None) -> Marts:
        return cls(spark, StagedFeeds.read(spark, root), as_of)

    def save(self, *names: str) -> None:
        """Compute these tables now, in the order given, and build on the saved copies from here on.

        For reports that count several tables which depend on each other; without it
        each count would compute all tables below it again.
        """
        for name in names:
            self.__dict__[name] = materialize(getattr(self, name))

    @cached_property
    def as_of(self) -> dt.date:
        """The day the calendar reaches to: as given, else the last day with data, else its first."""
        return self._as_of or self.feeds.latest_day() or calendar.CALENDAR_START

    # Conformed views.
    @cached_property
    def dedup_asset_history(self) -> DataFrame:
        return conform.dedup_asset_history(self.feeds.price_points)

    @cached_property
    def dedup_market_history(self) -> DataFrame:
        return conform.dedup_market_history(self.feeds.candles)

    @cached_property
    def dedup_exchange_info(self) -> DataFrame:
        return conform.dedup_exchange_info(self.feeds.exchange_snapshots)

    @cached_property
    def dedup_asset_info(self) -> DataFrame:
        return conform.dedup_asset_info(self.feeds.asset_snapshots)

    @cached_property
    def daily_asset_info(self) -> DataFrame:
        return conform.daily_asset_info(conform.conform_asset_info(self.feeds.asset_snapshots))

    @cached_property
    def daily_exchange_info(self) -> DataFrame:
        return conform.daily_exchange_info(self.dedup_exchange_info)

    @cached_property
    def hourly_asset_history(self) -> DataFrame:
        return conform.hourly_asset_history(self.dedup_asset_history)

    @cached_property
    def hourly_market_history(self) -> DataFrame:
        return conform.hourly_market_history(self.dedup_market_history)

    # Dimensions.
    @cached_property
    def dim_date(self) -> DataFrame:
        spine = calendar.date_spine(self.spark, self.as_of)
        return remember_rows(calendar.dim_date(spine), calendar.spine_days(self.as_of))

    @cached_property
    def dim_assets(self) -> DataFrame:
        return cache_counted(star.dim_assets(self.daily_asset_info))

    @cached_property
    def dim_exchanges(self) -> DataFrame:
        return cache_counted(star.dim_exchanges(self.daily_exchange_info))

    # Facts.
    @cached_property
    def fct_asset_history(self) -> DataFrame:
        return star.fct_asset_history(self.hourly_asset_history, self.dim_assets)

    @cached_property
    def fct_asset_dailystats(self) -> DataFrame:
        return star.fct_asset_dailystats(self.daily_asset_info, self.dim_assets)

    @cached_property
    def fct_exchange_dailystats(self) -> DataFrame:
        return star.fct_exchange_dailystats(self.daily_exchange_info, self.dim_exchanges)

    @cached_property
    def fct_market_history(self) -> DataFrame:
        return star.fct_market_history(
            self.hourly_market_history, self.dim_assets, self.dim_exchanges
        )

    # Wide reporting tables.
    @cached_property
    def obt_asset_history(self) -> DataFrame:
        return star.obt_asset_history(self.fct_asset_history, self.dim_assets, self.dim_date)

    @cached_property
    def obt_asset_dailystats(self) -> DataFrame:
        return star.obt_asset_dailystats(self.fct_asset_dailystats, self.dim_assets, self.dim_date)

    @cached_property
    def obt_exchange_dailystats(self) -> DataFrame:
        return star.obt_exchange_dailystats(
            self.fct_exchange_dailystats, self.dim_exchanges, self.dim_date
        )

    @cached_property
    def obt_market_history(self) -> DataFrame:
        return star.obt_market_history(
            self.fct_market_history, self.dim_assets, self.dim_exchanges, self.dim_date
        )


CORE_TABLES = (
    "dim_date", "dim_assets", "dim_exchanges",
    "fct_asset_history", "fct_asset_dailystats", "fct_exchange_dailystats", "fct_market_history",
)
REPORTING_TABLES = (
    "obt_asset_history", "obt_asset_dailystats", "obt_exchange_dailystats", "obt_market_history",
)
