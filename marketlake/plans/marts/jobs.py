"""Entry points: each job reads the staged feeds under ``root`` and returns one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans.marts.model import Marts


def _table(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return getattr(Marts.read(spark, root), name)

    job.__name__ = name
    job.__doc__ = f"Build ``{name}`` from the staged feeds under ``root``."
    return job


dedup_asset_history = _table("dedup_asset_history")
dedup_market_history = _table("dedup_market_history")
dedup_exchange_info = _table("dedup_exchange_info")
dedup_asset_info = _table("dedup_asset_info")
daily_asset_info = _table("daily_asset_info")
daily_exchange_info = _table("daily_exchange_info")
hourly_asset_history = _table("hourly_asset_history")
hourly_market_history = _table("hourly_market_history")
dim_date = _table("dim_date")
dim_assets = _table("dim_assets")
dim_exchanges = _table("dim_exchanges")
fct_asset_history = _table("fct_asset_history")
fct_asset_dailystats = _table("fct_asset_dailystats")
fct_exchange_dailystats = _table("fct_exchange_dailystats")
fct_market_history = _table("fct_market_history")
obt_asset_history = _table("obt_asset_history")
obt_asset_dailystats = _table("obt_asset_dailystats")
obt_exchange_dailystats = _table("obt_exchange_dailystats")
obt_market_history = _table("obt_market_history")
