"""Analytic reports: price changes, candles across exchanges, volatility, movers.

Each function takes the tables it needs (as built by ``Marts``) and returns a
lazily planned DataFrame. Aggregations pre-aggregate before any join, so a hot
asset traded on many exchanges is reduced map-side instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import percent_change
from marketlake.operators.correlation import pair_correlations
from marketlake.operators.joins import denormalize, lookback_change
from marketlake.operators.rollup import candle_rollup
from marketlake.session import materialize

TOP_MOVERS = 10


def latest_asset_overview(facts: DataFrame, assets: DataFrame) -> DataFrame:
    """Current attributes of each asset with its most recent hourly price, cap and change.

    The latest fact row is found per surrogate key first (a partial and final
    aggregate), then per asset over the few keys of its versions.
    """
    latest_per_key = facts.where(F.col("asset_key").isNotNull()).groupBy("asset_key").agg(
        F.max(
            F.struct("timestamp_utc", "price_usd", "marketcap_usd", "price_percent_change_24hr")
        ).alias("last")
    )
    per_asset = (
        denormalize(latest_per_key, assets, "asset_key", "asset_key", {"asset_id": "asset_id"})
        .groupBy("asset_id")
        .agg(F.max("last").alias("last"))
    )
    current = assets.where(F.col("current_row_indicator")).select(
        "asset_id", "full_name", "symbol", "rank", "max_supply"
    )
    return current.join(per_asset, "asset_id", "left").select(
        "asset_id", "full_name", "symbol", "rank", "max_supply",
        F.col("last.timestamp_utc").alias("last_timestamp_utc"),
        F.col("last.price_usd").alias("last_price_usd"),
        F.col("last.marketcap_usd").alias("last_marketcap_usd"),
        F.col("last.price_percent_change_24hr").alias("last_change_24hr"),
    )


def price_change_7d(hourly_assets: DataFrame) -> DataFrame:
    """Percent change against the same asset's hourly price exactly 168 hours earlier."""
    known = hourly_assets.where(F.col("asset_id").isNotNull()).select(
        "asset_id", "timestamp_utc", "price_usd"
    )
    return lookback_change(
        known, "asset_id", "timestamp_utc", "price_usd", 168 * 3600, "price_percent_change_7d"
    )


def daily_pair_ohlcv(hourly_candles: DataFrame) -> DataFrame:
    """Daily OHLCV per (exchange, base asset, date) from the hourly candles, with the hour count."""
    return candle_rollup(
        hourly_candles,
        ["exchange_id", "base_asset_id", "date"],
        "period_start_utc",
        out_ts="first_period_utc",
        count_as="hours",
    ).select(
        "exchange_id", "base_asset_id", "date", "first_period_utc",
        "open", "high", "low", "close", "volume", "hours",
    )


def cross_exchange_spread(hourly_candles: DataFrame) -> DataFrame:
    """Spread of one asset's closing prices across exchanges in each hour.

    Hourly candles are unique per (exchange, asset, date, hour), so the rows of
    a group are already distinct exchanges and a plain count counts them.
    """
    return (
        hourly_candles.where(F.col("close").isNotNull())
        .groupBy("base_asset_id", "date", "hour_utc")
        .agg(
            F.count(F.lit(1)).alias("exchanges"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(F.col("exchanges") >= 2)
        .withColumn("spread_pct", percent_change(F.col("max_close"), F.col("min_close")))
    )


def hourly_market_summary(hourly_candles: DataFrame) -> DataFrame:
    """Volume across exchanges and volume-weighted close per (base asset, date, hour)."""
    both = F.col("close").isNotNull() & F.col("volume").isNotNull()
    return (
        hourly_candles.groupBy("base_asset_id", "date", "hour_utc")
        .agg(
            F.count(F.lit(1)).alias("exchanges"),
            F.sum("volume").alias("total_volume"),
            F.sum(F.when(both, F.col("close") * F.col("volume"))).alias("_cv"),
            F.sum(F.when(both, F.col("volume"))).alias("_v"),
        )
        .withColumn("vw_close", F.try_divide(F.col("_cv"), F.nullif(F.col("_v"), F.lit(0.0))))
        .drop("_cv", "_v")
    )


def asset_daily_volatility(hourly_assets: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of hourly log returns per (asset, date).

    A return links two rows exactly 3,600 seconds apart. Hourly rows are unique
    per asset and clock hour, so such a pair is always consecutive, and the
    pairing is an equi-join on (asset, time) rather than a per-asset window.
    """
    rows = hourly_assets.where(F.col("asset_id").isNotNull()).select(
        "asset_id", "date", "timestamp_utc", "price_usd"
    )
    earlier = rows.select(
        F.col("asset_id").alias("_pa"),
        (F.col("timestamp_utc") + F.expr("INTERVAL 3600 SECONDS")).alias("_pt"),
        F.col("price_usd").alias("_pp"),
    )
    pairs = rows.join(
        earlier,
        (F.col("asset_id") == F.col("_pa")) & (F.col("timestamp_utc") == F.col("_pt")),
    ).where((F.col("price_usd") > 0) & (F.col("_pp") > 0))
    r = F.log(F.col("price_usd") / F.col("_pp"))
    return (
        pairs.groupBy("asset_id", "date")
        .agg(
            F.count(F.lit(1)).alias("returns"),
            F.avg(r).alias("mean_return"),
            F.stddev_samp(r).alias("volatility"),
        )
        .where(F.col("returns") >= 2)
    )


def top_movers_daily(facts: DataFrame, assets: DataFrame, top: int = TOP_MOVERS) -> DataFrame:
    """Per day, the assets with the largest and smallest 24-hour change at their last reading.

    Each asset's last reading of a day is reduced per (asset, day) first; the
    ranking window then sees one row per asset and day.
    """
    named = denormalize(
        facts.where(F.col("price_percent_change_24hr").isNotNull()),
        assets, "asset_key", "asset_key", {"asset_id": "asset_id"},
    ).where(F.col("asset_id").isNotNull())
    last = named.groupBy("asset_id", F.to_date("timestamp_utc").alias("date")).agg(
        F.max(F.struct("timestamp_utc", "price_percent_change_24hr")).alias("last")
    ).select(
        "asset_id", "date",
        F.col("last.timestamp_utc").alias("timestamp_utc"),
        F.col("last.price_percent_change_24hr").alias("change_pct"),
    )
    up = Window.partitionBy("date").orderBy(F.col("change_pct").desc(), F.col("asset_id").asc())
    down = Window.partitionBy("date").orderBy(F.col("change_pct").asc(), F.col("asset_id").asc())
    ranked = last.withColumn("_up", F.row_number().over(up)).withColumn(
        "_down", F.row_number().over(down)
    )
    sides = F.explode(
        F.array(
            F.struct(F.lit("up").alias("direction"), F.col("_up").alias("place")),
            F.struct(F.lit("down").alias("direction"), F.col("_down").alias("place")),
        )
    )
    return (
        ranked.select("date", "asset_id", "timestamp_utc", "change_pct", sides.alias("s"))
        .where(F.col("s.place") <= top)
        .select(
            "date",
            F.col("s.direction").alias("direction"),
            F.col("s.place").cast("long").alias("place"),
            "asset_id", "timestamp_utc", "change_pct",
        )
    )


def exchange_candle_volume_share(hourly_candles: DataFrame) -> DataFrame:
    """Each exchange's share of the day's candle volume, from the candles themselves."""
    per_pair = hourly_candles.groupBy("date", "exchange_id", "base_asset_id").agg(
        F.sum("volume").alias("volume")
    )
    per_exchange = per_pair.groupBy("date", "exchange_id").agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("pairs")
    )
    total = F.sum("volume").over(Window.partitionBy("date"))
    return per_exchange.withColumn(
        "share_pct",
        F.lit(100.0) * F.try_divide(F.col("volume"), F.nullif(total, F.lit(0.0))),
    )


def price_vs_candle_deviation(hourly_assets: DataFrame, hourly_candles: DataFrame) -> DataFrame:
    """Hourly reference price against the mean candle close across exchanges in that hour."""
    closes = (
        hourly_candles.where(F.col("close").isNotNull())
        .groupBy(F.col("base_asset_id").alias("asset_id"), "date", "hour_utc")
        .agg(F.count(F.lit(1)).alias("exchanges"), F.avg("close").alias("mean_close"))
    )
    prices = hourly_assets.where(F.col("asset_id").isNotNull()).select(
        "asset_id", "date", "hour_utc", "price_usd"
    )
    return prices.join(closes, ["asset_id", "date", "hour_utc"]).select(
        "asset_id", "date", "hour_utc", "price_usd", "exchanges", "mean_close",
        percent_change(F.col("mean_close"), F.col("price_usd")).alias("deviation_pct"),
    )


def exchange_listing_counts(daily_exchanges: DataFrame, hourly_candles: DataFrame) -> DataFrame:
    """Reported trading pairs of each daily exchange update against pairs seen in candles."""
    observed = (
        hourly_candles.select("exchange_id", "date", "base_asset_id")
        .distinct()
        .groupBy("exchange_id", "date")
        .agg(F.count(F.lit(1)).alias("observed_pairs"))
    )
    reported = daily_exchanges.select(
        "exchange_id",
        F.col("date_updated").alias("date"),
        F.col("num_trading_pairs").alias("reported_pairs"),
    )
    return reported.join(observed, ["exchange_id", "date"], "left").select(
        "exchange_id", "date", "reported_pairs",
        F.coalesce(F.col("observed_pairs"), F.lit(0)).cast("long").alias("observed_pairs"),
    )


def _finite(value: Column) -> Column:
    """A usable positive amount: neither null, NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (value > 0) & (value < float("inf"))


def asset_return_correlation(hourly_assets: DataFrame, min_common_hours: int = 24) -> DataFrame:
    """Pearson correlation of the hourly log returns of every pair of assets.

    The returns of each asset are gathered into one series, whose length the
    calendar bounds; a pair needs ``min_common_hours`` common hours. The correlation
    is null when either asset's returns never change in them.
    """
    priced = hourly_assets.where(F.col("asset_id").isNotNull() & _finite(F.col("price_usd")))
    before = priced.select(
        "asset_id", (F.col("timestamp_utc") + F.expr("INTERVAL 1 HOUR")).alias("timestamp_utc"),
        F.col("price_usd").alias("price_before"),
    )
    ratio = F.col("price_usd") / F.col("price_before")
    change = F.when(_finite(ratio), F.log(ratio)).otherwise(F.log("price_usd") - F.log("price_before"))
    hour = (F.unix_date("date") * 24 + F.col("hour_utc")).cast("long")
    returns = priced.join(before, ["asset_id", "timestamp_utc"]).select("asset_id", F.struct(hour.alias("hour"), change.alias("change")).alias("r"))
    series = materialize(
        returns.groupBy("asset_id").agg(F.sort_array(F.collect_list("r")).alias("r"))
        .select(F.col("asset_id").alias("name"), F.col("r.hour").alias("times"), F.col("r.change").alias("numbers"))
    )
    return pair_correlations(series, min_common_hours).toDF("asset_a", "asset_b", "common_hours", "correlation")


def market_index(hourly_assets: DataFrame) -> DataFrame:
    """Daily market index: 1000 on the first day, then moved by the capitalization-weighted price changes.

    Only assets with a reading on both days of a step count in it, so an asset
    that enters or leaves does not move the level. The level is the running
    product over one row per day.
    """
    usable = hourly_assets.where(
        F.col("asset_id").isNotNull() & _finite(F.col("price_usd")) & _finite(F.col("supply"))
    )
    readings = usable.groupBy("asset_id", "date").agg(
        F.max_by(F.struct("price_usd", "supply"), "timestamp_utc").alias("last")
    ).select("asset_id", "date", "last.price_usd", (F.col("last.price_usd") * F.col("last.supply")).alias("cap"))
    in_order = Window.orderBy("date")
    days = (
        readings.groupBy("date")
        .agg(F.count(F.lit(1)).alias("assets"), F.sum("cap").alias("total_marketcap_usd"))
        .withColumn("next_date", F.lead("date").over(in_order))
    )
    held = readings.join(days.select("date", "next_date"), "date").select(
        "asset_id", F.col("next_date").alias("date"), F.col("price_usd").alias("price_before"), F.col("cap").alias("cap_before")
    )
    steps = readings.join(held, ["asset_id", "date"]).groupBy("date").agg(
        (F.sum(F.col("cap_before") * F.col("price_usd") / F.col("price_before")) / F.sum("cap_before")).alias("step")
    )
    level = 1000 * F.exp(F.sum(F.log(F.coalesce("step", F.lit(1.0)))).over(in_order))
    return days.join(steps, "date", "left").select("date", "assets", "total_marketcap_usd", level.alias("index_level"))
