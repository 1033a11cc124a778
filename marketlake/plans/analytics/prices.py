"""Price reports: outliers, chart indicators, and snapshots held against the price history.

Windows and arrays here hold one asset's hours around a row, or its days; both
are bounded by the calendar, however many points or exchanges an asset has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.calendar import end_of_time
from marketlake.operators.dedup import keep_latest
from marketlake.operators.joins import as_of_join

HOUR_MICROS = 3_600_000_000


def _median(values: Column) -> Column:
    """The middle of a sorted array, or the mean of its middle two values."""
    size = F.size(values)
    at = lambda place: F.get(values, F.floor(place).cast("int"))
    return (at((size - 1) / 2) + at(size / 2)) / 2


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def price_outliers(hourly_assets: DataFrame, reach: int = 12, min_neighbours: int = 6, limit: float = 10.0) -> DataFrame:
    """Hours whose price is far from the median of the ``reach`` hours before and after them.

    How far counts in multiples of the neighbours' own median distance from that
    median, so volatile assets may move more. A price of 0 is looked at like any other.
    """
    finite = F.col("price_usd").isNotNull() & ~F.isnan("price_usd") & (F.abs("price_usd") < float("inf"))
    priced = hourly_assets.where(F.col("asset_id").isNotNull() & finite).withColumn("at", F.unix_micros("timestamp_utc"))
    around = Window.partitionBy("asset_id").orderBy("at").rangeBetween(-reach * HOUR_MICROS, reach * HOUR_MICROS)
    seen = F.collect_list(F.struct("date", "hour_utc", "price_usd")).over(around)
    others = F.filter("seen", lambda row: (row["date"] != F.col("date")) | (row["hour_utc"] != F.col("hour_utc")))

    def judged(prices: Column) -> Column:
        return _with(_median(prices), lambda median: _with(
            _with(F.array_sort(F.transform(prices, lambda price: F.abs(price - median))), _median),
            lambda spread: F.struct(F.size(prices).cast("long").alias("neighbours"), median.alias("median_price"), spread.alias("spread")),
        ))

    # A filter on computed columns would compute them again; what ``inline_outer`` gives is taken as it is.
    found = F.filter(
        F.array(_with(F.array_sort(F.transform(others, lambda row: row["price_usd"])), judged)),
        lambda row: (row["neighbours"] >= min_neighbours)
        & (F.abs(F.col("price_usd") - row["median_price"]) > limit * row["spread"]),
    )
    return (
        priced.withColumn("seen", seen)
        .select("asset_id", "timestamp_utc", "price_usd", F.inline_outer(found))
        .where(F.col("neighbours").isNotNull())
    )


def technical_indicators(hourly_assets: DataFrame, strength_days: int = 14) -> DataFrame:
    """Daily close per asset with two moving averages, relative strength and drawdown.

    The strength follows from smoothed gains and losses, each of which depends on
    the day before; they are carried through the asset's closes in date order.
    """
    usable = F.col("asset_id").isNotNull() & (F.col("price_usd") > 0) & (F.col("price_usd") < float("inf"))
    closes = hourly_assets.where(usable).groupBy("asset_id", "date").agg(F.max_by("price_usd", "timestamp_utc").alias("close"))
    days = Window.partitionBy("asset_id").orderBy("date")
    mean = lambda n: F.when(F.row_number().over(days) >= n, F.avg("close").over(days.rowsBetween(1 - n, 0)))
    measured = closes.select(
        "asset_id", "date", "close", mean(7).alias("sma_7"), mean(20).alias("sma_20"),
        (F.col("close") - F.lag("close").over(days)).alias("change"),
        ((F.col("close") / F.max("close").over(days) - 1) * 100).alias("drawdown_pct"),
    )
    n = strength_days
    smooth = lambda last, new, place: F.when(place <= n, last + new / n).otherwise(((n - 1) * last + new) / n)

    def carry(state: Column, row: Column) -> Column:
        place = state["place"] + 1
        gain = smooth(state["gain"], F.greatest(row["change"], F.lit(0.0)), place)
        loss = smooth(state["loss"], F.greatest(-row["change"], F.lit(0.0)), place)
        strength = F.when((place >= n) & (gain + loss > 0), 100 * gain / (gain + loss))
        return F.struct(
            place.alias("place"), gain.alias("gain"), loss.alias("loss"),
            F.concat(state["strengths"], F.array(strength)).alias("strengths"),
        )

    start = F.struct(
        F.lit(0).alias("place"), F.lit(0.0).alias("gain"), F.lit(0.0).alias("loss"),
        F.array(F.lit(None).cast("double")).alias("strengths"),
    )
    row = F.struct("date", "close", "sma_7", "sma_20", "change", "drawdown_pct")
    series = measured.groupBy("asset_id").agg(F.array_sort(F.collect_list(row)).alias("days"))
    changes = F.slice("days", F.lit(2), F.size("days"))  # the first close has no change
    strengths = F.reduce(changes, start, carry, lambda state: state["strengths"])
    return (
        series.select("asset_id", F.arrays_zip("days", strengths.alias("rsi")).alias("rows"))
        .select("asset_id", F.explode("rows").alias("row"))
        .select(
            "asset_id", "row.days.date", "row.days.close", "row.days.sma_7", "row.days.sma_20",
            F.col("row.rsi").alias("rsi_14"), "row.days.drawdown_pct",
        )
    )


def snapshot_reconciliation(asset_snapshots: DataFrame, points: DataFrame, hourly_candles: DataFrame) -> DataFrame:
    """Each snapshot's price and 24-hour volume against the price history and the candles up to it.

    Candles are summed per asset and time over all exchanges before snapshots
    look back on them, day by day.
    """
    snapshots = asset_snapshots.dropDuplicates(["asset_name", "timestamp_utc"]).select(
        F.col("asset_name").alias("asset_id"), "timestamp_utc",
        F.col("price_usd").alias("reported_price_usd"), F.col("volume_usd_24hr").alias("reported_volume_usd"),
    )
    history = keep_latest(
        points.where(F.col("asset_id").isNotNull() & F.col("price_usd").isNotNull()),
        ["asset_id", "timestamp_utc"], [F.col("date").desc_nulls_last()],
    ).select(
        F.col("asset_id").alias("_pk"), F.col("timestamp_utc").alias("_lo"), end_of_time().alias("_hi"),
        F.col("price_usd").alias("history_price_usd"), F.col("timestamp_utc").alias("point_time"),
    )
    priced = as_of_join(snapshots, history, "asset_id", "timestamp_utc", ["history_price_usd", "point_time"])
    traded = (
        hourly_candles.where(F.col("close").isNotNull() & F.col("volume").isNotNull())
        .groupBy(F.col("base_asset_id").alias("asset_id"), "period_start_utc")
        .agg(F.sum(F.col("close") * F.col("volume")).alias("value"))
        .withColumn("day", F.to_date("period_start_utc"))
    )
    day = F.to_date("timestamp_utc")
    recent = snapshots.select("asset_id", "timestamp_utc", F.explode(F.array(day, F.date_sub(day, 1))).alias("day"))
    earliest = F.col("timestamp_utc") - F.expr("INTERVAL 24 HOURS")
    volumes = (
        recent.join(traded, ["asset_id", "day"])
        .where((F.col("period_start_utc") > earliest) & (F.col("period_start_utc") <= F.col("timestamp_utc")))
        .groupBy("asset_id", "timestamp_utc").agg(F.sum("value").alias("candle_volume_usd"))
    )
    ratio = lambda a, b: F.when(F.col(b) != 0, F.col(a) / F.col(b))
    return priced.join(volumes, ["asset_id", "timestamp_utc"], "left").select(
        "asset_id", "timestamp_utc", "reported_price_usd", "history_price_usd",
        F.floor((F.unix_micros("timestamp_utc") - F.unix_micros("point_time")) / 1_000_000).alias("price_age_seconds"),
        ((ratio("reported_price_usd", "history_price_usd") - 1) * 100).alias("price_deviation_pct"),
        "reported_volume_usd", "candle_volume_usd", ratio("reported_volume_usd", "candle_volume_usd").alias("volume_ratio"),
    )
