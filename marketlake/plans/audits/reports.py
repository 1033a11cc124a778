"""Audits of staged feeds and marts: suspicious candles, revisions, gaps, orphans, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.feeds import STAGED_PARTITIONS
from marketlake.functions.calendar import minus_micro
from marketlake.operators.checks import (
    columns_with_repeats,
    null_counts,
    rejected_value_rows,
    repeated_value_rows,
    wholly_null_columns,
)
from marketlake.plans.marts.model import Marts

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
QUARTERS = [1, 2, 3, 4]

# Declared checks on the marts: (model, column, check type); 51 in all.
NOT_NULL_CHECKS = {
    "dim_date": [
        "date_id", "datestamp", "year", "month", "day_of_month", "day_of_week", "is_weekend",
        "week_of_year", "calendar_quarter", "year_quarter", "year_month",
    ],
    "dim_assets": [
        "asset_key", "asset_id", "full_name", "symbol", "row_effective_time",
        "row_expiration_time", "current_row_indicator",
    ],
    "dim_exchanges": [
        "exchange_key", "exchange_id", "full_name", "row_effective_time", "row_expiration_time",
        "current_row_indicator",
    ],
    "fct_asset_history": ["timepoint_id", "date_id", "asset_key", "timestamp_utc"],
    "fct_asset_dailystats": ["dailystat_id", "date_id", "asset_key", "timestamp_utc"],
    "fct_market_history": [
        "period_id", "date_id", "exchange_key", "base_asset_key", "period_start_utc",
    ],
    "fct_exchange_dailystats": [
        "dailystat_id", "date_updated_id", "exchange_key", "timestamp_updated_utc",
    ],
}
UNIQUE_CHECKS = [
    ("fct_asset_history", "timepoint_id"),
    ("fct_asset_dailystats", "dailystat_id"),
    ("fct_market_history", "period_id"),
    ("fct_exchange_dailystats", "dailystat_id"),
    ("dim_assets", "asset_key"),
    ("dim_exchanges", "exchange_key"),
    ("dim_date", "date_id"),
    ("dim_date", "datestamp"),
]
ACCEPTED_VALUES_CHECKS = [
    ("dim_date", "day_of_week", WEEKDAYS),
    ("dim_date", "calendar_quarter", QUARTERS),
]

# Fact tables and their entity keys, with the date key reported for orphans.
FACT_KEYS = [
    ("fct_asset_history", "asset_key", "date_id"),
    ("fct_asset_dailystats", "asset_key", "date_id"),
    ("fct_exchange_dailystats", "exchange_key", "date_updated_id"),
    ("fct_market_history", "exchange_key", "date_id"),
    ("fct_market_history", "base_asset_key", "date_id"),
]


def mart_data_tests(tables: dict[str, DataFrame], nulls: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Failures of every declared check on the marts, one row per check.

    Not-null checks of a table share one aggregate, or none where ``nulls`` has its
    counts by column already. One job finds the columns with repeated values, and only
    those are grouped to count the rows. The per-check rows are small and unioned at the end.
    """
    parts: list[DataFrame] = []
    for model, cols in NOT_NULL_CHECKS.items():
        if nulls is not None:
            rows = [(model, name, "not_null", nulls[model][name]) for name in cols]
            schema = "model string, column_name string, check_type string, failures long"
            parts.append(tables[model].sparkSession.createDataFrame(rows, schema))
            continue
        counts = null_counts(tables[model], cols)
        parts.append(
            counts.unpivot([], cols, "column_name", "failures").select(
                F.lit(model).alias("model"),
                "column_name",
                F.lit("not_null").alias("check_type"),
                F.col("failures").cast("long").alias("failures"),
            )
        )
    repeating = columns_with_repeats([(tables[model], col) for model, col in UNIQUE_CHECKS])
    for number, (model, col) in enumerate(UNIQUE_CHECKS):
        rows = tables[model] if number in repeating else tables[model].limit(0)
        parts.append(
            repeated_value_rows(rows, col).select(
                F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                F.lit("unique").alias("check_type"), "failures",
            )
        )
    for model, col, accepted in ACCEPTED_VALUES_CHECKS:
        parts.append(
            rejected_value_rows(tables[model], col, accepted).select(
                F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                F.lit("accepted_values").alias("check_type"), "failures",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows per (fact, key column, date) whose entity key is null."""
    parts = [
        tables[fact]
        .where(F.col(key).isNull())
        .groupBy(F.col(date_col).alias("date_id"))
        .agg(F.count(F.lit(1)).alias("fact_rows"))
        .select(
            F.lit(fact).alias("fact_table"), F.lit(key).alias("key_column"),
            "date_id", "fact_rows",
        )
        for fact, key, date_col in FACT_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _interval_audit(dim: DataFrame, entity: str, label: str) -> DataFrame:
    w = Window.partitionBy(entity).orderBy("row_effective_time")
    prev_end = F.lag("row_expiration_time").over(w)
    flagged = dim.withColumn(
        "_break",
        prev_end.isNotNull() & (minus_micro(F.col("row_effective_time")) != prev_end),
    )
    return flagged.groupBy(F.col(entity).alias("entity_id")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("current_row_indicator")).cast("long").alias("current_versions"),
        F.min("row_effective_time").alias("first_effective"),
        F.max("row_expiration_time").alias("last_expiration"),
        F.count_if(F.col("_break")).cast("long").alias("breaks"),
    ).select(F.lit(label).alias("dimension"), "*")


def dim_interval_audit(assets: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per entity: version count, current versions, outer bounds and tiling breaks."""
    return _interval_audit(assets, "asset_id", "dim_assets").unionByName(
        _interval_audit(exchanges, "exchange_id", "dim_exchanges")
    )


def candle_sanity_report(candles: DataFrame) -> DataFrame:
    """Deduplicated candles with inconsistent or missing values, with sorted problem codes.

    A comparison with a null raises no code; only the null_* codes report nulls.
    """
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    codes = [
        ("high_below_low", h < lo),
        ("open_outside_range", (o < lo) | (o > h)),
        ("close_outside_range", (c < lo) | (c > h)),
        ("null_open", o.isNull()),
        ("null_close", c.isNull()),
        ("zero_volume", F.col("volume") == 0),
        ("null_id", F.col("exchange_id").isNull() | F.col("base_asset_id").isNull()),
    ]
    found = F.array_sort(
        F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in codes]), lambda x: x.isNotNull())
    )
    return (
        candles.select("exchange_id", "base_asset_id", "period_start_utc", found.alias("problems"))
        .where(F.size("problems") > 0)
    )


def revised_points_report(price_points: DataFrame) -> DataFrame:
    """Price points whose requests disagree on price or supply.

    Rows are first reduced per distinct (price, supply) variant of a point,
    then per point; the kept price is the latest request's, with the same tie
    rule as deduplication.
    """
    variants = (
        price_points.where(F.col("asset_name").isNotNull())
        .groupBy("asset_name", "timestamp_utc", "price_usd", "circulating_supply")
        .agg(F.count(F.lit(1)).alias("n"), F.max("timestamp_request_utc").alias("req"))
    )
    return (
        variants.groupBy("asset_name", "timestamp_utc")
        .agg(
            F.sum("n").alias("requests"),
            F.count(F.lit(1)).alias("variants"),
            F.countDistinct("price_usd").alias("distinct_prices"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
            F.max(F.struct("req", "price_usd", "circulating_supply")).alias("latest"),
        )
        .where(F.col("variants") > 1)
        .select(
            F.col("asset_name").alias("asset_id"),
            "timestamp_utc",
            F.col("requests").cast("long").alias("requests"),
            F.col("distinct_prices").cast("long").alias("distinct_prices"),
            "min_price",
            "max_price",
            F.col("latest.price_usd").alias("latest_price"),
        )
    )


def stale_exchange_updates(exchange_snapshots: DataFrame) -> DataFrame:
    """Requests answered with an update time from an earlier UTC day, per exchange and day."""
    req_day = F.to_date("timestamp_request_utc")
    lag_s = F.floor(
        (F.unix_micros("timestamp_request_utc") - F.unix_micros("timestamp_utc")) / F.lit(1_000_000)
    )
    return (
        exchange_snapshots.where(F.to_date("timestamp_utc") < req_day)
        .groupBy(F.col("exchange_name").alias("exchange_id"), req_day.alias("request_date"))
        .agg(
            F.count(F.lit(1)).alias("stale_requests"),
            F.max(lag_s).cast("long").alias("max_lag_seconds"),
        )
    )


def series_gaps(hourly_assets: DataFrame) -> DataFrame:
    """Missing clock hours between consecutive hourly rows of each asset.

    An asset has at most one hourly row per clock hour, so its window holds at
    most the hours of the span, however large the underlying feeds grow.
    """
    h = F.date_trunc("hour", F.col("timestamp_utc"))
    rows = hourly_assets.where(F.col("asset_id").isNotNull()).select("asset_id", h.alias("h"))
    w = Window.partitionBy("asset_id").orderBy("h")
    nxt = rows.withColumn("_next", F.lead("h").over(w))
    gap_hours = (F.unix_seconds("_next") - F.unix_seconds("h")) / F.lit(3600)
    return nxt.where(F.col("_next") > F.col("h") + F.expr("INTERVAL 1 HOUR")).select(
        "asset_id",
        (F.col("h") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("_next") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        (gap_hours - F.lit(1)).cast("long").alias("missing_hours"),
    )


def pair_activity_spans(candles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Observed candle span of each pair against its tracked watchlist period."""
    seen = (
        candles.where(F.col("exchange_id").isNotNull() & F.col("base_asset_id").isNotNull())
        .groupBy("exchange_id", "base_asset_id")
        .agg(
            F.min("period_start_utc").alias("first_period"),
            F.max("period_start_utc").alias("last_period"),
            F.count(F.lit(1)).alias("candles"),
            F.countDistinct("date").alias("active_days"),
        )
    )
    tracked = (
        watchlist.where(F.col("feed") == "market_history")
        .groupBy(F.col("exchange_id"), F.col("asset_id").alias("base_asset_id"))
        .agg(
            F.min("active_from").alias("tracked_from"),
            F.when(F.count_if(F.col("active_to").isNull()) > 0, F.lit(None))
            .otherwise(F.max("active_to"))
            .alias("tracked_to"),
        )
    )
    return seen.join(tracked, ["exchange_id", "base_asset_id"], "full").select(
        "exchange_id", "base_asset_id", "first_period", "last_period",
        F.coalesce(F.col("candles"), F.lit(0)).cast("long").alias("candles"),
        F.coalesce(F.col("active_days"), F.lit(0)).cast("long").alias("active_days"),
        "tracked_from", "tracked_to",
    )


def all_null_columns(staged: dict[str, DataFrame], allow_null: tuple[str, ...] = ("max_supply",)) -> DataFrame:
    """Per staged table and event date, the columns with no value at all.

    ``allow_null`` lists columns that may legitimately be wholly null, such as
    the maximum supply of uncapped assets.
    """
    parts = []
    for name, df in staged.items():
        cols = [c for c in df.columns if c not in allow_null]
        parts.append(wholly_null_columns(df, "event_date", cols, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STAGED_TABLES = tuple(STAGED_PARTITIONS)


def staged_row_balance(m: Marts) -> DataFrame:
    """Where every staged row of a feed and day went on its way into the feed's fact table.

    Each table of a feed is counted by day once; the counts, one row per feed,
    stage and day, are then set side by side. ``unexplained_rows`` is zero when no
    row was lost or doubled.
    """
    candles = m.dedup_market_history
    feeds = {
        "asset_history": (m.feeds.price_points, m.dedup_asset_history, "date", None, m.hourly_asset_history, m.fct_asset_history, "date_id"),
        "market_history": (
            m.feeds.candles, candles, "date", F.col("exchange_id").isNull() | F.col("base_asset_id").isNull(),
            m.hourly_market_history, m.fct_market_history, "date_id",
        ),
        "asset_info": (m.feeds.asset_snapshots, m.dedup_asset_info, "date", None, m.daily_asset_info, m.fct_asset_dailystats, "date_id"),
        "exchange_info": (
            m.feeds.exchange_snapshots, m.dedup_exchange_info, "date_updated", None, m.daily_exchange_info,
            m.fct_exchange_dailystats, "date_updated_id",
        ),
    }
    counts = None
    for feed, (staged, latest, day, dropped, merged, fact, date_id) in feeds.items():
        dated_fact = fact.select(F.to_date(F.col(date_id).cast("string"), "yyyyMMdd").alias(day))
        without_id = F.count_if(dropped if dropped is not None else F.lit(False))
        for stage, table, at in (("staged", staged, "event_date"), ("latest", latest, day), ("merged", merged, day), ("fact", dated_fact, day)):
            part = table.groupBy(F.col(at).alias("event_date")).agg(
                F.count(F.lit(1)).alias("count"), (without_id if stage == "latest" else F.lit(0)).cast("long").alias("dropped")
            ).select(F.lit(feed).alias("feed"), F.lit(stage).alias("stage"), "event_date", "count", "dropped")
            counts = part if counts is None else counts.unionByName(part)
    rows = lambda stage: F.coalesce(F.sum(F.when(F.col("stage") == stage, F.col("count"))), F.lit(0))
    return (
        counts.groupBy("feed", "event_date")
        .agg(*[rows(stage).alias(stage) for stage in ("staged", "latest", "merged", "fact")], F.sum("dropped").alias("dropped"))
        .where("staged > 0")
        .select(
            "feed", "event_date",
            F.col("staged").alias("staged_rows"),
            (F.col("staged") - F.col("latest")).alias("superseded_rows"),
            F.col("dropped").alias("dropped_rows"),
            (F.col("latest") - F.col("dropped") - F.col("merged")).alias("merged_rows"),
            F.col("fact").alias("fact_rows"),
            (F.col("merged") - F.col("fact")).alias("unexplained_rows"),
        )
    )
