"""Reports over fetched replies: rejects, empty payloads, coverage, run status, field drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.feeds import ENVELOPE_FIELDS, FEED_FIELDS, HISTORY_FEEDS
from marketlake.plans.ingest.envelopes import with_payload
from marketlake.plans.ingest.landing import history_day, with_landing_address

# File-name rule that recovers ids from history object names: W is ASCII
# letters, digits or underscores, D exactly eight digits; a hyphenated id
# cannot match.
ASSET_HISTORY_NAME = r"^asset_history_([A-Za-z0-9_]+)_[0-9]{8}\.json$"
MARKET_HISTORY_NAME = r"^market_history_([A-Za-z0-9_]+)-([A-Za-z0-9_]+)_[0-9]{8}\.json$"


# The reports below read replies that ``with_payload`` has validated, so that one
# validation serves all of them.


def quarantine_rejects(checked: DataFrame) -> DataFrame:
    """Replies with a body that break their contract, body unchanged, with reasons."""
    return checked.where(~F.col("is_valid")).select(
        "response_id", "feed", "entity_id", "fetched_at", "http_status", "body", "errors"
    )


def empty_payloads(checked: DataFrame) -> DataFrame:
    """Valid history replies whose data array is empty: they land but stage nothing."""
    return (
        checked.where(F.col("feed").isin(*HISTORY_FEEDS))
        .where(F.col("is_valid") & (F.col("data_size") == 0))
        .select(
            "response_id", "feed", "entity_id",
            F.timestamp_millis("interval_start_ms").alias("interval_start"),
            "fetched_at",
        )
    )


def ids_of_object_name() -> Column:
    """Exchange and asset id that the file-name rule finds in ``object_name``; null where it fails."""
    name = F.regexp_extract(F.col("object_name"), r"([^/]*)$", 1)

    def grab(pattern: str, group: int):
        return F.nullif(F.regexp_extract(name, pattern, group), F.lit(""))

    is_asset = F.col("feed") == "asset_history"
    return F.struct(
        F.when(~is_asset, grab(MARKET_HISTORY_NAME, 1)).alias("exchange_id"),
        F.when(is_asset, grab(ASSET_HISTORY_NAME, 1))
        .otherwise(grab(MARKET_HISTORY_NAME, 2))
        .alias("asset_id"),
    )


def keys_from_object_name(addresses: DataFrame) -> DataFrame:
    """Asset and exchange ids recovered from history object names; null where the rule fails."""
    ids = ids_of_object_name()
    return addresses.where(F.col("feed").isin(*HISTORY_FEEDS)).select(
        "response_id", "feed", "object_name", ids["exchange_id"].alias("exchange_id"), ids["asset_id"].alias("asset_id")
    )


def expected_cells(watchlist: DataFrame, start_day: dt.date, end_day: dt.date) -> DataFrame:
    """Every (feed, entity, day) that the watchlist tracks within the window.

    The grid is generated per watchlist entry from its own active range clipped
    to the window, so it grows with entities times days and needs no cross product.
    """
    lo = F.greatest(F.col("active_from"), F.lit(start_day))
    hi = F.least(F.coalesce(F.col("active_to"), F.lit(end_day)), F.lit(end_day))
    return (
        watchlist.select("feed", "entity_id", lo.alias("lo"), hi.alias("hi"))
        .where(F.col("lo") <= F.col("hi"))
        .select(
            "feed", "entity_id",
            F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("missing_day"),
        )
        .distinct()
    )


def missing_cells(expected: DataFrame, addressed: DataFrame) -> DataFrame:
    """Expected cells for which no usable reply landed."""
    usable = F.col("is_valid") & (~F.col("feed").isin(*HISTORY_FEEDS) | (F.col("data_size") > 0))
    covered = addressed.where(usable).select("feed", "entity_id", F.col("landing_day").alias("missing_day")).distinct()
    return expected.join(covered, ["feed", "entity_id", "missing_day"], "left_anti")


def landing_coverage(
    watchlist: DataFrame, replies: DataFrame, start_day: dt.date, end_day: dt.date
) -> DataFrame:
    """Expected (feed, entity, day) cells of the watchlist with no usable landed reply.

    Only replies that can cover a cell are parsed: a history reply names its
    landing day outside its body, so those of other days are left out before.
    """
    history = F.col("feed").isin(*HISTORY_FEEDS)
    candidates = replies.where(~history | history_day().between(F.lit(start_day), F.lit(end_day)))
    return missing_cells(
        expected_cells(watchlist, start_day, end_day), with_landing_address(with_payload(candidates))
    )


def ingest_status(checked: DataFrame) -> DataFrame:
    """Run success per (feed, run day): every entity needs a stored reply; validity is reported.

    ``checked`` must hold the attempts without a body too, with null validity.
    """
    history = F.col("feed").isin(*HISTORY_FEEDS)
    run_day = F.when(history, F.to_date(F.timestamp_millis("interval_start_ms"))).otherwise(
        F.to_date("fetched_at")
    )
    stored = F.col("body").isNotNull()
    return (
        checked.select("feed", "entity_id", "body", "is_valid", "data_size", run_day.alias("run_day"))
        .groupBy("feed", "run_day")
        .agg(
            F.countDistinct("entity_id").alias("entities"),
            F.countDistinct(F.when(stored, F.col("entity_id"))).alias("stored_entities"),
            F.count_if(stored & ~F.col("is_valid")).cast("long").alias("invalid_replies"),
            F.count_if(F.col("is_valid") & (F.col("data_size") == 0)).cast("long").alias("empty_replies"),
        )
        .withColumn("success", F.col("stored_entities") == F.col("entities"))
    )


def required_fields_report(replies: DataFrame) -> DataFrame:
    """Missing and unexpected keys at envelope and data level, counted in distinct replies.

    One pass over the bodies: each reply's problems are listed by its own
    feed's rules behind ``CASE WHEN feed = ...``, then exploded and counted.
    """
    env = F.expr("try_variant_get(try_parse_json(body), '$', 'map<string,variant>')")
    base = replies.where(F.col("body").isNotNull()).select(
        "response_id", "feed", env.alias("env")
    ).where(F.col("env").isNotNull())
    env_expected = F.array(*[F.lit(n) for n in ENVELOPE_FIELDS])

    def problems(level: str, keys, expected):
        return F.concat(
            F.transform(
                F.array_except(expected, keys),
                lambda k: F.struct(F.lit(level).alias("level"), k.alias("field"),
                                   F.lit("missing").alias("problem")),
            ),
            F.transform(
                F.array_except(keys, expected),
                lambda k: F.struct(F.lit(level).alias("level"), k.alias("field"),
                                   F.lit("extra").alias("problem")),
            ),
        )

    data = F.element_at(F.col("env"), F.lit("data"))
    per_feed = None
    for feed, fields in FEED_FIELDS.items():
        expected = F.array(*[F.lit(n) for n, _ in fields])
        if feed in HISTORY_FEEDS:
            objs = F.transform(
                F.try_variant_get(data, "$", "array<variant>"),
                lambda e: F.try_variant_get(e, "$", "map<string,variant>"),
            )
        else:
            objs = F.array(F.try_variant_get(data, "$", "map<string,variant>"))
        found = F.flatten(
            F.transform(
                F.filter(F.coalesce(objs, F.array().cast("array<map<string,variant>>")),
                         lambda m: m.isNotNull()),
                lambda m: problems("data", F.map_keys(m), expected),
            )
        )
        per_feed = (F.when(F.col("feed") == feed, found) if per_feed is None
                    else per_feed.when(F.col("feed") == feed, found))
    ps = F.concat(problems("envelope", F.map_keys("env"), env_expected),
                  F.coalesce(per_feed, F.array().cast(
                      "array<struct<level:string,field:string,problem:string>>")))
    return (
        base.select("response_id", "feed", F.explode(ps).alias("p"))
        .select("response_id", "feed", "p.level", "p.field", "p.problem")
        .distinct()
        .groupBy("feed", "level", "field", "problem")
        .agg(F.count(F.lit(1)).alias("replies"))
    )
