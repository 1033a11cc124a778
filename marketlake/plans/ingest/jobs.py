"""Entry points of ingest and staging: each reads the replies (and watchlist) under ``root``."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.feeds import FEED_OF_TABLE, HISTORY_FEEDS, TABLE_OF_FEED
from marketlake.plans.ingest import envelopes, landing, reports, salvage, staging
from marketlake.session import materialize, new_work_dir
from marketlake.sources.tables import read_table

log = logging.getLogger(__name__)

# Landing window of the catch-up and coverage jobs: the last 14 days of replies.
DEFAULT_START_DAY = dt.date(2024, 2, 16)
DEFAULT_END_DAY = dt.date(2024, 2, 29)


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def validate_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Validity of every reply with a body, with the reasons it fails."""
    return envelopes.validate_envelopes(_replies(spark, root))


def normalize_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """The payload each reply lands with."""
    return envelopes.normalize_envelopes(_replies(spark, root))


def set_rejects_aside(checked: DataFrame, path: str) -> DataFrame:
    """Write the rejected replies with their reasons to a table of their own and read it."""
    rejects = reports.quarantine_rejects(checked)
    rejects.hint("rebalance").write.mode("overwrite").parquet(path)
    return checked.sparkSession.read.schema(rejects.schema).parquet(path)


def quarantine_rejects(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Set rejected replies aside in their own table, with their reasons."""
    work = target or new_work_dir(spark, "rejects")
    return set_rejects_aside(envelopes.with_payload(_replies(spark, root)), f"{work}/rejects")


def empty_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Valid history replies without data; they are saved, then counted in the log."""
    empty = materialize(reports.empty_payloads(envelopes.with_payload(_replies(spark, root))))
    landing.warn_empty(empty)
    return empty


def landing_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Raw-zone day and object name of each reply."""
    return landing.landing_addresses(_replies(spark, root))


def keys_from_object_name(spark: SparkSession, root: str) -> DataFrame:
    """Ids recovered from history object names."""
    return reports.keys_from_object_name(landing.landing_addresses(_replies(spark, root)))


def required_fields_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unexpected reply keys per feed and level."""
    return reports.required_fields_report(_replies(spark, root))


def landing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist cells without a usable landed reply over the default window."""
    return reports.landing_coverage(
        read_table(spark, root, "watchlist"), _replies(spark, root),
        DEFAULT_START_DAY, DEFAULT_END_DAY,
    )


def ingest_status(spark: SparkSession, root: str) -> DataFrame:
    """Run success per feed and day."""
    return reports.ingest_status(envelopes.with_payload(_replies(spark, root), keep_missing=True))


def ingest(replies: DataFrame, work: str) -> DataFrame:
    """Validate replies once, land them in ``work/raw`` and report on them.

    Rejects go to ``work/rejects`` and the run status per feed and day to
    ``work/status``; replies without data and failed runs are logged. Returns
    the validated replies, saved, attempts without a body included.
    """
    checked = materialize(landing.addressed_replies(replies, keep_missing=True))
    landing.land_raw(checked, f"{work}/raw")
    set_rejects_aside(checked, f"{work}/rejects")
    landing.warn_empty(reports.empty_payloads(checked))
    status = reports.ingest_status(checked)
    status.coalesce(1).write.mode("overwrite").parquet(f"{work}/status")  # one row per feed and day
    for run in checked.sparkSession.read.schema(status.schema).parquet(f"{work}/status").where("not success").collect():
        log.warning("%s of %s: %d of %d entities stored", run["feed"], run["run_day"], run["stored_entities"], run["entities"])
    return checked


def _landed(spark: SparkSession, root: str, feed: str, work: str) -> DataFrame:
    """Land one feed's replies and read the winning objects from the raw zone."""
    ingest(_replies(spark, root).where(F.col("feed") == feed), work)
    return landing.read_raw(spark, f"{work}/raw", feed=feed)


def _ingest(feed: str):
    def job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
        landed = _landed(spark, root, feed, target or new_work_dir(spark, f"ingest-{feed}"))
        return landed.select("object_name", "entity_id", "landing_day", "response_id", "is_valid", "payload")

    job.__name__ = f"ingest_{feed}"
    job.__doc__ = f"Land the {feed} replies and return the winning object of each name."
    return job


ingest_asset_history = _ingest("asset_history")
ingest_market_history = _ingest("market_history")
ingest_asset_info = _ingest("asset_info")
ingest_exchange_info = _ingest("exchange_info")


def _stage(feed: str):
    table = TABLE_OF_FEED[feed]

    def job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
        work = target or new_work_dir(spark, f"stage-{feed}")
        objects = materialize(_landed(spark, root, feed, work))
        staging.stop_if_absent(staging.absent_fields(objects))
        rows = materialize(staging.STAGERS[table](objects, read_table(spark, root, "watchlist")))
        staging.write_staged(rows, table, f"{work}/staged/{table}.parquet")
        return rows

    job.__name__ = f"stage_{feed}"
    job.__doc__ = f"Stage the valid winning {feed} objects in a partitioned table and return their rows."
    return job


stage_asset_history = _stage("asset_history")
stage_market_history = _stage("market_history")
stage_asset_info = _stage("asset_info")
stage_exchange_info = _stage("exchange_info")


def salvage_rejected_history(spark: SparkSession, root: str) -> DataFrame:
    """Good price points and candles of the winning history replies that were rejected."""
    replies = _replies(spark, root).where(F.col("feed").isin(*HISTORY_FEEDS))
    return staging.salvage_rejected_history(landing.latest_per_object(landing.addressed_replies(replies)))


def salvage_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Staged price points and candles after the good parts of rejected replies were added."""
    replies = _replies(spark, root).where(F.col("feed").isin(*HISTORY_FEEDS))
    objects = landing.latest_per_object(landing.addressed_replies(replies))
    return salvage.salvage_merge(
        spark, objects, read_table(spark, root, "watchlist"), root, target or new_work_dir(spark, "salvage")
    )


def restage(spark: SparkSession, objects: DataFrame, staged_root: str, watchlist: DataFrame) -> DataFrame:
    """Stage landed objects of any feeds, replacing only the (entity, event date) partitions that they hold.

    A feed whose replies have all lost a field is left as it is; the others are
    staged before the run stops for it. Returns rows written per (feed, event date).
    """
    objects = materialize(objects)
    missing = staging.absent_fields(objects)
    counts = spark.createDataFrame([], "feed string, event_date date, staged_rows long")
    saved = staging.stage_tables(objects, watchlist, staged_root, missing)
    for table, rows in saved.items():
        counts = counts.unionByName(
            rows.groupBy("event_date").agg(F.count(F.lit(1)).alias("staged_rows")).withColumn("feed", F.lit(FEED_OF_TABLE[table]))
        )
    staging.stop_if_absent(missing)
    return counts


def catch_up(
    spark: SparkSession,
    raw_root: str,
    staged_root: str,
    watchlist: DataFrame,
    start_day: dt.date,
    end_day: dt.date,
) -> DataFrame:
    """Restage every feed for landing days ``[start_day, end_day]`` in one run.

    One scan of the day range reads the winning landed objects; see ``restage``.
    Running twice, or again after a stop, leaves the same tables.
    """
    if start_day > end_day:
        raise ValueError(f"start_day {start_day} is after end_day {end_day}")
    seen_days = landing.landed_days(spark, raw_root, start_day, end_day)
    for i in range((end_day - start_day).days + 1):
        day = start_day + dt.timedelta(days=i)
        if day not in seen_days:
            log.warning("no landed objects for %s", day)
    return restage(spark, landing.read_raw(spark, raw_root, start_day, end_day), staged_root, watchlist)


def catch_up_staging(
    spark: SparkSession,
    root: str,
    start_day: dt.date = DEFAULT_START_DAY,
    end_day: dt.date = DEFAULT_END_DAY,
    target: str | None = None,
) -> DataFrame:
    """Land every reply, then restage all feeds for a range of landing days.

    With ``target`` the raw and staged zones in that folder are continued, so a
    run that stopped part way is simply started again.
    """
    work = target or new_work_dir(spark, "catch-up")
    landing.land_raw(landing.addressed_replies(_replies(spark, root)), f"{work}/raw")
    return catch_up(
        spark, f"{work}/raw", f"{work}/staged", read_table(spark, root, "watchlist"), start_day, end_day
    )
