"""Whole-pipeline runs: rebuild and publish the marts, and the scheduled daily run.

Plain Parquet has no multi-table commit, so a refresh writes every table into
a new run folder, runs the data checks on what was written, and only then
points ``_published`` at that folder. Readers follow the pointer, so they see
either the previous complete set of tables or the new one, never a mix, and
facts and dimensions are always published together.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.feeds import STAGED_PARTITIONS
from marketlake.plans.audits.changes import wide_rows, wide_table_changes
from marketlake.plans.audits.reports import NOT_NULL_CHECKS, mart_data_tests
from marketlake.plans.ingest import landing, reports
from marketlake.plans.ingest.jobs import ingest, restage
from marketlake.plans.marts.model import CORE_TABLES, REPORTING_TABLES, Marts
from marketlake.session import materialize, new_work_dir, side_by_side
from marketlake.sources.files import is_folder
from marketlake.sources.lake import overwrite_partitions
from marketlake.sources.tables import read_table

log = logging.getLogger(__name__)

POINTER = "_published"

# Published facts and wide tables are partitioned by calendar month (yyyyMM), so readers
# of a period prune whole folders; dimensions are small and stay unpartitioned.
MONTH_SOURCE = {
    "fct_asset_history": "date_id",
    "fct_asset_dailystats": "date_id",
    "fct_exchange_dailystats": "date_updated_id",
    "fct_market_history": "date_id",
    "obt_asset_history": "datestamp",
    "obt_asset_dailystats": "datestamp",
    "obt_exchange_dailystats": "datestamp",
    "obt_market_history": "datestamp",
}
MONTH = "publish_month"


def _month(name: str):
    """The yyyyMM month of a published row, from its date key or calendar date."""
    source = MONTH_SOURCE[name]
    if source == "datestamp":
        return F.date_format(source, "yyyyMM").cast("long")
    return F.floor(F.col(source) / 100).cast("long")


def _write_table(df: DataFrame, name: str, path: str) -> dict[str, int]:
    """Write a mart and return how many nulls went into each column that must have none.

    They are counted by the tasks that write the files, of which each counts once.
    """
    checked = NOT_NULL_CHECKS.get(name, [])
    if name in MONTH_SOURCE:  # a large month becomes several files, a small one stays whole
        df = df.withColumn(MONTH, _month(name)).hint("rebalance", MONTH)
    seen = Observation()
    if checked:
        df = df.observe(seen, *[F.count_if(F.col(c).isNull()).alias(c) for c in checked])
    writer = df.write.mode("overwrite")
    (writer.partitionBy(MONTH) if name in MONTH_SOURCE else writer).parquet(path)
    return dict(seen.get) if checked else {}


def _write_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, dict[str, int]]:
    """``_write_table`` for several marts at the same time."""
    steps = [partial(_write_table, df, name, f"{folder}/{name}") for name, df in tables.items()]
    return dict(zip(tables, side_by_side(spark, steps)))


def _read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.drop(MONTH) if name in MONTH_SOURCE else df


class ChecksFailedError(RuntimeError):
    """Blocking data checks failed; the run folder was written but not published."""


def publish_marts(
    spark: SparkSession,
    marts: Marts,
    out_root: str,
    block_on_failures: bool = False,
) -> DataFrame:
    """Write all eleven marts to a new run folder, check them, then publish the folder.

    Dimensions and facts are written first and read back for the wide tables,
    so each is computed once; nulls are counted while they are written. Facts and
    wide tables are partitioned by month. Returns one row per check with its failures;
    with ``block_on_failures`` any failure stops the publish.
    """
    run = f"{out_root.rstrip('/')}/run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    core = {name: getattr(marts, name) for name in CORE_TABLES}
    nulls = _write_tables(spark, core, f"{run}/core")
    written = {name: _read_table(spark, name, f"{run}/core/{name}").select(*table.columns) for name, table in core.items()}
    saved = Marts(spark, marts.feeds, marts.as_of)
    for name, df in written.items():
        saved.__dict__[name] = df
    _write_tables(spark, {name: getattr(saved, name) for name in REPORTING_TABLES}, f"{run}/reporting")
    checks = mart_data_tests(written, nulls)
    checks.write.mode("overwrite").parquet(f"{run}/checks")
    results = spark.read.parquet(f"{run}/checks")
    failing = results.where(F.col("failures") > 0).count()
    if failing:
        log.warning("%d mart checks report failures in %s", failing, run)
        if block_on_failures:
            raise ChecksFailedError(f"{failing} checks failed; {run} not published")
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("overwrite").json(
        f"{out_root.rstrip('/')}/{POINTER}"
    )
    return results.select(F.lit(run).alias("run"), "*")


def published_run(spark: SparkSession, out_root: str) -> str:
    """The run folder the last successful publish points at."""
    return spark.read.json(f"{out_root.rstrip('/')}/{POINTER}").first()["run"]


def read_published(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """A published mart: core tables and reporting tables live in their own folders."""
    run = published_run(spark, out_root)
    space = "reporting" if table in REPORTING_TABLES else "core"
    return _read_table(spark, table, f"{run}/{space}/{table}")


def build_marts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the star schema and reporting tables from the staged feeds, check and publish."""
    return publish_marts(spark, Marts.read(spark, root), target or new_work_dir(spark, "marts"))


def copy_staged(spark: SparkSession, root: str, staged_root: str) -> None:
    """Lay the staged tables out under ``staged_root``, so that any entity's day can be replaced."""
    side_by_side(spark, [
        partial(overwrite_partitions, read_table(spark, root, table), f"{staged_root}/{table}.parquet", keys)
        for table, keys in STAGED_PARTITIONS.items()
    ])


def _new_replies(spark: SparkSession, root: str, done: str) -> DataFrame:
    """Replies that earlier runs, which note them in ``done``, have not taken in."""
    replies = read_table(spark, root, "api_responses")
    if not is_folder(spark, done):
        return replies
    return replies.join(spark.read.schema("response_id long").parquet(done), "response_id", "left_anti").select(*replies.columns)


def daily_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The scheduled run with catch-up: ingest, land, stage, rebuild, check, publish.

    Takes in every reply under ``root`` that no earlier run with the same
    ``target`` folder took: each is validated once, landed in the raw zone and
    reported on; each feed is restaged for exactly its landing days that got new
    objects, so one late reply restages one day of one feed, replacing only the partitions these hold; the marts are rebuilt from
    the staged zone, checked and published. The first run starts the staged zone
    from the tables under ``root``. Replies count as taken only at the end, so a
    run that stopped is repeated whole. Returns one row per step with a count.
    """
    work = target or new_work_dir(spark, "daily-run")
    staged_root, done = f"{work}/staged", f"{work}/taken"
    watchlist = read_table(spark, root, "watchlist")
    checked = ingest(_new_replies(spark, root, done), work)
    failed_runs = reports.ingest_status(checked).where(~F.col("success")).count()
    if not is_folder(spark, staged_root):
        copy_staged(spark, root, staged_root)
    cells: dict[str, list[dt.date]] = {}
    for feed, day in checked.where(F.col("body").isNotNull()).select("feed", "landing_day").distinct().collect():
        cells.setdefault(feed, []).append(day)
    missing = restaged = 0
    if cells:
        days = [day for found in cells.values() for day in found]
        missing = reports.missing_cells(reports.expected_cells(watchlist, min(days), max(days)), checked).count()
        written = restage(spark, landing.read_raw(spark, f"{work}/raw", cells=cells), staged_root, watchlist)
        restaged = written.agg(F.coalesce(F.sum("staged_rows"), F.lit(0))).first()[0]
    checks = publish_marts(spark, Marts.read(spark, staged_root), f"{work}/marts")
    failing = checks.where(F.col("failures") > 0).count()
    checked.select("response_id").write.mode("append").parquet(done)
    steps = [
        ("new_replies", checked.count()),
        ("ingest_failed_runs", failed_runs),
        ("landing_missing_cells", missing),
        ("restaged_rows", int(restaged)),
        ("failing_checks", failing),
    ]
    return spark.createDataFrame(steps, "step string, value long")


def daily_run_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Make a daily run and report the rows it added, removed and changed in the wide tables.

    One row per table and day with any difference. Knock-on changes count: a new
    price alters the 24-hour change a day later, a new asset version the attributes
    of every row it covers. A run that continues an earlier one replaces partitions
    of the staged zone, so the rows from before are saved first.
    """
    work = target or new_work_dir(spark, "daily-run")
    staged_root = f"{work}/staged"
    if is_folder(spark, staged_root):
        rows = wide_rows(Marts.read(spark, staged_root))
        before = dict(zip(rows, side_by_side(spark, [partial(materialize, df) for df in rows.values()])))
    else:
        before = wide_rows(Marts.read(spark, root))
    daily_run(spark, root, work)
    after = Marts.read(spark, staged_root)
    for name in ("dim_date", "dim_assets", "dim_exchanges"):  # the run has just published them
        after.__dict__[name] = read_published(spark, f"{work}/marts", name)
    return wide_table_changes(before, wide_rows(after))
