"""Session helpers shared by the jobs.

All market timestamps are UTC instants and every day or hour boundary in the
pipeline is a UTC boundary, so the jobs pin the session time zone before they
derive dates. Jobs that must persist intermediate tables (incremental
dimensions, stream targets, published marts) write them under the cluster's
reliable checkpoint folder, which the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession


T = TypeVar("T")


def side_by_side(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run a few independent steps at the same time and return their results in order.

    Short jobs leave most cores idle when they run in turn. All steps end before
    the error of the first that failed is raised.
    """
    steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        running = [pool.submit(step) for step in steps]
    return [step.result() for step in running]


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every date and hour rule assumes."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job-owned tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a session that runs in
    one process may do without: it gets a fresh local folder. Elsewhere a local
    folder would be a different one on every machine, so that is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="marketlake-")
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/marketlake/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Save ``df`` to the reliable checkpoint folder and return the saved copy.

    Used where one result feeds several branches of a plan, so it is computed
    once instead of once per branch, and where cutting lineage keeps recovery
    after a lost executor short.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_counted(df: DataFrame) -> DataFrame:
    """``materialize`` and record the saved table's row count for later broadcast checks."""
    from marketlake.operators.joins import remember_rows

    saved = materialize(df)
    return remember_rows(saved, saved.count())


def cache_counted(df: DataFrame) -> DataFrame:
    """Keep a small, cheaply recomputed table in executor memory and record its row count.

    For dimensions: one job both computes and counts them, their several
    joins then read the cached copy, and a lost executor just recomputes its
    blocks from the short lineage.
    """
    from pyspark import StorageLevel

    from marketlake.operators.joins import remember_rows

    df.persist(StorageLevel.MEMORY_AND_DISK)
    return remember_rows(df, df.count())


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of ``df`` evenly to several tasks per core when its scan yields fewer.

    Meant for heavy per-row work right after a scan (parsing reply bodies). The
    parts of one Parquet file may be as many as there are cores and yet leave all rows
    to a single task, since a row group is never split. An input of many parts has
    large ones, with row groups of their own, and is left as it is.
    """
    try:
        tasks = 4 * df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except PySparkNotImplementedError:  # a session that only sends plans to a server
        return df
    return df.repartition(tasks) if partitions < tasks else df
