"""Publishing the marts as one unit, and the scheduled daily run."""

from __future__ import annotations

import datetime as dt
import os
import threading
from functools import partial

import pytest
from pyspark.sql import functions as F

from marketlake.feeds import TABLE_SCHEMAS
from marketlake.plans import runs
from marketlake.plans.marts.model import CORE_TABLES, REPORTING_TABLES, Marts
from marketlake.session import side_by_side
from marketlake.sources.tables import read_table
from tests.oracle import spark_rows


def test_publish_writes_checks_then_points_at_the_run(spark, small_root, tmp_path):
    out = str(tmp_path / "marts")
    m = Marts.read(spark, small_root)
    checks = runs.publish_marts(spark, m, out)
    assert checks.count() == 51
    run = runs.published_run(spark, out)
    assert os.path.isdir(os.path.join(run, "checks"))
    for name in CORE_TABLES + REPORTING_TABLES:
        published, built = runs.read_published(spark, out, name), getattr(m, name)
        assert published.columns == built.columns, name
        assert spark_rows(published) == spark_rows(built), name


def test_blocking_checks_leave_nothing_published(spark, data_dir, tmp_path):
    out = str(tmp_path / "marts")
    m = Marts.read(spark, os.path.join(data_dir, "odd"))
    failing = [r for r in runs.mart_data_tests({n: getattr(m, n) for n in CORE_TABLES}).collect() if r.failures]
    if not failing:
        pytest.skip("no failing checks in this data")
    with pytest.raises(runs.ChecksFailedError):
        runs.publish_marts(spark, m, out, block_on_failures=True)
    assert not os.path.exists(os.path.join(out, runs.POINTER))


def test_daily_runs_take_only_new_replies(spark, data_dir, tmp_path):
    """Replies of any dates are staged, and a second run continues from the first."""
    for name in TABLE_SCHEMAS:
        source = read_table(spark, os.path.join(data_dir, "odd"), name)
        if name == "api_responses":  # moved three years on, so no date of the given tables is left
            source = source.withColumn("interval_start_ms", F.col("interval_start_ms") + 94_694_400_000)
            source = source.where("feed = 'market_history'")
            source.where("response_id % 2 = 0").write.parquet(f"{tmp_path}/one/{name}.parquet")
        else:
            source.write.parquet(f"{tmp_path}/one/{name}.parquet")
            source.write.parquet(f"{tmp_path}/two/{name}.parquet")
            continue
        source.write.parquet(f"{tmp_path}/two/{name}.parquet")
    target = str(tmp_path / "lake")
    first = {r.step: r.value for r in runs.daily_run(spark, str(tmp_path / "one"), target).collect()}
    second = {r.step: r.value for r in runs.daily_run(spark, str(tmp_path / "two"), target).collect()}
    third = {r.step: r.value for r in runs.daily_run(spark, str(tmp_path / "two"), target).collect()}
    assert first["new_replies"] > 0 and first["restaged_rows"] > 0
    total = read_table(spark, str(tmp_path / "two"), "api_responses").count()
    assert first["new_replies"] + second["new_replies"] == total
    assert third["new_replies"] == third["restaged_rows"] == 0


def test_one_late_reply_restages_one_day(spark, data_dir, tmp_path):
    """An exchange update far from all others, made up by moving a real one."""
    source = os.path.join(data_dir, "sf0.001")
    for part, chosen in (("one", "response_id % 2 = 0"), ("two", "response_id % 2 >= 0")):
        for name in TABLE_SCHEMAS:
            table = read_table(spark, source, name)
            if name == "api_responses":
                replies = table.where("feed = 'exchange_info' and http_status = 200")
                late = replies.orderBy("response_id").limit(1).select(
                    F.lit(-1).cast("long").alias("response_id"), *table.columns[1:-1],
                    F.regexp_replace("body", r'"updated": ?\d+', '"updated": 1704110400000').alias("body"),
                )
                table = replies.where(chosen) if part == "one" else late.unionByName(replies.where("response_id % 2 = 0"))
            table.write.parquet(f"{tmp_path}/{part}/{name}.parquet")
    target = str(tmp_path / "lake")
    runs.daily_run(spark, f"{tmp_path}/one", target)
    table = f"{target}/staged/exchange_snapshots.parquet"
    before = set(spark.read.parquet(table).inputFiles())
    steps = {r.step: r.value for r in runs.daily_run(spark, f"{tmp_path}/two", target).collect()}
    assert steps["new_replies"] == steps["restaged_rows"] == 1
    new = set(spark.read.parquet(table).inputFiles()) - before
    assert len(new) == 1 and f"event_date={dt.date(2024, 1, 1)}" in new.pop()


def test_nulls_counted_while_writing_equal_those_of_a_scan(spark, data_dir, tmp_path):
    m = Marts.read(spark, os.path.join(data_dir, "odd"))
    checks = runs.publish_marts(spark, m, str(tmp_path))
    written = {name: runs.read_published(spark, str(tmp_path), name) for name in CORE_TABLES}
    assert spark_rows(checks.drop("run")) == spark_rows(runs.mart_data_tests(written))
    assert checks.where("check_type = 'not_null' and failures > 0").count() > 0


def test_independent_steps_run_at_the_same_time(spark):
    """Each step waits for the others; a failed one is reported once all have ended."""
    together = threading.Barrier(3, timeout=20)
    ended = []

    def step(number: int) -> int:
        together.wait()
        rows = spark.range(number).count()
        if number == 1:
            raise ValueError("step 1")
        ended.append(number)
        return rows

    with pytest.raises(ValueError, match="step 1"):
        side_by_side(spark, [partial(step, number) for number in (1, 2, 3)])
    assert sorted(ended) == [2, 3]
    assert side_by_side(spark, [partial(step, number) for number in (4, 3, 2)]) == [4, 3, 2]
