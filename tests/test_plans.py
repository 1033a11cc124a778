"""Physical-plan properties that keep the jobs distributed at scale."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from marketlake.operators.joins import point_in_time_join
from marketlake.operators.keys import dense_keys
from marketlake.plans.analytics import jobs as analytics
from marketlake.plans.audits import jobs as audits
from marketlake.plans.ingest import jobs as ingest
from marketlake.plans.marts import jobs as marts
from tests.oracle import spark_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")

JOBS = [
    marts.dedup_market_history, marts.hourly_market_history, marts.dim_assets,
    marts.fct_asset_history, marts.fct_market_history, marts.obt_market_history,
    analytics.latest_asset_overview, analytics.asset_daily_volatility, analytics.top_movers_daily,
    analytics.price_vs_candle_deviation, audits.series_gaps, audits.pair_activity_spans,
    ingest.validate_envelopes, ingest.landing_coverage, ingest.stage_market_history,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_nested_loop_joins(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    for node in PYTHON_NODES + LOOP_JOINS:
        assert node not in plan, node


def test_dedup_shares_its_shuffle_with_the_hourly_rollup(spark, small_root):
    plan = _plan(marts.hourly_market_history(spark, small_root))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, small_root):
    plan = _plan(audits.stale_exchange_updates(spark, small_root))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "volume_usd" not in read and "exchange_url" not in read


def test_large_dimension_path_equals_broadcast_path(spark, small_root):
    from marketlake.plans.marts.model import Marts

    m = Marts.read(spark, small_root)
    hourly = m.hourly_market_history
    take = {"base_asset_key": "asset_key"}
    small = point_in_time_join(hourly, m.dim_assets, "base_asset_id", "asset_id", "period_start_utc", take)
    large = point_in_time_join(
        hourly, m.dim_assets, "base_asset_id", "asset_id", "period_start_utc", take,
        max_broadcast_rows=0,
    )
    assert "_version" in _plan(large) and "_version" not in _plan(small)
    assert spark_rows(small) == spark_rows(large)


def test_dense_keys_equal_a_global_row_number(spark):
    from pyspark.sql import Window

    df = spark.range(5000).select(
        (F.col("id") % 37).alias("g"), (F.col("id") * 7919 % 5000).alias("v"),
        F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 13).alias("n"),
    )
    keyed = dense_keys(df, "k", ["n", "g", "v"])
    expected = df.withColumn(
        "k", F.row_number().over(Window.orderBy(F.col("n").asc_nulls_first(), "g", "v")).cast("long")
    )
    assert spark_rows(keyed.select("n", "g", "v", "k")) == spark_rows(expected.select("n", "g", "v", "k"))


def test_rerun_gives_identical_tables(spark, small_root):
    a = spark_rows(marts.obt_market_history(spark, small_root))
    b = spark_rows(marts.obt_market_history(spark, small_root))
    assert a == b


def test_merging_in_time_order_equals_the_broadcast_join(spark):
    """Versions with gaps and at midnight, facts before, between and after them, nulls, and repeated facts."""
    pick, start = random.Random(3), dt.datetime(2024, 1, 1)
    hour = dt.timedelta(hours=1)
    versions = []
    for key in ("a", "b", "c"):
        bounds = sorted(pick.sample(range(0, 240, 6), 8))
        versions += [(key, start + a * hour, start + b * hour - dt.timedelta(microseconds=pick.choice([1, 7_200_000_000])), f"{key}{a}")
                     for a, b in zip(bounds, bounds[1:])]
    versions.append((None, start, start + 240 * hour, "none"))
    dim = spark.createDataFrame(versions, "id string, row_effective_time timestamp, row_expiration_time timestamp, name string")
    times = [None, *(start + n * hour for n in range(-30, 270, 3))]
    facts = [(n, pick.choice(["a", "b", "d", None]), pick.choice(times), "x") for n in range(800)]
    fact = spark.createDataFrame(facts + facts[:50], "n long, key string, at timestamp, id string")
    join = lambda rows: point_in_time_join(fact, dim, "key", "id", "at", {"version": "name"}, max_broadcast_rows=rows)
    assert spark_rows(join(0)) == spark_rows(join(10**6))
    plan = join(0)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan


def test_dense_keys_over_spans(spark):
    rows = spark.range(500).select((F.col("id") * 7919 % 1000).alias("at"), "id")
    for order in (["at", "id"], ["id"]):
        keyed = dense_keys(rows, "key", order, nullable=False, span=lambda bucket: F.floor(bucket / 37)).collect()
        assert [r.key for r in sorted(keyed, key=lambda r: [r[name] for name in order])] == list(range(1, 501))
