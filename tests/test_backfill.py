"""Dimensions and price facts that are corrected by late snapshots and points, against a rebuild."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlake.feeds import TABLE_SCHEMAS
from marketlake.plans.marts import conform, star
from marketlake.streaming import backfill
from tests.oracle import spark_rows

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1, 12)


def snapshots(spark, rows):
    """Asset snapshots of (asset, day number, hour, name), otherwise alike."""
    times = [(asset, START + day * DAY + dt.timedelta(hours=hour), name) for asset, day, hour, name in rows]
    given = spark.createDataFrame(
        [(asset, at.date(), at, 1, "s", name) for asset, at, name in times],
        "asset_name string, event_date date, timestamp_utc timestamp, rank long, symbol string, full_asset_name string",
    )
    return given.select(*[
        F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in TABLE_SCHEMAS["asset_snapshots"].fields
    ])


def rebuilt(rows):
    return star.dim_assets(conform.daily_asset_info(conform.conform_asset_info(rows))).drop("asset_key")


def chain(found, asset="a"):
    return [(r.full_name, r.version_key) for r in sorted(found, key=lambda r: r.row_effective_time) if r.asset_id == asset]


def test_late_snapshots_split_and_join_versions(spark, tmp_path):
    path = str(tmp_path)

    def after(*rows):
        given = conform.conform_asset_info(snapshots(spark, rows))
        return chain(backfill.backfill(given, path, backfill.ASSETS, [F.lit(True)]).collect())

    [(_, first)] = after(("a", 0, 0, "A"), ("a", 2, 0, "A"))
    split = after(("a", 1, 0, "B"))
    assert [name for name, _ in split] == ["A", "B", "A"] and split[0][1] == first
    assert len({key for _, key in split}) == 3
    assert after(("a", 1, 0, "B")) == split
    assert after(("a", 1, 3, "A")) == [("A", first)]  # a later snapshot of the day takes the change back
    again = after(("a", 1, 5, "B"))
    assert [name for name, _ in again] == ["A", "B", "A"]
    assert again[0] == split[0] and again[2] == split[2] and again[1][1] not in {key for _, key in split}


def test_any_order_gives_the_rebuilt_dimension(spark, tmp_path):
    pick = random.Random(4)
    rows = [(asset, pick.randrange(9), pick.randrange(3), pick.choice(["A", "B", None])) for asset in "abcd" for _ in range(12)]
    rows = list({row[:3]: row for row in rows}.values())
    given = snapshots(spark, rows + rows[:5])
    conformed = conform.conform_asset_info(given)
    expected = spark_rows(rebuilt(given))
    for order in range(2):
        batches = [F.pmod(F.xxhash64("asset_id", "timestamp_utc", F.lit(order)), F.lit(4)) == part for part in range(4)]
        found = backfill.backfill(conformed, f"{tmp_path}/{order}", backfill.ASSETS, batches)
        assert spark_rows(found.drop("version_key").select(*rebuilt(given).columns)) == expected
        assert found.select("version_key").distinct().count() == len(expected)


def points(spark, rows):
    """Price points of (asset, day number, hour, price, request day)."""
    made = [
        (asset, (START + day * DAY).date(), START + day * DAY + dt.timedelta(hours=hour), 0, 2.0, price, START + asked * DAY)
        for asset, day, hour, price, asked in rows
    ]
    return spark.createDataFrame(made, TABLE_SCHEMAS["price_points"])
