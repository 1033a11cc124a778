"""Landing, staging and ingest reports against plain-Python versions of the same rules."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.feeds import API_RESPONSES, WATCHLIST
from marketlake.plans.ingest import jobs, landing, reports
from tests import reply_contract as C

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def replies(odd_root):
    return pq.read_table(os.path.join(odd_root, "api_responses.parquet")).to_pylist()


@pytest.fixture(scope="module")
def watch(odd_root):
    return pq.read_table(os.path.join(odd_root, "watchlist.parquet")).to_pylist()


def _addressed(replies):
    out = []
    for r in replies:
        if r["body"] is None:
            continue
        day, name = C.landing(r["feed"], r["entity_id"], r["interval_start_ms"], r["fetched_at"], r["body"])
        out.append({**r, "landing_day": day, "object_name": name, "valid": C.is_valid(r["feed"], r["body"])})
    return out


def _winners(addressed, feed):
    best = {}
    for r in addressed:
        if r["feed"] != feed:
            continue
        k = r["object_name"]
        if k not in best or (r["fetched_at"], r["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    return best


def _data_len(r):
    env = C.parse(r["body"])
    return len(env["data"])


@pytest.mark.parametrize("feed", ["asset_history", "market_history", "asset_info", "exchange_info"])
def test_ingest_keeps_latest_reply_per_object(spark, odd_root, replies, feed):
    got = {r.object_name: r for r in getattr(jobs, f"ingest_{feed}")(spark, odd_root).collect()}
    expected = _winners(_addressed(replies), feed)
    assert set(got) == set(expected)
    for name, r in expected.items():
        assert got[name].response_id == r["response_id"]
        assert got[name].is_valid == r["valid"]
        assert got[name].landing_day == r["landing_day"]


def test_keys_from_object_names(spark, odd_root, replies):
    got = {r.response_id: (r.exchange_id, r.asset_id) for r in jobs.keys_from_object_name(spark, odd_root).collect()}
    for r in _addressed(replies):
        if r["feed"] not in C.HISTORY:
            continue
        file = r["object_name"].rsplit("/", 1)[1]
        if r["feed"] == "asset_history":
            m = re.fullmatch(r"asset_history_([A-Za-z0-9_]+)_[0-9]{8}\.json", file)
            expected = (None, m.group(1) if m else None)
        else:
            m = re.fullmatch(r"market_history_([A-Za-z0-9_]+)-([A-Za-z0-9_]+)_[0-9]{8}\.json", file)
            expected = (m.group(1), m.group(2)) if m else (None, None)
        assert got[r["response_id"]] == expected


def test_hyphenated_history_name_gives_null_ids(spark):
    df = spark.createDataFrame(
        [(1, "asset_history", "asset_history/year=2024/month=01/day=01/asset_history_my-coin_20240101.json")],
        "response_id long, feed string, object_name string",
    )
    r = reports.keys_from_object_name(df).collect()[0]
    assert (r.exchange_id, r.asset_id) == (None, None)


def test_ingest_status(spark, odd_root, replies):
    got = {(r.feed, r.run_day): r for r in jobs.ingest_status(spark, odd_root).collect()}
    groups = collections.defaultdict(list)
    for r in replies:
        if r["feed"] in C.HISTORY:
            day = (dt.datetime.fromtimestamp(r["interval_start_ms"] / 1000, tz=UTC).date()
                   if r["interval_start_ms"] is not None else None)
        else:
            day = r["fetched_at"].astimezone(UTC).date()
        groups[(r["feed"], day)].append(r)
    assert set(got) == set(groups)
    for k, rows in groups.items():
        entities = {r["entity_id"] for r in rows}
        stored = {r["entity_id"] for r in rows if r["body"] is not None}
        invalid = sum(1 for r in rows if r["body"] is not None and not C.is_valid(r["feed"], r["body"]))
        empty = sum(1 for r in rows if r["body"] is not None and C.is_valid(r["feed"], r["body"])
                    and r["feed"] in C.HISTORY and _data_len(r) == 0)
        g = got[k]
        assert (g.entities, g.stored_entities, g.invalid_replies, g.empty_replies, g.success) == (
            len(entities), len(stored), invalid, empty, stored == entities
        )


def test_landing_coverage(spark, odd_root, replies, watch):
    start, end = jobs.DEFAULT_START_DAY, jobs.DEFAULT_END_DAY
    got = {(r.feed, r.entity_id, r.missing_day) for r in jobs.landing_coverage(spark, odd_root).collect()}
    expected = set()
    for w in watch:
        lo = max(start, w["active_from"])
        hi = min(end, w["active_to"] or end)
        d = lo
        while d <= hi:
            expected.add((w["feed"], w["entity_id"], d))
            d += dt.timedelta(days=1)
    for r in _addressed(replies):
        if r["valid"] and (r["feed"] not in C.HISTORY or _data_len(r) > 0):
            expected.discard((r["feed"], r["entity_id"], r["landing_day"]))
    assert got == expected


def test_required_fields_report(spark, odd_root, replies):
    got = {(r.feed, r.level, r.field, r.problem): r.replies for r in jobs.required_fields_report(spark, odd_root).collect()}
    seen = collections.defaultdict(set)
    for r in replies:
        env = C.parse(r["body"]) if r["body"] is not None else None
        if not isinstance(env, dict):
            continue
        fields = set(C.FIELDS[r["feed"]])
        for k in {"data", "timestamp"} - set(env):
            seen[(r["feed"], "envelope", k, "missing")].add(r["response_id"])
        for k in set(env) - {"data", "timestamp"}:
            seen[(r["feed"], "envelope", k, "extra")].add(r["response_id"])
        data = env.get("data")
        objs = data if (r["feed"] in C.HISTORY and isinstance(data, list)) else (
            [data] if r["feed"] not in C.HISTORY else [])
        for o in objs:
            if not isinstance(o, dict):
                continue
            for k in fields - set(o):
                seen[(r["feed"], "data", k, "missing")].add(r["response_id"])
            for k in set(o) - fields:
                seen[(r["feed"], "data", k, "extra")].add(r["response_id"])
    assert got == {k: len(v) for k, v in seen.items()}


def test_rejects_and_accepted_split_the_replies(spark, odd_root, replies):
    rejects = {r.response_id for r in jobs.quarantine_rejects(spark, odd_root).collect()}
    valid = {r.response_id for r in jobs.validate_envelopes(spark, odd_root).where("is_valid").collect()}
    with_body = {r["response_id"] for r in replies if r["body"] is not None}
    assert rejects.isdisjoint(valid) and rejects | valid == with_body


def test_empty_payloads(spark, odd_root, replies):
    got = {r.response_id for r in jobs.empty_payloads(spark, odd_root).collect()}
    expected = {
        r["response_id"] for r in replies
        if r["body"] is not None and r["feed"] in C.HISTORY and C.is_valid(r["feed"], r["body"])
        and _data_len(r) == 0
    }
    assert got == expected


def test_stage_asset_history_rows(spark, odd_root, replies):
    got = sorted(
        (r.asset_name, r.timestamp_utc, r.price_usd, r.timestamp_request_utc)
        for r in jobs.stage_asset_history(spark, odd_root).collect()
    )
    expected = []
    for r in _winners(_addressed(replies), "asset_history").values():
        if not r["valid"]:
            continue
        env = C.normalized("asset_history", r["body"])
        for e in env["data"]:
            expected.append((r["entity_id"], e["date"].replace(tzinfo=None), e["priceUsd"],
                             env["timestamp"].replace(tzinfo=None)))
    assert got == sorted(expected)


def test_stage_market_history_uses_watchlist_ids(spark, odd_root, replies, watch):
    pairs = {w["entity_id"]: (w["exchange_id"], w["asset_id"]) for w in watch if w["feed"] == "market_history"}
    got = collections.Counter(
        (r.exchange_name, r.asset_name) for r in jobs.stage_market_history(spark, odd_root).collect()
    )
    expected = collections.Counter()
    for r in _winners(_addressed(replies), "market_history").values():
        if r["valid"]:
            expected[pairs.get(r["entity_id"], (None, None))] += _data_len(r)
    assert got == expected


def test_stage_snapshots_one_row_per_valid_object(spark, odd_root, replies):
    addressed = _addressed(replies)
    for feed, job in [("asset_info", jobs.stage_asset_info), ("exchange_info", jobs.stage_exchange_info)]:
        n = sum(1 for r in _winners(addressed, feed).values() if r["valid"])
        assert job(spark, odd_root).count() == n


def test_catch_up_twice_gives_the_same_tables(spark, odd_root, tmp_path):
    replies = spark.read.schema(API_RESPONSES).parquet(os.path.join(odd_root, "api_responses.parquet"))
    watchlist = spark.read.schema(WATCHLIST).parquet(os.path.join(odd_root, "watchlist.parquet"))
    raw, staged = str(tmp_path / "raw"), str(tmp_path / "staged")
    landing.land_raw(landing.addressed_replies(replies), raw)
    start, end = jobs.DEFAULT_START_DAY, jobs.DEFAULT_END_DAY
    first = sorted(tuple(r) for r in jobs.catch_up(spark, raw, staged, watchlist, start, end).collect())
    snap1 = sorted(tuple(r) for r in spark.read.parquet(f"{staged}/candles.parquet").collect())
    landing.land_raw(landing.addressed_replies(replies), raw)
    second = sorted(tuple(r) for r in jobs.catch_up(spark, raw, staged, watchlist, start, end).collect())
    snap2 = sorted(tuple(r) for r in spark.read.parquet(f"{staged}/candles.parquet").collect())
    assert first == second and snap1 == snap2
    with pytest.raises(ValueError):
        jobs.catch_up(spark, raw, staged, watchlist, end, start)


def test_catch_up_reads_only_the_day_range(spark, odd_root, tmp_path):
    replies = spark.read.schema(API_RESPONSES).parquet(os.path.join(odd_root, "api_responses.parquet"))
    raw = str(tmp_path / "raw")
    landing.land_raw(landing.addressed_replies(replies), raw)
    day = dt.date(2024, 2, 20)
    objs = landing.read_raw(spark, raw, day, day)
    assert {r[0] for r in objs.select("landing_day").distinct().collect()} <= {day}
    plan = objs._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "isnotnull(year" in plan.replace("isnotnull(cast(year", "isnotnull(year")


def test_good_elements_of_rejected_replies_are_saved(spark, odd_root, replies):
    found = {(r.response_id, r.position): r for r in jobs.salvage_rejected_history(spark, odd_root).collect()}
    expected = {}
    for feed in C.HISTORY:
        for r in _winners(_addressed(replies), feed).values():
            env = C.parse(r["body"])
            if r["valid"] or not isinstance(env, dict) or not isinstance(env.get("data"), list):
                continue
            for i, element in enumerate(env["data"]):
                alone = json.dumps({"data": [element], "timestamp": 0})
                if C.is_valid(feed, alone):
                    expected[r["response_id"], i] = C.normalized(feed, alone)["data"][0]
    assert found.keys() == expected.keys() and expected
    for key, element in expected.items():
        row = found[key]
        at = element.get("date") or element.get("period")
        assert row.event_time == at.replace(tzinfo=None)
        assert (row.price_usd, row.close) == (element.get("priceUsd"), element.get("close"))


def test_jobs_write_what_they_return(spark, odd_root, tmp_path):
    """The raw zone, the rejects, the run status and the staged table are all there to read afterwards."""
    work = str(tmp_path)
    rows = jobs.stage_market_history(spark, odd_root, work)
    saved = spark.read.parquet(f"{work}/staged/candles.parquet")
    assert saved.count() == rows.count() > 0
    rejects = spark.read.parquet(f"{work}/rejects")
    objects = landing.read_raw(spark, f"{work}/raw", feed="market_history")
    assert rejects.count() >= objects.where("not is_valid").count() > 0
    assert rejects.where("size(errors) = 0").count() == 0
    assert spark.read.parquet(f"{work}/status").count() > 0


def exchange_replies(spark, root, lacking):
    """Real exchange replies of which those that ``lacking`` selects have lost a field, made up for this test."""
    replies = spark.read.parquet(f"{root}/api_responses.parquet").where("feed = 'exchange_info'")
    return replies.withColumn("body", F.when(lacking, F.regexp_replace("body", '"socket": ?(true|false|null), ?', "")).otherwise(F.col("body")))


def test_every_empty_reply_is_logged(spark, caplog):
    """Made-up empty replies, several of them for one asset."""
    empty = spark.range(1500).select(
        F.col("id").alias("response_id"), F.lit("asset_history").alias("feed"), F.lit("coin").alias("entity_id")
    )
    landing.warn_empty(empty)
    assert sorted(r.args[0] for r in caplog.records if r.name == landing.log.name) == list(range(1500))


def test_salvaged_elements_join_the_staged_history_once(spark, odd_root, tmp_path):
    """Every point keeps its latest request, salvaged or not, and a second run adds nothing."""
    target = str(tmp_path)
    rows = jobs.salvage_merge(spark, odd_root, target)
    found = {(r.feed, r.exchange_id, r.asset_id, r.date, r.event_time): r for r in rows.collect()}
    assert len(found) == rows.count()
    pairs = {r.entity_id: (r.exchange_id, r.asset_id) for r in spark.read.parquet(f"{odd_root}/watchlist.parquet").collect()
             if r.feed == "market_history"}
    given = spark.read.parquet(f"{odd_root}/price_points.parquet").selectExpr(
        "'asset_history' feed", "null exchange_id", "asset_name", "event_date", "timestamp_utc t", "timestamp_request_utc r"
    ).unionAll(spark.read.parquet(f"{odd_root}/candles.parquet").selectExpr(
        "'market_history' feed", "exchange_name", "asset_name", "event_date", "period_start_utc t", "timestamp_request_utc r"))
    requests = collections.defaultdict(list)
    for r in given.collect():
        requests[tuple(r[:5])].append((r.r, False))
    asked = {r.response_id: r.at for r in landing.addressed_replies(spark.read.parquet(f"{odd_root}/api_responses.parquet"))
             .select("response_id", F.coalesce("envelope_time", "fetched_at").alias("at")).collect()}
    for r in jobs.salvage_rejected_history(spark, odd_root).collect():
        ids = (None, r.entity_id) if r.feed == "asset_history" else pairs.get(r.entity_id, (None, None))
        requests[r.feed, *ids, r.event_time.date(), r.event_time].append((asked[r.response_id], True))
    assert found.keys() == requests.keys()
    for key, row in found.items():
        latest = max(at for at, _ in requests[key])
        assert row.timestamp_request_utc == latest
        assert (latest, row.salvaged) in requests[key]
    assert any(r.salvaged for r in found.values())
    before = spark.read.parquet(f"{target}/staged/candles.parquet").count()
    again = {(r.feed, r.exchange_id, r.asset_id, r.date, r.event_time): r for r in jobs.salvage_merge(spark, odd_root, target).collect()}
    assert again == found and spark.read.parquet(f"{target}/staged/candles.parquet").count() == before
