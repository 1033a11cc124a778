"""Reply validation, normalization and landing against a plain-Python statement of the contract."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from marketlake.feeds import API_RESPONSES
from marketlake.plans.ingest import envelopes, landing
from tests import reply_contract as C


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def replies_root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _table(root):
    return pq.read_table(os.path.join(root, "api_responses.parquet")).to_pylist()


def _same(a, b):
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return abs((a - b).total_seconds()) < 0.0005
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


def test_validity_matches_contract(spark, replies_root):
    df = envelopes.validate_envelopes(spark.read.schema(API_RESPONSES).parquet(
        os.path.join(replies_root, "api_responses.parquet")))
    got = {r.response_id: (r.is_valid, r.errors) for r in df.collect()}
    rows = [r for r in _table(replies_root) if r["body"] is not None]
    assert set(got) == {r["response_id"] for r in rows}
    for r in rows:
        valid, errors = got[r["response_id"]]
        assert valid == C.is_valid(r["feed"], r["body"]), (r["response_id"], errors, r["body"][:300])
        assert (len(errors) == 0) == valid


def test_normalized_payloads(spark, replies_root):
    df = envelopes.normalize_envelopes(spark.read.schema(API_RESPONSES).parquet(
        os.path.join(replies_root, "api_responses.parquet")))
    got = {r.response_id: (r.is_valid, r.payload) for r in df.collect()}
    for r in _table(replies_root):
        if r["body"] is None:
            continue
        valid, payload = got[r["response_id"]]
        if not valid:
            assert payload == r["body"]
            continue
        assert _same(C.read_normalized(payload), C.normalized(r["feed"], r["body"]))
        text = json.dumps(json.loads(payload), sort_keys=True, separators=(",", ":"))
        assert text == json.dumps(json.loads(payload), separators=(",", ":")), "keys not sorted"


def test_landing_addresses(spark, replies_root):
    df = landing.landing_addresses(spark.read.schema(API_RESPONSES).parquet(
        os.path.join(replies_root, "api_responses.parquet")))
    got = {r.response_id: (r.landing_day, r.object_name) for r in df.collect()}
    for r in _table(replies_root):
        if r["body"] is None:
            continue
        expected = C.landing(r["feed"], r["entity_id"], r["interval_start_ms"], r["fetched_at"], r["body"])
        assert got[r["response_id"]] == expected


# Made-up values that each kind of field takes, the plainest first, and values it must refuse.
TAKES = {
    "str": ["some text", ""],
    "url": ["http://host.test/a?b=c", "https://host.test:8080"],
    "bool": [False, True],
    "pos": [4, "17"],
    "nonneg": [0, "8", 5],
    "num": [2.75, 0, "6.02e+3", ".5"],
    "num?": [11, None, "0.25"],
    "any": [-4.5, "-1e-3", 7],
    "epoch": [1683356889010, "1683356889010"],
    "iso": ["2023-05-06T07:08:09.010Z", "2023-05-06T09:08:09+02:00"],
}
REFUSES = {
    "str": [5, True, None, ["x"]],
    "url": ["host.test", "ftp://host.test/", "https://", "http://host.test/a b", 1, None],
    "bool": ["true", 0, None],
    "pos": [0, "0", -3, 2.5, "four", None, True],
    "nonneg": [-1, "-1", 1.5, "", None],
    "num": [-0.5, "-7", "much", "NaN", "Infinity", "1e999", {}, None, False],
    "num?": [-2, "none", "-0.1", []],
    "any": ["nan", "up", None, True],
    "epoch": ["soon", 1.5, None, "2023-05-06"],
    "iso": ["06.05.2023", 1683356889010, None, "2023-13-01T00:00:00Z"],
}


def _element(feed, **changed):
    return {name: TAKES[kind][0] for name, kind in C.FIELDS[feed].items()} | changed


def _reply(feed, *elements):
    """A reply around the given data objects; snapshots have exactly one."""
    return {"data": list(elements) if feed in C.HISTORY else elements[0], "timestamp": 1683356890000}


def _cases():
    """One case for every field and rule of every feed: (feed, reply, whether it is valid)."""
    for feed, fields in C.FIELDS.items():
        whole = _element(feed)
        yield feed, _reply(feed, whole), True
        for name, kind in fields.items():
            for value in TAKES[kind]:
                yield feed, _reply(feed, _element(feed, **{name: value})), True
            for value in REFUSES[kind]:
                yield feed, _reply(feed, _element(feed, **{name: value})), False
            yield feed, _reply(feed, {k: v for k, v in whole.items() if k != name}), False
            yield feed, _reply(feed, {(k.upper() + "_" if k == name else k): v for k, v in whole.items()}), False
        yield feed, _reply(feed, whole | {"surplus": None}), False
        yield feed, _reply(feed, whole) | {"surplus": 1}, False
        for key in ("data", "timestamp"):
            yield feed, {k: v for k, v in _reply(feed, whole).items() if k != key}, False
        for stamp, valid in (("2023-05-06T07:08:10Z", True), ("1683356890000", True), ("later", False), (None, False)):
            yield feed, _reply(feed, whole) | {"timestamp": stamp}, valid
        for data in ("text", 3, None, [1, 2], [None], [[]]):
            yield feed, _reply(feed, whole) | {"data": data}, False
        if feed in C.HISTORY:
            yield feed, _reply(feed), True
            yield feed, _reply(feed, whole, whole), True
            yield feed, _reply(feed, whole) | {"data": whole}, False
            yield feed, _reply(feed, whole, 7), False
        else:
            yield feed, _reply(feed, whole) | {"data": [whole]}, False
            yield feed, _reply(feed, whole) | {"data": []}, False


def _replies(spark, bodies):
    """Replies numbered in order, from (feed, body) pairs."""
    arrival = dt.datetime(2023, 5, 7, tzinfo=dt.timezone.utc)
    rows = [(i, feed, "thing", 1683331200000, 1683417600000, arrival, 200, body) for i, (feed, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, API_RESPONSES)


def test_every_field_and_rule(spark):
    cases = [(feed, json.dumps(reply), valid) for feed, reply, valid in _cases()]
    cases += [(feed, body, False) for feed in C.FIELDS for body in ("", "[]", "7", "{", "null", "no json")]
    found = envelopes.normalize_envelopes(_replies(spark, [case[:2] for case in cases])).collect()
    assert len(found) == len(cases)
    for row in found:
        feed, body, valid = cases[row.response_id]
        assert row.is_valid == valid, (feed, body)
        assert valid or row.payload == body


def test_normalizing_twice_changes_nothing(spark):
    valid = [(feed, json.dumps(reply)) for feed, reply, valid in _cases() if valid]
    once = {r.response_id: r.payload for r in envelopes.normalize_envelopes(_replies(spark, valid)).collect()}
    again = _replies(spark, [(feed, once[i]) for i, (feed, _) in enumerate(valid)])
    assert {r.response_id: r.payload for r in envelopes.normalize_envelopes(again).collect()} == once


def test_half_even_seconds_and_late_snapshot_day(spark):
    """A snapshot just before midnight is named for the next second and day; half seconds go to the even one."""
    late = int(dt.datetime(2023, 5, 6, 23, 59, 59, 700000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    bodies = [json.dumps(_reply("asset_info", _element("asset_info")) | {"timestamp": ms}) for ms in (late, 1683356889500, 1683356890500)]
    rows = landing.landing_addresses(_replies(spark, [("asset_info", body) for body in bodies])).collect()
    found = {r.response_id: r for r in rows}
    assert found[0].landing_day == dt.date(2023, 5, 7)
    assert [found[i].object_name.rsplit("_", 1)[1] for i in (1, 2)] == ["1683356890.json", "1683356890.json"]
