"""A plain-Python statement of the reply contract, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation
from urllib.parse import urlsplit

FIELDS = {
    "asset_info": {
        "id": "str", "rank": "pos", "symbol": "str", "name": "str", "supply": "num",
        "maxSupply": "num?", "marketCapUsd": "num", "volumeUsd24Hr": "num", "priceUsd": "num",
        "changePercent24Hr": "any", "vwap24Hr": "num", "explorer": "url",
    },
    "exchange_info": {
        "exchangeId": "str", "name": "str", "rank": "pos", "percentTotalVolume": "num",
        "volumeUsd": "num", "tradingPairs": "nonneg", "socket": "bool", "exchangeUrl": "url",
        "updated": "epoch",
    },
    "asset_history": {"priceUsd": "num", "time": "nonneg", "circulatingSupply": "num", "date": "iso"},
    "market_history": {
        "open": "num", "high": "num", "low": "num", "close": "num", "volume": "num",
        "period": "epoch",
    },
}
HISTORY = {"asset_history", "market_history"}


class _Reject(Exception):
    pass


def _no_constants(name):
    raise _Reject(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Reject("duplicate key")
    return dict(pairs)


def parse(body: str):
    try:
        return json.loads(body, parse_constant=_no_constants, object_pairs_hook=_no_duplicates)
    except (ValueError, _Reject):
        return None


def as_number(v):
    """A JSON number or a decimal text as a float; None for anything else."""
    if isinstance(v, str):
        if set(v) - set("0123456789+-.eE"):
            return None
        try:
            return float(Decimal(v))
        except InvalidOperation:
            return None
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def as_int(v):
    """A JSON integer or its text as an int; None for anything else."""
    if isinstance(v, str):
        digits = v[1:] if v[:1] in ("+", "-") else v
        return int(v) if digits.isascii() and digits.isdigit() else None
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def as_iso(v):
    """ISO 8601 text as an instant, in UTC unless it says otherwise."""
    try:
        t = dt.datetime.fromisoformat(v)
    except (TypeError, ValueError):
        return None
    return (t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc)


def is_web_address(v) -> bool:
    if not isinstance(v, str) or v.split() != [v]:
        return False
    parts = urlsplit(v)
    return parts.scheme in ("http", "https") and bool(parts.hostname)


def _value_ok(kind, v) -> bool:
    if v is None:
        return kind == "num?"
    if kind == "str":
        return isinstance(v, str)
    if kind == "url":
        return is_web_address(v)
    if kind == "bool":
        return isinstance(v, bool)
    if kind in ("num", "num?", "any"):
        x = as_number(v)
        return x is not None and math.isfinite(x) and (kind == "any" or x >= 0)
    if kind in ("pos", "nonneg", "epoch"):
        n = as_int(v)
        return n is not None and (n > 0 if kind == "pos" else n >= 0 if kind == "nonneg" else True)
    if kind == "iso":
        return as_iso(v) is not None
    raise ValueError(kind)


def _object_ok(feed, obj) -> bool:
    fields = FIELDS[feed]
    return (
        isinstance(obj, dict)
        and set(obj) == set(fields)
        and all(_value_ok(k, obj[f]) for f, k in fields.items())
    )


def is_valid(feed: str, body: str | None) -> bool:
    env = parse(body) if body is not None else None
    if not isinstance(env, dict) or set(env) != {"data", "timestamp"}:
        return False
    ts = env["timestamp"]
    if as_int(ts) is None and as_iso(ts) is None:
        return False
    data = env["data"]
    if feed in HISTORY:
        return isinstance(data, list) and all(_object_ok(feed, o) for o in data)
    return _object_ok(feed, data)


def _ms_time(v):
    n = as_int(v)
    if n is not None:
        return dt.datetime.fromtimestamp(n / 1000, tz=dt.timezone.utc)
    return as_iso(v)


def normalized(feed: str, body: str) -> dict:
    """The expected normalized payload of a valid reply, with times as aware datetimes."""
    env = parse(body)

    def one(o):
        out = {}
        for f, k in FIELDS[feed].items():
            v = o[f]
            if k in ("num", "num?", "any"):
                out[f] = None if v is None else as_number(v)
            elif k in ("pos", "nonneg"):
                out[f] = as_int(v)
            elif k == "epoch":
                out[f] = _ms_time(v)
            elif k == "iso":
                out[f] = as_iso(v)
            else:
                out[f] = v
        return out

    data = [one(o) for o in env["data"]] if feed in HISTORY else one(env["data"])
    return {"data": data, "timestamp": _ms_time(env["timestamp"])}


def read_normalized(payload: str) -> dict:
    """Parse a landed payload, turning ISO texts back into instants for comparison."""

    def fix(x):
        if isinstance(x, dict):
            return {k: fix(v) for k, v in x.items()}
        if isinstance(x, list):
            return [fix(v) for v in x]
        if isinstance(x, str) and "T" in x and as_iso(x):
            return as_iso(x)
        if isinstance(x, int) and not isinstance(x, bool):
            return x
        return x

    return fix(json.loads(payload))


def landing(feed, entity, interval_start_ms, fetched_at, body):
    """Expected (landing_day, object_name) of a reply."""
    if feed in HISTORY:
        if interval_start_ms is not None:
            day = dt.datetime.fromtimestamp(interval_start_ms / 1000, tz=dt.timezone.utc).date()
        else:
            day = fetched_at.astimezone(dt.timezone.utc).date()
        name = f"{feed}_{entity}_{day:%Y%m%d}.json"
    else:
        env = parse(body)
        ms = None
        if isinstance(env, dict):
            src = env.get("timestamp") if feed == "asset_info" else (
                env.get("data", {}).get("updated") if isinstance(env.get("data"), dict) else None
            )
            ms = as_int(src)
        if ms is not None:
            s = int((Decimal(ms) / Decimal(1000)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
        else:
            s = math.floor(fetched_at.timestamp())
        day = dt.datetime.fromtimestamp(s, tz=dt.timezone.utc).date()
        name = f"{feed}_{entity}_{day:%Y%m%d}_{s}.json"
    return day, f"{feed}/year={day:%Y}/month={day:%m}/day={day:%d}/{name}"
