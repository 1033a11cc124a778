"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "api_responses", "price_points", "candles", "asset_snapshots", "exchange_snapshots",
    "watchlist",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _coarse(x):
    if isinstance(x, float):
        return f"{x:.6g}"
    if isinstance(x, tuple):
        return tuple(_coarse(v) for v in x)
    return x


def _key(row):
    return tuple((x is None, str(_coarse(x))) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df: DataFrame) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(root).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalized(cur.fetchall())


def assert_matches(df: DataFrame, root: str, sql: str) -> None:
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    bad = [(g, e) for g, e in zip(got, expected) if not _same(g, e)]
    assert not bad, bad[:5]
