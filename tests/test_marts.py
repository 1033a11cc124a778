"""Conformed feeds, dimensions, facts and wide tables against independent DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from marketlake.plans.marts import jobs
from marketlake.plans.marts import expected_sql as R
from tests.oracle import assert_matches

MART_QUERIES = [
    "dedup_asset_history", "dedup_market_history", "dedup_exchange_info", "dedup_asset_info",
    "daily_asset_info", "daily_exchange_info", "hourly_asset_history", "hourly_market_history",
    "dim_date", "dim_assets", "dim_exchanges", "fct_asset_history", "fct_asset_dailystats",
    "fct_exchange_dailystats", "fct_market_history", "obt_asset_history", "obt_asset_dailystats",
    "obt_exchange_dailystats", "obt_market_history",
]


@pytest.fixture(scope="module")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("name", MART_QUERIES)
def test_mart_matches_expected_sql_on_odd_rows(spark, odd_root, name):
    assert_matches(getattr(jobs, name)(spark, odd_root), odd_root, getattr(R, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["fct_market_history", "obt_asset_history", "dim_assets"])
def test_mart_matches_expected_sql_at_small_scale(spark, small_root, name):
    assert_matches(
        getattr(jobs, name)(spark, small_root), small_root, getattr(R, name.upper() + "_SQL")
    )


def test_obt_keeps_fact_row_count(spark, odd_root):
    from marketlake.plans.marts.model import Marts

    m = Marts.read(spark, odd_root)
    assert m.obt_market_history.count() == m.fct_market_history.count()
    assert m.obt_asset_history.count() == m.fct_asset_history.count()


def test_dense_keys_are_one_to_n(spark, odd_root):
    from marketlake.plans.marts.model import Marts

    m = Marts.read(spark, odd_root)
    ids = sorted(r[0] for r in m.fct_market_history.select("period_id").collect())
    assert ids == list(range(1, len(ids) + 1))
