"""What a daily run changes, against a row-by-row comparison of the wide tables themselves."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from marketlake.feeds import TABLE_SCHEMAS
from marketlake.plans import runs
from marketlake.sources.tables import read_table

#: Wide table: the rows behind it, and what its surrogate ids are ordered by.
BEHIND = {
    "obt_asset_history": ("hourly_asset_history", ["timestamp_utc", "asset_id"]),
    "obt_asset_dailystats": ("daily_asset_info", ["timestamp_utc", "asset_id"]),
    "obt_exchange_dailystats": ("daily_exchange_info", ["timestamp_updated_utc", "exchange_id"]),
    "obt_market_history": ("hourly_market_history", ["period_start_utc", "exchange_id", "base_asset_id"]),
}


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isnan(a) and math.isnan(b) or math.isclose(a, b, rel_tol=1e-9)
    return a == b


def reported(changes) -> dict[tuple, tuple]:
    assert changes.columns == ["table_name", "date", "added_rows", "removed_rows", "changed_rows"]
    rows = changes.collect()
    found = {tuple(row)[:2]: tuple(row)[2:] for row in rows}
    assert len(found) == len(rows)
    return found


def test_replies_that_stage_nothing_change_nothing(spark, data_dir, tmp_path):
    for name in TABLE_SCHEMAS:
        table = read_table(spark, os.path.join(data_dir, "odd"), name)
        table = table.where("http_status <> 200") if name == "api_responses" else table
        table.write.parquet(f"{tmp_path}/in/{name}.parquet")
    assert runs.daily_run_changes(spark, f"{tmp_path}/in", f"{tmp_path}/lake").count() == 0
