"""Generic DataFrame operators; model code binds them to the feeds."""

from marketlake.operators.dedup import keep_latest
from marketlake.operators.keys import dense_keys
from marketlake.operators.joins import denormalize, lookback_change, point_in_time_join
from marketlake.operators.rollup import candle_rollup, mean_rollup
from marketlake.operators.scd2 import scd2_versions

__all__ = [
    "keep_latest",
    "dense_keys",
    "denormalize",
    "lookback_change",
    "point_in_time_join",
    "candle_rollup",
    "mean_rollup",
    "scd2_versions",
]
