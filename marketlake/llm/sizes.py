"""Send a small table whole to every task, once its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import materialize

#: Most rows of a summary table that each task may hold; with under 200 bytes a row, 20 MB.
BROADCAST_ROWS = 100_000


def small_side(summary: DataFrame) -> DataFrame:
    """Save a summary table and mark it for broadcast if it has few rows; else leave the join to Spark."""
    saved = materialize(summary)
    return F.broadcast(saved) if saved.count() <= BROADCAST_ROWS else saved
