"""Correlation of every pair of series, as products of matrices instead of a join of their values.

A pair needs only six sums over the hours that both series have. For blocks of
series these sums are matrix products, so a task gets two blocks and gives
their pairs; no value is ever matched with another one in a shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks bring the functions below with them, so executors need numpy and pyarrow, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Most series of a block, and most values of all its series together.
BLOCK_SERIES, BLOCK_VALUES = 2048, 2_000_000
#: Series of the first block and times that are multiplied at once; they bound a task's memory.
ROWS, TIMES = 256, 2048
#: A variance below this part of the mean square is mostly rounding; such pairs are computed value by value.
DOUBTFUL = 1e-6


def _grid(series: list[tuple[np.ndarray, np.ndarray]], start: int) -> np.ndarray:
    """One row per series with its values at ``TIMES`` times from ``start`` on, NaN where it has none."""
    grid = np.full((len(series), TIMES), np.nan)
    for row, (times, numbers) in enumerate(series):
        lo, hi = np.searchsorted(times, [start, start + TIMES])
        grid[row, times[lo:hi] - start] = numbers[lo:hi]
    return grid


def _sums(some: list, others: list, first: int, last: int) -> list[np.ndarray]:
    """Per pair, over their common times: their number, the sums of both series, of their squares and of their product."""
    total = [np.zeros((len(some), len(others))) for _ in range(6)]
    for start in range(first, last + 1, TIMES):
        a, b = _grid(some, start), _grid(others, start).T
        in_a, in_b = (~np.isnan(a)).astype(float), (~np.isnan(b)).astype(float)
        a, b = np.nan_to_num(a, copy=False), np.nan_to_num(b, copy=False)
        for sum_, (x, y) in zip(total, ((in_a, in_b), (a, in_b), (in_a, b), (a * a, in_b), (in_a, b * b), (a, b))):
            sum_ += x @ y
    return total


def _exact(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """The correlation of two series over their common times; NaN when either has equal values there."""
    _, i, j = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    x, y = one[1][i], other[1][j]
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    size = np.sqrt(x @ x) * np.sqrt(y @ y)
    return x @ y / size if size > 0 else np.nan


def _correlate(least: int):
    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            times, numbers = batch["times"], batch["numbers"]
            for i, (name, block, left, right) in enumerate(zip(*(batch[c].to_pylist() for c in ("name", "block", "left", "right")))):
                found.append((name, block, left, right, times[i].values.to_numpy(), numbers[i].values.to_numpy()))
        found.sort(key=lambda series: series[0])  # by code point
        names = pa.array([series[0] for series in found], pa.string())
        left, right = found[0][2:4]
        places = [np.array([i for i, series in enumerate(found) if series[1] == block], int) for block in (left, right)]
        if not places[0].size or not places[1].size:
            return
        raw = [series[4:] for series in found]
        still = np.array([numbers.min() == numbers.max() for _, numbers in raw])
        centred = [(times, numbers - numbers.mean()) for times, numbers in raw]
        first, last = min(times[0] for times, _ in raw), max(times[-1] for times, _ in raw)
        others = places[1]
        for start in range(0, places[0].size, ROWS):
            some = places[0][start : start + ROWS]
            n, a, b, aa, bb, ab = _sums([centred[i] for i in some], [centred[i] for i in others], first, last)
            wanted = n >= max(least, 1)
            if left == right:
                wanted &= some[:, None] < others[None, :]
            i, j = np.nonzero(wanted)
            n, a, b, aa, bb, ab = (sum_[i, j] for sum_ in (n, a, b, aa, bb, ab))
            i, j = some[i], others[j]
            spread_a, spread_b = n * aa - a * a, n * bb - b * b
            with np.errstate(all="ignore"):
                result = (n * ab - a * b) / (np.sqrt(spread_a) * np.sqrt(spread_b))
            constant = still[i] | still[j]
            result[constant] = np.nan
            doubtful = ~constant & ~((spread_a > DOUBTFUL * n * aa) & (spread_b > DOUBTFUL * n * bb) & np.isfinite(result))
            for at in np.nonzero(doubtful)[0]:
                result[at] = _exact(raw[i[at]], raw[j[at]])
            yield pa.RecordBatch.from_arrays(
                [
                    names.take(pa.array(np.minimum(i, j))), names.take(pa.array(np.maximum(i, j))),
                    pa.array(n.astype(np.int64)), pa.array(np.clip(result, -1, 1), from_pandas=True),
                ],
                ["a", "b", "common", "correlation"],
            )

    return correlate


def pair_correlations(series: DataFrame, least: int) -> DataFrame:
    """Pearson correlation of each two series that share at least ``least`` times.

    Reads ``name``, ``times`` (ascending whole numbers, none twice) and ``numbers``
    (finite), one row per series. Returns ``a`` and ``b``, the names in code point
    order, ``common``, the number of shared times, and ``correlation``, null when
    either series has equal values at all of them. The input is read twice.
    """
    count, values = series.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("times")), F.lit(0))).first()
    blocks = max(min(8, -(-count // 64)), -(-count // BLOCK_SERIES), -(-values // BLOCK_VALUES), 1)
    block = F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")
    partners = F.transform(
        F.sequence(F.lit(0), F.lit(blocks - 1)),
        lambda other: F.struct(F.least("block", other).alias("left"), F.greatest("block", other).alias("right")),
    )
    copies = series.withColumn("block", block).select("*", F.inline(partners))
    return copies.groupBy("left", "right").applyInArrow(
        _correlate(least), "a string, b string, common long, correlation double"
    )
