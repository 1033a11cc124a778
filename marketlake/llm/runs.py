"""Find stretches of a text that repeat with a fixed period, and collapse them to one period.

The words of a batch of texts become one sequence of numbers, which is
compressed into a grammar: blocks of one symbol and pairs of two symbols are
replaced in turn, always in the same way wherever they occur, until each text
is one symbol. Two places of the sequence are then compared symbol by symbol
from the coarse levels down to the words, so the exact length of their common
extension costs a few steps, however long it is. Which places to compare
follows from a grid: a run of period p is so long that several neighbouring
points of a grid with a spacing in proportion to p lie in it, each equal to the
word one period later.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: A run has this many words and this many periods at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Neighbouring grid points that lie in every run.
POINTS = 4
#: Words searched at a time, unless one text has more, and pairs of places compared at a time.
WORDS, PLACES = 300_000, 200_000
#: An odd number that spreads symbols evenly over two halves.
MIXER = np.int64(0x1E3779B97F4A7C15)
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


@dataclass
class Level:
    """A sequence of symbols and the phrases that the next level replaces by one symbol each."""

    symbols: np.ndarray
    phrase: np.ndarray  # number of the phrase that holds each symbol
    starts: np.ndarray  # first symbol of each phrase, then the length of the sequence
    blocks: bool  # whether the phrases are blocks of one symbol

    def mirrored(self) -> Level:
        phrase, starts = len(self.starts) - 2 - self.phrase[::-1], len(self.symbols) - self.starts[::-1]
        return Level(self.symbols[::-1], phrase, starts, self.blocks)

    def same_from(self, at: np.ndarray) -> np.ndarray:
        """How often the symbol at each place follows there in its phrase."""
        return self.starts[self.phrase[at] + 1] - at if self.blocks else np.ones_like(at)


def _level(symbols: np.ndarray, first: np.ndarray, blocks: bool = False) -> Level:
    return Level(symbols, np.cumsum(first) - 1, np.append(np.flatnonzero(first), len(symbols)), blocks)


def _replaced(level: Level, value: np.ndarray) -> np.ndarray:
    """One symbol for each phrase: equal where its first symbol and ``value`` are; borders between texts stay."""
    head = level.symbols[level.starts[:-1]]
    codes = pd.factorize(np.where(head < 0, head, head * (int(value.max()) + 1) + value))[0]
    return np.where(head < 0, head, codes)


def grammar(symbols: np.ndarray) -> list[Level]:
    """All levels of a sequence whose negative symbols, each used once, stand between texts."""
    levels, texts, turn = [], int((symbols < 0).sum()), 0
    while len(symbols) > 2 * texts:
        first = np.append(True, symbols[1:] != symbols[:-1])
        blocks = _level(symbols, first, True)
        if not first.all():
            levels.append(blocks)
            symbols = _replaced(blocks, np.diff(blocks.starts))
        # Half of the symbols may begin a pair and the others end one; of both ways, take the one with more pairs.
        turn += 1
        side = ((symbols + turn) * MIXER >> 40) & 1
        inner = (symbols[:-1] >= 0) & (symbols[1:] >= 0)
        pairs = max((inner & (side[:-1] == s) & (side[1:] != s) for s in (0, 1)), key=np.count_nonzero)
        if pairs.any():
            level = _level(symbols, np.append(True, ~pairs))
            levels.append(level)
            ends = level.starts[1:] - 1
            symbols = _replaced(level, np.where(ends > level.starts[:-1], symbols[ends] + 1, 0))
    levels.append(_level(symbols, np.ones(len(symbols), bool)))
    return levels


def common_length(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols of the lowest level are equal from places ``a`` and ``b`` on."""
    origin, i, j = a, a.copy(), b.copy()
    height = np.full(len(a), len(levels) - 1)  # the level at which each comparison stopped

    def advance(number: int, rows: np.ndarray, until_phrase: bool) -> np.ndarray:
        """Go on over equal symbols, on request only until both places begin a phrase; returns the rows that differ."""
        level, differ = levels[number], []
        while rows.size:
            x, y = i[rows], j[rows]
            if until_phrase:
                inside = (level.starts[level.phrase[x]] != x) | (level.starts[level.phrase[y]] != y)
                rows, x, y = rows[inside], x[inside], y[inside]
            same = level.symbols[x] == level.symbols[y]
            differ.append(rows[~same])
            rows, x, y = rows[same], x[same], y[same]
            step = np.minimum(level.same_from(x), level.same_from(y))
            i[rows], j[rows] = x + step, y + step
        return np.concatenate([*differ, np.zeros(0, np.int64)])

    rows = np.arange(len(a))
    for number, level in enumerate(levels[:-1]):
        stopped = advance(number, rows, True)
        height[stopped] = number
        rows = rows[height[rows] > number]
        i[rows], j[rows] = level.phrase[i[rows]], level.phrase[j[rows]]
    advance(len(levels) - 1, rows, False)
    for number in range(len(levels) - 2, -1, -1):
        rows = np.flatnonzero(height > number)
        i[rows], j[rows] = levels[number].starts[i[rows]], levels[number].starts[j[rows]]
        advance(number, rows, False)
    return i - origin


def places(sequence: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Grid points of each period at which a run may lie.

    ``sequence`` holds the texts from the longest to the shortest, each after a
    border, so those that are long enough for a period come first.
    """
    ends = np.cumsum(lengths + 1)
    period, texts = 1, len(lengths)
    while True:
        least = max(LEAST_WORDS, LEAST_PERIODS * period)
        while texts and lengths[texts - 1] < least:
            texts -= 1
        if not texts:
            return
        spacing = (least - period) // POINTS
        part = sequence[: ends[texts - 1]]
        equal = part[:-period:spacing] == part[period::spacing]
        run = equal[: len(equal) - POINTS + 1].copy()
        for k in range(1, POINTS):
            run &= equal[k : len(equal) - POINTS + 1 + k]
        if run.any():
            yield np.flatnonzero(run) * spacing, period
        period += 1


def find_runs(texts: list[np.ndarray]) -> np.ndarray:
    """Runs of all texts, given as word numbers: rows of text, start, length and period, in this order."""
    order = sorted(range(len(texts)), key=lambda t: -len(texts[t]))
    lengths = np.array([len(texts[t]) for t in order], np.int64)
    border = [np.array([-1 - k]) for k in range(len(texts) + 1)]
    sequence = np.concatenate([part for k, t in enumerate(order) for part in (border[k], texts[t])] + [border[-1]])
    levels = back = None
    found, waiting, count = np.zeros((0, 3), np.int64), [], 0

    def settle() -> np.ndarray:
        """Extend the waiting places both ways; of all periods that a stretch has, the smallest counts."""
        nonlocal levels, back
        if levels is None:
            levels = grammar(sequence)
            back = [level.mirrored() for level in levels]
        x = np.concatenate([at for at, _ in waiting])
        period = np.concatenate([np.full(len(at), p) for at, p in waiting])
        start = x - common_length(back, len(sequence) - x, len(sequence) - x - period)
        end = x + period + common_length(levels, x, x + period)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        rows = np.concatenate([found, np.stack([start, end, period], axis=1)[long]])
        rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
        return rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))] if len(rows) else rows

    for at, period in places(sequence, lengths):
        for part in range(0, len(at), PLACES):
            waiting.append((at[part : part + PLACES], period))
            count += len(waiting[-1][0])
            if count >= PLACES:
                found, waiting, count = settle(), [], 0
    if waiting:
        found = settle()
    begins = np.cumsum(np.append(0, lengths + 1)) + 1
    which = np.searchsorted(begins, found[:, 0], "right") - 1
    rows = np.stack([np.array(order, np.int64)[which], found[:, 0] - begins[which], found[:, 1] - found[:, 0], found[:, 2]], axis=1)
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _searched(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, str]]:
    """Runs and collapsed text of each text, given as words."""
    numbers: dict[bytes, int] = {}
    coded = [np.fromiter([numbers.setdefault(word, len(numbers)) for word in words], np.int64, len(words)) for words in texts]
    runs = find_runs(coded)
    borders = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    for words, start, end in zip(texts, borders, borders[1:]):
        own = runs[start:end, 1:]
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)  # how many runs drop a word, as differences
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield own, b" ".join(words).decode("utf-8", "replace")


def _in_parts(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of the texts, a bounded number at a time."""
    part, size = [], 0
    for text in texts:
        part.append((text or "").encode("utf-8", "replace").split())  # bytes are split at ASCII white space only
        size += len(part[-1])
        if size >= WORDS:
            yield part
            part, size = [], 0
    if part:
        yield part


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed``, the text with each run cut to its first period.

    A run is a stretch of words that repeats with a smallest period, has at
    least 24 words and three periods, and cannot be extended either way. Each
    has its ``start`` (word number from 0), ``length`` and ``period`` in words;
    they are ordered by start, then period. ``collapsed`` has the words that
    stay, joined by one space. Reads ``text`` and keeps all other columns;
    columns with the new names are replaced. Null and empty texts have no words
    and no runs; texts of any length are searched whole, repeated rows alike.
    """
    added = [StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]
    names = [field.name for field in added]
    kept = docs.select([c for c in docs.columns if c not in names])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in _in_parts(batch.column("text").to_pylist()):
                rows = batch.slice(start, len(part))
                start += len(part)
                runs, texts = zip(*_searched(part))
                ends = np.cumsum([0, *map(len, runs)])
                values = np.concatenate(runs)
                structs = pa.StructArray.from_arrays([pa.array(values[:, k]) for k in range(3)], [f.name for f in RUN])
                columns = [
                    pa.array([len(words) for words in part], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
                    pa.array(texts, pa.string()),
                ]
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], names=[*rows.schema.names, *names])

    return kept.mapInArrow(search, StructType([*kept.schema.fields, *added]))
