"""Remove passages that the corpus has already had.

Most word sequences occur once, so a count-min sketch of all windows of 20
words comes first: its cells may count too much but never too little, and a
window whose cells say "once" needs no further look. Each task sketches its
texts, the sketches are merged piece by piece, and only windows estimated to
repeat are grouped exactly. The sketch has a fixed number of cells per byte of
text up to ``SKETCH_CELLS``; beyond that size more unique windows pass it, which
costs time and changes no result.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

WINDOW = 20
#: Rows of the sketch; a window's estimate is the least of its cells.
DEPTH = 2
#: Cells per row: a third of the text's bytes, at most so many (one bit each once merged).
SKETCH_CELLS = 1 << 29
#: Texts hashed at a time, and distinct words remembered in a task.
ROWS, WORDS = 1_000, 100_000
#: Windows travel in groups of equal leading hash bits, which take less room than single rows.
BUCKET_SHIFT = 52
#: Bytes of a sketch that are merged at a time.
PIECE = 1 << 20
#: Odd multipliers of two polynomial hashes over the digests of words; together they give a window 96 bits.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
MIXERS = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


class WordDigests(dict):
    """Numbers words as they are looked up, and keeps 128 bits of a cryptographic digest of each."""

    def __init__(self) -> None:
        self.digests = bytearray()

    def __missing__(self, word: bytes) -> int:
        self.digests += hashlib.blake2b(word, digest_size=16).digest()
        self[word] = number = len(self)
        return number


class WindowHasher:
    """Hashes every window of ``WINDOW`` words of a text from running sums over the digests of its words.

    A polynomial over bytes would do for prose, but some texts that differ in many
    places share such hashes whatever the multiplier; digests leave no such pattern.
    """

    def __init__(self) -> None:
        self.size = 0
        self.words = WordDigests()

    def _grow(self, size: int) -> None:
        self.size = max(size, 2 * self.size, 1 << 12)
        self.up = [self._powers(base) for base in BASES]
        self.down = [self._powers(pow(base, -1, 1 << 64)) for base in BASES]

    def _powers(self, base: int) -> np.ndarray:
        factors = np.full(self.size + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit and a 32-bit hash of each window, in order of their first words."""
        words = (text or "").encode("utf-8", "replace").split()
        count = len(words) + 1 - WINDOW
        if count < 1:
            return np.zeros(0, np.uint64), np.zeros(0, np.int32)
        if len(words) > self.size:
            self._grow(len(words))
        if len(self.words) > WORDS:
            self.words = WordDigests()
        numbers = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        digests = np.frombuffer(self.words.digests, np.uint64).reshape(-1, 2)[numbers]
        hashes = []
        for lane, (up, down) in enumerate(zip(self.up, self.down)):
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(digests[:, lane] * up[: len(words)], out=sums[1:])
            hashes.append((sums[WINDOW:] - sums[:count]) * down[:count])
        return hashes[0], (hashes[1] >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _cells(hashes: np.ndarray, row: int, width: int) -> np.ndarray:
    """The cell of each window in one row of the sketch."""
    return ((hashes * np.uint64(MIXERS[row]) >> np.uint64(32)) * np.uint64(width)) >> np.uint64(32)


def _add(once: np.ndarray, more: np.ndarray, cells: np.ndarray) -> None:
    """Count cells up to two: ``once`` has the bits of cells seen, ``more`` of those seen again."""
    cells = np.sort(cells)
    first = np.append(True, cells[1:] != cells[:-1])
    for target, chosen in ((more, np.unique(cells[~first])), (None, cells[first])):
        if not chosen.size:
            continue
        at, bits = (chosen >> np.uint64(3)).astype(np.int64), np.uint8(1) << (chosen & np.uint64(7)).astype(np.uint8)
        heads = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        at, bits = at[heads], np.bitwise_or.reduceat(bits, heads)
        if target is None:
            more[at] |= once[at] & bits
            once[at] |= bits
        else:
            target[at] |= bits


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ``ROWS`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _sketch(width: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, size = WindowHasher(), -(-width // 8)
        once, more = np.zeros((DEPTH, size), np.uint8), np.zeros((DEPTH, size), np.uint8)
        for texts in _slices(batches):
            hashes = np.concatenate([hasher(text)[0] for text in texts.column(0).to_pylist()])
            if hashes.size:
                for row in range(DEPTH):
                    _add(once[row], more[row], _cells(hashes, row, width))
        for row in range(DEPTH):
            for at in range(0, size, PIECE):
                packed = [zlib.compress(bits[row, at : at + PIECE].tobytes(), 1) for bits in (once, more)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row]), pa.array([at]), *(pa.array([p], pa.binary()) for p in packed)],
                    ["row", "at", "once", "more"],
                )
        pa.default_memory_pool().release_unused()

    return build


def _merge(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One piece of the merged sketch from those of all tasks: cells that count twice or more."""
    once = more = None
    for batch in pieces:
        for i in range(batch.num_rows):
            seen, again = (np.frombuffer(zlib.decompress(batch[c][i].as_py()), np.uint8) for c in ("once", "more"))
            if once is None:
                row, at, once, more = batch["row"][i].as_py(), batch["at"][i].as_py(), seen.copy(), again.copy()
            else:
                more |= again | (once & seen)
                once |= seen
    yield pa.RecordBatch.from_arrays(
        [pa.array([row]), pa.array([at]), pa.array([zlib.compress(more.tobytes(), 1)], pa.binary())], ["row", "at", "more"]
    )


def repeated_cells(docs: DataFrame) -> tuple[list[tuple[int, int, bytes]], int]:
    """The bits of all sketch cells that count two or more windows, in packed pieces, and the cells per row."""
    context = docs.sparkSession.sparkContext
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = min(max(size // 3, 1 << 10), SKETCH_CELLS // DEPTH)
    sketches = (
        docs.select("text")
        .coalesce(context.defaultParallelism)  # one sketch per core, however many files there are
        .mapInArrow(_sketch(width), "row long, at long, once binary, more binary")
    )
    merged = sketches.groupBy("row", "at").applyInArrow(_merge, "row long, at long, more binary")
    return [tuple(piece) for piece in merged.toLocalIterator()], width  # at most SKETCH_CELLS bits in all


def _unpacked(pieces: list[tuple[int, int, bytes]], width: int) -> np.ndarray:
    cells = np.zeros((DEPTH, -(-width // 8)), np.uint8)
    for row, at, packed in pieces:
        bits = np.frombuffer(zlib.decompress(packed), np.uint8)
        cells[row, at : at + len(bits)] = bits
    return cells


def _estimated(pieces: Broadcast, width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, cells = WindowHasher(), _unpacked(pieces.value, width)
        for batch in batches:
            order = pc.sort_indices(batch, [("doc_id", "ascending")])
            parts = (order.slice(start, ROWS) for start in range(0, len(order), ROWS))
            texts = (text for part in parts for text in batch.column("text").take(part).to_pylist())
            rows, places, highs, lows = [], [], [], []
            for i, text in enumerate(texts):
                high, low = hasher(text)
                chosen = np.arange(len(high))
                for row in range(DEPTH):
                    cell = _cells(high[chosen], row, width)
                    bits = cells[row][(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8)
                    chosen = chosen[(bits & 1).astype(bool)]
                if chosen.size:
                    rows.append(np.full(len(chosen), i, np.int32))
                    places.append(chosen.astype(np.int32))
                    highs.append(high[chosen])
                    lows.append(low[chosen])
            if not rows:
                continue
            rows, places, highs, lows = map(np.concatenate, (rows, places, highs, lows))
            # Of a window that these texts repeat among themselves, only the first can be new.
            _, first, group = np.unique(highs, return_index=True, return_inverse=True)
            lead = first[group]
            doc_ids = batch.column("doc_id").take(order.take(pa.array(rows)))
            same = pc.equal(doc_ids, doc_ids.take(pa.array(lead))).fill_null(True).to_numpy(False)
            again = (lows == lows[lead]) & ~(same & (places == places[lead]))
            yield _questions(doc_ids, places, highs, lows, ~again)
            yield _answers(doc_ids, places, rows, again)
            pa.default_memory_pool().release_unused()

    return find


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``of_id`` and ``windows``: the first words' numbers of its windows that also start earlier.

    Earlier means a smaller id, or the same document and an earlier word; null
    ids come last. Documents without such windows have no row.
    """
    pieces, width = repeated_cells(docs)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    ids = docs.schema["doc_id"]

    numbers = ArrayType(IntegerType())
    fields = [
        StructField("bucket", IntegerType()),
        StructField("doc_id", ArrayType(ids.dataType)),
        StructField("at", numbers),
        StructField("high", ArrayType(LongType())),
        StructField("low", numbers),
        StructField("known_id", ids.dataType),
        StructField("known", numbers),
    ]
    windows = (
        docs.select("doc_id", "text")
        .mapInArrow(_estimated(shared, width), StructType(fields))
        .repartition("bucket")
        .select("bucket", "known_id", "known", F.explode_outer(F.arrays_zip("doc_id", "at", "high", "low")).alias("window"))
        .select("bucket", "known_id", "known", "window.*")
    )
    order = Window.partitionBy("bucket", "high", "low").orderBy(F.col("doc_id").asc_nulls_last(), "at")
    return (
        windows.withColumn("place", F.rank().over(order))
        .where("known is not null or place > 1")
        .groupBy(F.when(F.col("known").isNull(), F.col("doc_id")).otherwise(F.col("known_id")).alias("of_id"))
        .agg(F.concat(F.collect_list("at"), F.flatten(F.collect_list("known"))).alias("windows"))
    )


FIELDS = ["bucket", "doc_id", "at", "high", "low", "known_id", "known"]


def _lists(heads: np.ndarray, values: pa.Array) -> pa.Array:
    """``values`` as lists that begin at ``heads``."""
    return pa.ListArray.from_arrays(pa.array(np.append(heads, len(values)), pa.int32()), values)


def _heads(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if keys.size else np.zeros(0, np.int64)


def _questions(doc_ids: pa.Array, places: np.ndarray, highs: np.ndarray, lows: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
    """Windows that other texts may have had before, one row per bucket."""
    at = np.flatnonzero(chosen)
    at = at[np.argsort(highs[at])]
    buckets = (highs[at] >> np.uint64(BUCKET_SHIFT)).astype(np.int32)
    heads = _heads(buckets)
    columns = [doc_ids.take(pa.array(at)), pa.array(places[at]), pa.array(highs[at].view(np.int64)), pa.array(lows[at])]
    none = [pa.nulls(len(heads), doc_ids.type), pa.nulls(len(heads), pa.list_(pa.int32()))]
    return pa.RecordBatch.from_arrays([pa.array(buckets[heads]), *(_lists(heads, column) for column in columns), *none], FIELDS)


def _answers(doc_ids: pa.Array, places: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
    """Windows that are known to repeat, one row per text."""
    at = np.flatnonzero(chosen)
    heads = _heads(rows[at])
    kinds = (doc_ids.type, pa.int32(), pa.int64(), pa.int32())
    none = [pa.nulls(len(heads), pa.list_(kind)) for kind in kinds]
    owners = doc_ids.take(pa.array(at[heads]))
    return pa.RecordBatch.from_arrays([pa.array(rows[at[heads]]), *none, owners, _lists(heads, pa.array(places[at]))], FIELDS)


@F.pandas_udf(
    StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("text", StringType())])
)
def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Remove the words of all given windows from each text."""
    for texts, windows in batches:
        for at in range(0, len(texts), ROWS):
            rows = zip(texts.iloc[at : at + ROWS], windows.iloc[at : at + ROWS])
            yield pd.DataFrame([_without(text, starts) for text, starts in rows], columns=["n_words", "n_removed", "text"])
        pa.default_memory_pool().release_unused()


def _without(text: str | None, starts: np.ndarray | None) -> tuple[int, int, str]:
    words = (text or "").encode("utf-8", "replace").split()
    total = len(words)
    if starts is not None and len(starts):
        edges = np.zeros(total + WINDOW + 1, np.int64)
        starts = np.unique(starts)
        starts = starts[starts <= total - WINDOW]
        edges[starts] += 1
        edges[starts + WINDOW] -= 1
        gone = np.cumsum(edges)[:total] > 0
        words = [word for word, drop in zip(words, gone.tolist()) if not drop]
    return total, total - len(words), b" ".join(words).decode()


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the words of passages that occur earlier in the corpus.

    Reads ``doc_id`` and ``text`` and ignores other columns. A passage is any
    window of ``WINDOW`` words; windows are judged on the input. Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words
    that stay, joined by single spaces. Null texts have no words. Rows that repeat
    an id and its text count as one document; where only the id repeats, what is
    removed from one is removed at the same words of the others.
    """
    removed = repeated_windows(docs)
    return (
        docs.select("doc_id", "text")
        .join(removed, F.col("doc_id").eqNullSafe(F.col("of_id")), "left")
        .select("doc_id", cut("text", "windows").alias("cut"))
        .select("doc_id", "cut.*")
    )
