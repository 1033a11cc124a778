"""Encode text into SentencePiece ids and back, many words at a time.

A text is split where no piece can reach across, and every distinct word is
encoded once per task. Words of equal length form one matrix of characters and
advance together: at each position the hashes of all substrings that end there
are looked up among the sorted hashes of the pieces, and the best piece is
stored as the step back. Two neighbouring characters that no piece holds
together are a certain border, so a word is cut there first; scripts without
spaces fall into short parts this way. The pieces of a merge-based model do not simply add
up scores; a piece may follow another only if no merge would have joined
characters across their border. Exactly one path satisfies that for every
prefix, so it is the path with the highest number of allowed steps, and it is
what merging gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType, BooleanType

SPACE = "▁"
#: Multiplier of the substring hashes; any odd number with well mixed bits will do.
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Rows encoded at a time, and distinct words remembered in a task.
ROWS, WORDS = 2_000, 400_000
NEVER = np.int64(1) << 40
FILTER_SHIFT = 45


@dataclass
class Pieces:
    """A merge-based vocabulary as arrays over piece ids."""

    texts: list[bytes]  # what each id decodes to
    byte_ids: np.ndarray  # ids of the 256 single bytes
    pairs: np.ndarray  # sorted pairs of characters that stand together in some piece
    keys: np.ndarray  # sorted hashes of the pieces
    maybe: np.ndarray  # whether any hash starts with the given bits; spares most searches
    ids: np.ndarray  # piece id of each sorted hash
    hashes: np.ndarray
    lengths: np.ndarray
    ranks: np.ndarray  # order in which merges happen
    made: np.ndarray  # rank at which a piece is complete; -1 for characters
    left: np.ndarray  # the two pieces it is merged from
    right: np.ndarray
    spaces: list[int]  # id of each run of spaces, by length; -1 where there is none


def _hash(text: str) -> np.uint64:
    value = 0
    for c in text:
        value = (value * int(BASE) + ord(c) + 1) % (1 << 64)
    return np.uint64(value)


def _last_merge(text: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The pair that completes ``text`` when its characters are merged in order of rank."""
    parts, last = list(text), None
    while len(parts) > 1:
        best = min(range(len(parts) - 1), key=lambda i: rank.get(parts[i] + parts[i + 1], NEVER))
        if parts[best] + parts[best + 1] not in rank:
            return None
        last = parts[best], parts[best + 1]
        parts[best : best + 2] = ["".join(last)]
    return last


def read_pieces(model_file: str) -> Pieces:
    """Read a merge-based SentencePiece model with byte fallback, as a table small enough to send to every task."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    byte_ids = np.array([i for i in range(size) if model.is_byte(i)], np.int32)
    if len(byte_ids) != 256 or any(SPACE in names[i].lstrip(SPACE) for i in plain):
        raise ValueError("only models with byte fallback whose pieces do not span words are supported")
    runs = {len(names[i]): i for i in plain if not names[i].strip(SPACE)}
    words = [i for i in plain if names[i].strip(SPACE) or len(names[i]) == 1]
    words.sort(key=lambda i: (-model.get_score(i), i))
    if len(runs) > 1 and max(model.get_score(i) for n, i in runs.items() if n > 1) > model.get_score(words[-1]):
        raise ValueError("runs of spaces must merge after everything else")
    rank = {names[i]: r for r, i in enumerate(words)}
    id_of = {names[i]: i for i in words}

    hashes, lengths, ranks = np.zeros(size, np.uint64), np.zeros(size, np.int64), np.full(size, NEVER)
    made, left, right = np.full(size, -1), np.full(size, -1), np.full(size, -1)
    usable = []
    for i in sorted(words, key=lambda i: len(names[i])):
        name = names[i]
        hashes[i], lengths[i], ranks[i] = _hash(name), len(name), rank[name]
        if len(name) > 1:
            merge = _last_merge(name, rank)
            if merge is None:
                continue
            left[i], right[i] = (id_of[part] for part in merge)
            made[i] = max(ranks[i], made[left[i]], made[right[i]])
        usable.append(i)
    pairs = np.array(sorted({ord(a) << 32 | ord(b) for i in usable for a, b in pairwise(names[i])}), np.uint64)
    usable = np.array(usable)
    order = np.argsort(hashes[usable])
    keys = hashes[usable][order]
    if (keys[1:] == keys[:-1]).any():
        raise ValueError("two pieces share a hash; choose another base")
    texts = [names[i].replace(SPACE, " ").encode() for i in range(size)]
    for i in range(size):
        if model.is_control(i) or model.is_unknown(i):
            texts[i] = b""
    for b, i in enumerate(byte_ids):
        texts[i] = bytes([b])
    maybe = np.zeros(1 << (64 - FILTER_SHIFT), bool)
    maybe[keys >> np.uint64(FILTER_SHIFT)] = True
    return Pieces(
        texts, byte_ids, pairs, keys, maybe, usable[order], hashes, lengths, ranks, made, left, right,
        [runs.get(n, -1) for n in range(max(runs, default=1) + 1)],
    )


def _find(p: Pieces, hashes: np.ndarray) -> np.ndarray:
    """Piece id of each hash, -1 where no piece has it."""
    found = np.full(len(hashes), -1)
    rows = np.flatnonzero(p.maybe[hashes >> np.uint64(FILTER_SHIFT)])
    probed = hashes[rows]
    at = np.minimum(np.searchsorted(p.keys, probed), len(p.keys) - 1)
    found[rows] = np.where(p.keys[at] == probed, p.ids[at], -1)
    return found


def _apart(p: Pieces, powers: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether merging leaves piece ``a`` followed by piece ``b`` as they are.

    Goes back in time: the piece completed later is split first, and each pair
    of neighbours met at the border is a merge that would have happened if it
    ranks before the merges that completed its two sides. Characters outside
    the vocabulary (-1) never merge.
    """
    apart = np.ones(len(a), bool)
    rows = np.flatnonzero((a >= 0) & (b >= 0))
    x, y = a[rows], b[rows]
    x_until, y_until = np.full(len(rows), NEVER), np.full(len(rows), NEVER)
    while rows.size:
        joint = _find(p, p.hashes[x] * powers[p.lengths[y]] + p.hashes[y])
        when = np.maximum(np.maximum(p.made[x], p.made[y]), p.ranks[joint])
        crossed = (joint >= 0) & (when < x_until) & (when <= y_until)
        apart[rows[crossed]] = False
        go_on = ~crossed & ((p.made[x] >= 0) | (p.made[y] >= 0))
        rows, x, y, x_until, y_until = (v[go_on] for v in (rows, x, y, x_until, y_until))
        split_x = p.made[x] > p.made[y]
        x_until, y_until = np.where(split_x, p.made[x], x_until), np.where(split_x, y_until, p.made[y])
        x, y = np.where(split_x, p.right[x], x), np.where(split_x, y, p.left[y])
    return apart


def encode_words(p: Pieces, words: list[str]) -> list[bytes]:
    """Ids of each word as the bytes of 32-bit integers, put together from those of its parts."""
    text = "".join(words)
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    pairs = chars[:-1] << np.uint64(32) | chars[1:]
    edges = np.cumsum([0, *map(len, words)])
    cut = np.ones(len(text) + 1, bool)
    if len(p.pairs):
        cut[1:-1] = p.pairs[np.minimum(np.searchsorted(p.pairs, pairs), len(p.pairs) - 1)] != pairs
    cut[edges] = True
    parts = [text[start:end] for start, end in pairwise(np.flatnonzero(cut).tolist())]
    distinct = list(dict.fromkeys(parts))
    ids = dict(zip(distinct, encode_parts(p, distinct)))
    first = (np.cumsum(cut) - 1)[edges].tolist()  # number of the part that starts at each word's edge
    return [b"".join([ids[part] for part in parts[start:end]]) for start, end in pairwise(first)]


def encode_parts(p: Pieces, words: list[str]) -> list[bytes]:
    """Ids of each part of a word. Parts of equal length advance together."""
    longest = int(p.lengths.max())
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * longest, BASE)]), dtype=np.uint64)
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_length.setdefault(len(word), []).append(i)
    out = [b""] * len(words)
    for length, rows in by_length.items():
        if not length:
            continue
        chars = np.frombuffer("".join([words[i] for i in rows]).encode("utf-32-le", "surrogatepass"), np.uint32)
        chars = chars.reshape(len(rows), length).astype(np.uint64) + np.uint64(1)  # so that no character is worth nothing
        prefix = np.zeros((length + 1, len(rows)), np.uint64)
        for j in range(length):
            prefix[j + 1] = prefix[j] * BASE + chars[:, j]
        last = np.full((length + 1, len(rows)), -1)  # the piece that ends at each position
        back = np.ones((length + 1, len(rows)), np.int64)  # and its length
        for j in range(1, length + 1):
            sizes = np.arange(1, min(j, longest) + 1)
            pieces = _find(p, (prefix[j] - prefix[j - sizes] * powers[sizes, None]).ravel())
            found = np.flatnonzero(pieces >= 0)
            size, row = found // len(rows) + 1, found % len(rows)
            fits = _apart(p, powers, last[j - size, row], pieces[found])
            last[j, row[fits]], back[j, row[fits]] = pieces[found[fits]], size[fits]
        at = np.full(len(rows), length)
        steps = []
        while at.any():
            here = at > 0
            steps.append(np.where(here, last[at, np.arange(len(rows))], -2))
            at = np.where(here, at - back[at, np.arange(len(rows))], 0)
        paths = np.array(steps[::-1], np.int32).T
        used = paths != -2
        ids, ends = paths[used].tobytes(), np.cumsum(4 * used.sum(axis=1)).tolist()
        for i, start, end in zip(rows, [0, *ends], ends):
            out[i] = ids[start:end]
        for row in np.flatnonzero((paths == -1).any(axis=1)):
            out[rows[row]] = _with_bytes(p, words[rows[row]], paths[row][used[row]]).tobytes()
    return out


def _with_bytes(p: Pieces, word: str, path: np.ndarray) -> np.ndarray:
    """Replace characters outside the vocabulary by the ids of their UTF-8 bytes."""
    ids, at = [], 0
    for piece in path:
        if piece < 0:
            ids.extend(p.byte_ids[list(word[at].encode("utf-8", "replace"))])
            at += 1
        else:
            ids.append(piece)
            at += int(p.lengths[piece])
    return np.array(ids, np.int32)


def _space_ids(p: Pieces, count: int) -> bytes:
    """Ids of a run of spaces: the longest pieces first, from the left."""
    ids = []
    while count:
        size = next(n for n in range(min(count, len(p.spaces) - 1), 0, -1) if p.spaces[n] >= 0)
        ids.append(p.spaces[size])
        count -= size
    return np.array(ids, np.int32).tobytes()


def encode(p: Pieces, texts: list[str | None], known: dict[str, bytes]) -> list[np.ndarray]:
    """Ids of each text; ``known`` remembers words between calls."""
    # The model puts a space before the text and before each word; no piece continues after a word's end.
    split = [text.replace(SPACE, " ").split(" ") if text else [] for text in texts]
    if len(known) > WORDS:
        known.clear()
    new = sorted({word for words in split for word in words} - known.keys() - {""})
    known.update(zip(new, encode_words(p, [SPACE + word for word in new])))
    return [
        np.frombuffer(_with_runs(p, words, known) if "" in words else b"".join(map(known.__getitem__, words)), np.int32)
        for words in split
    ]


def _with_runs(p: Pieces, words: list[str], known: dict[str, bytes]) -> bytes:
    """Ids of a text with several spaces in a row, which ``words`` has as empty words."""
    alone = np.int32(p.spaces[1]).tobytes()
    ids, spaces = [], 0
    for word in words:
        if not word:
            spaces += 1
            continue
        found = known[word]
        if spaces and found[:4] == alone:  # the last space did not merge into the word, so it joins the run
            spaces, found = spaces + 1, found[4:]
        ids += [_space_ids(p, spaces), found]
        spaces = 0
    return b"".join([*ids, _space_ids(p, spaces)])


def decode(p: Pieces, ids: np.ndarray) -> str:
    """The text of a sequence of ids; bytes that are no valid UTF-8 become replacement characters."""
    return b"".join([p.texts[i] for i in ids])[1:].decode("utf-8", "replace")


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``restored``: whether decoding gives the text back.

    Reads ``text`` and keeps all other columns; columns with the three new names
    are replaced. Null and empty texts have no tokens. ``model_file`` is read
    once, where the job is planned, and its vocabulary travels with the tasks.
    """
    pieces = read_pieces(model_file)
    added = [
        StructField("token_ids", ArrayType(IntegerType())),
        StructField("n_tokens", LongType()),
        StructField("restored", BooleanType()),
    ]
    names = [field.name for field in added]
    kept = docs.drop(*names)

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, bytes] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                texts = rows.column("text").to_pylist()
                ids = encode(pieces, texts, known)
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
                columns = [
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids))),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.array([decode(pieces, i) == (text or "") for i, text in zip(ids, texts)]),
                ]
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], names=[*rows.schema.names, *names])

    return kept.mapInArrow(encode_rows, StructType([*kept.schema.fields, *added]))
