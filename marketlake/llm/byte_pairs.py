"""Encode text into byte-pair token ids and back, with cuts where no token can reach across.

A pair of bytes that occurs inside no token of the vocabulary can never be
merged across, nor can anything around it: a cut between the two bytes is
certain. Every word is cut at such pairs first; the fragments are encoded
independently of each other and their ids put in a row. Words and fragments
are remembered within a task, since most of a corpus is the same words again.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

#: What counts as a word for byte-level vocabularies: contractions, letters, digits and signs with a space before, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Rows encoded at a time; words and fragments remembered in a task, and the longest of them.
ROWS, REMEMBERED, LONGEST = 500, 400_000, 64
NEVER = 1 << 40


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file: itself where it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


@dataclass
class BytePairs:
    """A byte-level vocabulary with its merges."""

    tokens: list[bytes]  # what each id decodes to
    byte_ids: list[int]  # ids of the single bytes
    ranks: dict[tuple[int, int], int]  # order in which pairs of ids merge
    results: list[int]  # what the merge of each rank gives
    joined: np.ndarray  # 256 x 256: whether some token has the one byte right before the other
    special: dict[str, int]  # texts that are always one token


def read_byte_pairs(tokenizer_file: str) -> BytePairs:
    """Read a byte-level vocabulary as the tokenizers library stores it; others are refused."""
    with open(tokenizer_file, encoding="utf-8") as file:
        stored = json.load(file)
    model, split, special = stored["model"], stored["pre_tokenizer"] or {}, stored["added_tokens"]
    plain = not any(model.get(o) for o in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    if not plain or stored["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        raise ValueError("only byte-level vocabularies without normalizer, prefixes and suffixes are supported")
    if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in special):
        raise ValueError("special tokens that depend on what is around them are not supported")
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    ids = model["vocab"]
    tokens = [b""] * (1 + max(*ids.values(), *(token["id"] for token in special)))
    joined = np.zeros((256, 256), bool)
    for name, at in ids.items():
        tokens[at] = bytes(byte_of[letter] for letter in name)
        inside = np.frombuffer(tokens[at], np.uint8)
        joined[inside[:-1], inside[1:]] = True
    for token in special:
        tokens[token["id"]] = token["content"].encode()
    pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    return BytePairs(
        tokens,
        [ids[letter] for letter in byte_letters()],
        {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)},
        [ids[a + b] for a, b in pairs],
        joined,
        {token["content"]: token["id"] for token in special},
    )


def merged(p: BytePairs, fragment: bytes) -> list[int]:
    """Ids of a fragment: its bytes, merged in order of rank, then from the left."""
    ids = [p.byte_ids[byte] for byte in fragment]
    if len(ids) > LONGEST:
        return _merged_long(p, ids)
    ranks = [p.ranks.get(pair, NEVER) for pair in zip(ids, ids[1:])]
    while ranks and (least := min(ranks)) < NEVER:
        at = ranks.index(least)
        ids[at : at + 2] = [p.results[least]]
        del ranks[at]
        if at:
            ranks[at - 1] = p.ranks.get((ids[at - 1], ids[at]), NEVER)
        if at < len(ranks):
            ranks[at] = p.ranks.get((ids[at], ids[at + 1]), NEVER)
    return ids


def _merged_long(p: BytePairs, ids: list[int]) -> list[int]:
    """The same merges from a queue, so that the time grows with the length and not with its square."""
    end = len(ids)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))

    def rank(at: int) -> int:
        return p.ranks.get((ids[at], ids[after[at]]), NEVER) if at >= 0 and after[at] < end else NEVER

    waiting = [(found, at) for at in range(end - 1) if (found := rank(at)) < NEVER]
    heapq.heapify(waiting)
    while waiting:
        least, at = heapq.heappop(waiting)
        if rank(at) != least:  # one of the two has merged with another since
            continue
        gone = after[at]
        ids[at], ids[gone], after[at] = p.results[least], -1, after[gone]
        if after[at] < end:
            before[after[at]] = at
        for near in (before[at], at):
            if (found := rank(near)) < NEVER:
                heapq.heappush(waiting, (found, near))
    return [i for i in ids if i >= 0]


def encode_words(p: BytePairs, words: list[str], fragments: dict[bytes, list[int]]) -> list[bytes]:
    """Ids of each word as the bytes of 32-bit integers; ``fragments`` remembers fragments between calls."""
    encoded = [word.encode("utf-8", "replace") for word in words]
    together = np.frombuffer(b"".join(encoded), np.uint8)
    ends = np.cumsum([len(word) for word in encoded])
    cut = np.ones(len(together), bool)  # whether a fragment ends with this byte
    cut[:-1] = ~p.joined[together[:-1], together[1:]]
    cut[ends - 1] = True
    borders = np.flatnonzero(cut) + 1
    counts = np.diff(np.searchsorted(borders, ends, "right"), prepend=0)
    data, out, start = together.tobytes(), [], 0
    rest = iter(borders.tolist())
    for count in counts.tolist():
        ids = []
        for _ in range(count):
            stop = next(rest)
            fragment = data[start:stop]
            found = fragments.get(fragment)
            if found is None:
                found = merged(p, fragment)
                if len(fragment) <= LONGEST:
                    fragments[fragment] = found
            ids += found
            start = stop
        out.append(np.array(ids, "<i4").tobytes())
    return out


class Encoder:
    """Encodes texts one batch after the other, remembering words."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.words: dict[str, bytes] = {}
        self.fragments: dict[bytes, list[int]] = {}
        names = sorted(pairs.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens stand alone and end the text before them."""
        words, start = [], 0
        for found in self.special.finditer(text) if self.special else ():
            words += [*WORD.findall(text, start, found.start()), found.group()]
            start = found.end()
        return words + WORD.findall(text, start) if start else WORD.findall(text)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as the bytes of little-endian 32-bit integers; a null text has none."""
        split = [self.split(text) if text else [] for text in texts]
        if len(self.words) > REMEMBERED or len(self.fragments) > REMEMBERED:
            self.words.clear()
            self.fragments.clear()
        for name, at in self.pairs.special.items():
            self.words[name] = np.array([at], "<i4").tobytes()
        new = list(set().union(*split) - self.words.keys())
        self.words.update(zip(new, encode_words(self.pairs, new, self.fragments) if new else ()))
        out = [b"".join(map(self.words.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST:
                del self.words[word]
        return out


def decode(p: BytePairs, ids: list[int]) -> str:
    """The text of a sequence of ids; bytes that are no valid UTF-8 become replacement characters."""
    return b"".join([p.tokens[i] for i in ids]).decode("utf-8", "replace")


def _added(docs: DataFrame, fields: list[StructField], columns) -> DataFrame:
    """``docs`` with new columns that ``columns()``, called once in each task, computes for a few rows at a time."""
    names = [field.name for field in fields]
    kept = docs.select([c for c in docs.columns if c not in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = columns()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                yield pa.RecordBatch.from_arrays([*rows.columns, *compute(rows)], names=[*rows.schema.names, *names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *fields]))


def encoded(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``ids_sha256``, the digest of the ids as little-endian 32-bit integers.

    Reads ``text`` and keeps all other columns; columns with the three new names
    are replaced. Null and empty texts have no tokens; texts of any length are
    encoded whole, and repeated rows alike. An empty table gives an empty result.
    ``tokenizer_file`` is read once, where the job is planned.
    """
    pairs = read_byte_pairs(tokenizer_file)

    def columns():
        encoder = Encoder(pairs)

        def compute(rows: pa.RecordBatch) -> list[pa.Array]:
            ids = encoder.encode(rows.column("text").to_pylist())
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            return [
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                pa.array(np.diff(ends), pa.int64()),
                pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
            ]

        return compute

    fields = [
        StructField("token_ids", ArrayType(IntegerType())),
        StructField("n_tokens", LongType()),
        StructField("ids_sha256", StringType()),
    ]
    return _added(docs, fields, columns)


def decoded(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``: the text of the ids in ``token_ids``, special tokens included; null ids give an empty text."""
    pairs = read_byte_pairs(tokenizer_file)

    def columns():
        return lambda rows: [pa.array([decode(pairs, ids or []) for ids in rows.column("token_ids").to_pylist()], pa.string())]

    return _added(rows, [StructField("decoded", StringType())], columns)
