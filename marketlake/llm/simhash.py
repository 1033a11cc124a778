"""Near-duplicate detection by 64-bit SimHash fingerprints and pigeonring filtering.

Cut two fingerprints that differ in at most three bits into a ring of four
segments. Then some segment starts a chain in which one segment differs in no
bit, two segments in at most one, three in at most two and all four in at most
three: the differences never exceed their share of the budget. The first two
steps of the chain are the join key (one segment as it is, the next one as it is
or with one bit set), the third prunes the candidates, and only then all bits
are compared. A 32-bit key keeps the groups small where a single segment's 16
bits would put thousands of unrelated texts together.

Equal fingerprints are joined once, so copies never form pairs. Where very many
different fingerprints still share a key, they are linked through common
neighbours instead of in pairs, at a cost that grows with their number only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketlake.llm.components import component_roots
from marketlake.llm.exact_dedup import only_ids
from marketlake.session import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3
SEGMENT_BITS = 16
#: Different fingerprints under one key that are still compared in pairs.
PAIRED = 500
#: Hashes whose bits are counted at a time.
CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority bits of the XXH64 hashes of all shingles, as a signed 64-bit integer.

    ASCII capitals count as small letters. A text with fewer words than a
    shingle is one shingle; a text without words has the fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes split at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = min(shingle_words, len(words)) - 1
    stops = ends[last:].tolist()
    starts = [0, *(ends[: len(stops) - 1] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


@F.pandas_udf(LongType())
def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([simhash(text) for text in texts], dtype="int64")


def _mask(turn: int, segments: int) -> int:
    """The bits of so many segments from segment ``turn`` on, around the ring, as a signed integer."""
    bits = 0
    for k in range(segments):
        bits |= ((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * ((turn + k) % 4))
    return bits - (1 << 64) if bits >> 63 else bits


def _flips(bits: int) -> list[int]:
    """Each single bit of a mask, as a signed integer."""
    return [1 << k if k < 63 else -(1 << 63) for k in range(64) if bits >> k & 1]


def _with_flips(turn: int) -> Column:
    """The key of a turn, as it is and with each unset bit of its second segment set."""
    own = F.col("fingerprint").bitwiseAND(_mask(turn, 2))
    flips = F.array(*map(F.lit, [0, *_flips(_mask((turn + 1) % 4, 1))]))
    return F.transform(
        F.filter(flips, lambda flip: own.bitwiseAND(flip) == 0),
        lambda flip: F.struct(F.lit(turn).alias("turn"), own.bitwiseOR(flip).alias("key"), (flip != 0).alias("one_bit")),
    )


def near_links(prints: DataFrame, paired: int = PAIRED) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``MAX_BITS`` of each other.

    Reads distinct values in ``fingerprint``. Groups of up to ``paired``
    fingerprints yield each close pair; of larger ones the links returned connect
    the same fingerprints without naming every pair.
    """
    turns = range(4)
    exact = prints.select(
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("turn"), F.col("fingerprint").bitwiseAND(_mask(t, 2)).alias("key")) for t in turns])
        ).alias("at"),
        F.col("fingerprint").alias("a"),
    ).select("at.*", "a")
    flipped = prints.select(
        F.explode(F.concat(*[_with_flips(t) for t in turns])).alias("at"), F.col("fingerprint").alias("b")
    ).select("at.*", "b")

    crowded = materialize(exact.groupBy("turn", "key").count().where(F.col("count") > paired).drop("count"))
    shared = None
    if not crowded.isEmpty():
        members = exact.withColumnRenamed("a", "fingerprint").unionByName(
            flipped.drop("one_bit").withColumnRenamed("b", "fingerprint")
        )
        shared = links_by_neighbours(members.join(crowded, ["turn", "key"], "left_semi").select("fingerprint").distinct())
        exact = exact.join(crowded, ["turn", "key"], "left_anti")

    differing = F.col("a").bitwiseXOR(F.col("b"))
    three = F.element_at(F.array(*[F.lit(_mask(t, 3)) for t in turns]), F.col("turn") + 1)
    pairs = (
        exact.join(flipped, ["turn", "key"])
        .where(F.col("one_bit") | (F.col("a") < F.col("b")))
        .where(F.bit_count(differing.bitwiseAND(three)) <= 2)
        .where(F.bit_count(differing) <= MAX_BITS)
        .select("a", "b")
    )
    return pairs.union(shared) if shared is not None else pairs


def links_by_neighbours(prints: DataFrame) -> DataFrame:
    """Connect fingerprints within three bits of each other without forming pairs.

    Two fingerprints are that close exactly if some value lies within one bit of
    one and within two bits of the other. Every fingerprint lists the values
    within two bits; at each value that has fingerprints within one bit, all are
    linked to the smallest of those.
    """
    bits = _flips((1 << 64) - 1)
    near = F.array(*[F.lit(b) for b in (0, *bits)])
    far = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.lit(63)),
            lambda k: F.transform(F.slice(near, k + F.lit(2), F.lit(64)), lambda b: b.bitwiseXOR(F.element_at(near, k + 1))),
        )
    )
    value = F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")
    one = prints.select("fingerprint", F.explode(near).alias("flip")).select("fingerprint", value)
    two = prints.select("fingerprint", F.explode(far).alias("flip")).select("fingerprint", value)
    centres = one.groupBy("value").agg(F.min("fingerprint").alias("a"))
    return (
        one.union(two)
        .join(centres, "value")
        .where(F.col("a") != F.col("fingerprint"))
        .select("a", F.col("fingerprint").alias("b"))
        .distinct()
    )


def _hex(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def near_duplicates(docs: DataFrame, paired: int = PAIRED) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns one row per
    input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id of the group. Null and empty texts share the fingerprint
    zero and are grouped like any others; a null id never represents a group
    that has another id. An empty table gives an empty result.
    """
    prints = materialize(docs.select("doc_id", fingerprints("text").alias("fingerprint")))
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(near_links(firsts.select("fingerprint"), paired))
    rooted = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", _hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    kept = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return only_ids(docs, kept)
