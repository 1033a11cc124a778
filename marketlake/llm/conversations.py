"""Share the common beginnings of conversations: a trie of turns with totals for every subtree.

Conversations that start with the same turns need those turns only once in
training or serving. A node is a distinct beginning. Its key chains the digests
of its turns, so equal beginnings meet in one group wherever they are stored.

Totals of subtrees are summed in bands of fixed height: a node adds its values to
its ancestors in the band above and no further. What a band's topmost nodes
have gathered is then handled the same way in bands of bands, and the complete
totals are handed back down. A conversation of a million turns thus takes a few
steps, and no node is copied more often than a band is high.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import materialize

#: Height of a band in turns, or in bands of the next smaller kind.
BAND = 16
#: Kinds of bands; the highest spans more turns than any table holds.
KINDS = 12
#: Conversation ids joined into one piece of text before the pieces are hashed in order.
IDS = 10_000
PREFIXES = "conv_id long, depth long, key binary, above array<array<binary>>, characters long, ends boolean"
ROOT = b""


class Path:
    """The latest keys on the way down a conversation, for each kind of band."""

    def __init__(self):
        self.keys = [[ROOT]] * KINDS  # the root tops every kind of band

    def above(self, depth: int) -> list[list[bytes]]:
        """Keys above a node, for each kind of band whose step divides its depth: from the top of its parent's band down."""
        lists, place = [], depth
        for keys in self.keys:
            lists.append(keys[-1 - (place - 1) % BAND :])
            if place % BAND:
                break
            place //= BAND
        return lists

    def add(self, depth: int, key: bytes) -> None:
        for kind, keys in enumerate(self.keys):
            self.keys[kind] = [*keys[1 - BAND :], key]
            if depth % BAND:
                break
            depth //= BAND


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every beginning of every conversation, from turns that arrive in order; a null digest only names a conversation."""
    schema = pa.schema([
        ("conv_id", pa.int64()), ("depth", pa.int64()), ("key", pa.binary()),
        ("above", pa.list_(pa.list_(pa.binary()))), ("characters", pa.int64()), ("ends", pa.bool_()),
    ])
    last: list | None = None  # the latest beginning; whether its conversation ends there shows in the next row
    path = Path()
    for batch in batches:
        out = []
        for conv_id, digest, characters in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "digest", "characters"))):
            if last is None or conv_id != last[0]:
                if last:
                    out.append([*last, True])
                last, path = [conv_id, 0, ROOT, [], 0], Path()
            if digest is not None:
                out.append([*last, False])
                depth, key = last[1] + 1, hashlib.blake2b(last[2] + digest, digest_size=16).digest()
                last = [conv_id, depth, key, path.above(depth), characters]
                path.add(depth, key)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip([*last, True], schema)], schema=schema)


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth with the key of its beginning; only digests of the turns are shuffled."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digests = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").alias("turn"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.length(text).cast("long").alias("characters"),
    )
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        digests = digests.unionByName(named, allowMissingColumns=True)
    ordered = digests.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    return ordered.select("conv_id", "digest", "characters").mapInArrow(_beginnings, PREFIXES)


def _subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``key`` and the sum of each value over the subtree of every node.

    Reads ``key``, ``depth``, ``above`` and the values.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = [F.sum(name).alias(name) for name in values]

    def with_ancestors(own: DataFrame, rows: DataFrame, kind: int) -> DataFrame:
        """Add the values of ``rows`` to their ancestors in the band above."""
        copies = rows.select(F.explode(F.col("above")[kind]).alias("key"), *values)
        return materialize(own.select("key", *values).union(copies).groupBy("key").agg(*sums))

    level, step, bands = nodes, 1, []
    while True:  # up: sums within each band, then within bands of bands
        bands.append(with_ancestors(level, level.where(F.col("depth") % (step * BAND) != 0), len(bands)))
        step *= BAND
        if step > deepest:
            break
        level = nodes.where(F.col("depth") % step == 0).select("key", "depth", "above").join(bands[-1], "key")
    complete = bands.pop()
    while bands:  # down: what the tops of bands have in all also counts for the band above them
        tops = nodes.where((F.col("depth") > 0) & (F.col("depth") % BAND ** len(bands) == 0)).select("key", "above")
        complete = with_ancestors(bands.pop(), tops.join(complete, "key"), len(bands))
    return complete


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids in order, joined by commas, in pieces of bounded size that never mix keys."""
    key, ids = None, []

    def piece() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": [key], "first": [ids[0]], "ids": [",".join(map(str, ids))]})

    for batch in batches:
        for row_key, conv_id in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            if ids and (row_key != key or len(ids) == IDS):
                yield piece()
                ids = []
            key = row_key
            ids.append(conv_id)
    if ids:
        yield piece()


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each key's pieces, which arrive in order."""
    key, digest = None, None
    for batch in batches:
        keys, digests = [], []
        for row_key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if digest and row_key == key:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                keys.append(key)
                digests.append(digest.hexdigest())
            key, digest = row_key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "ends_sha256": pa.array(digests, pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """For every key the digest of its conversation ids, ascending and joined by commas.

    Ids are sorted over all tasks, joined piecewise there, and only the pieces of
    a key meet, so one key may have most of the conversations.
    """
    ordered = ends.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    pieces = ordered.mapInArrow(_joined_ids, "key binary, first long, ids string")
    return pieces.repartition("key").sortWithinPartitions("key", "first").select("key", "ids").mapInArrow(
        _hashed, "key binary, ends_sha256 string"
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` and ignores other columns.
    ``conversations`` may name further ``conv_id`` that have no turns. Turns
    count in ascending order, null first; equal ones in the order of their
    digests, repeated rows each as a turn. Null roles and texts count as empty.
    Turns without a conversation id belong to none. Without conversations there
    is no row.

    Returns ``conv_id``, the smallest id that has the beginning; ``depth``, its
    number of turns; ``parent_conv_id``, null for the root; ``n_convs``, how many
    conversations have it; ``n_children`` and ``n_leaves``, longer beginnings by
    one turn, and those below without any; ``saved_tokens``, the characters of
    turns that need not be stored again in the subtree; ``ends_sha256``, the
    digest of the ids that end there.
    """
    rows = materialize(beginnings(turns, conversations))
    counted = rows.groupBy("key", "depth", "characters", "above").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    nodes = materialize(counted.withColumn("parent", F.element_at(F.get("above", F.lit(0)), -1)))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(
        nodes.join(children, "key", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("characters"))
    )
    totals = _subtree_sums(nodes, ["n_leaves", "saved_tokens"])
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop("n_leaves", "saved_tokens", "above")
        .join(totals, "key")
        .join(digests_of_ends(rows.where("ends")), "key", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
