"""Exact deduplication: one document stays of each group with equal normalized text.

Texts are grouped by a 128-bit content hash together with their bytes, so two
different texts that share a hash form two groups. The grouping aggregates
before it shuffles: of a text that a third of the corpus repeats, each task
sends one row. Every document then finds its group by digest; only ids and
digests take part in that join, and Spark splits it where one group is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import single_spaced


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents by text and name the one of each group that stays.

    Reads ``doc_id`` and ``text`` and ignores other columns. Texts are equal
    when they are the same after each run of ASCII white space becomes one
    space; a null text counts as empty. Returns one row per input row with
    ``keep_id`` (the group's smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalized text. A null id never wins over another
    id; rows that repeat both id and text are all marked alike. An empty table
    gives an empty result.
    """
    texts = docs.select("doc_id", single_spaced(F.col("text")).alias("body"))
    groups = (
        texts.groupBy(F.unhex(F.md5("body")).alias("content_hash"), "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    digests = texts.select(
        "doc_id", F.unhex(F.md5("body")).alias("content_hash"), F.sha2("body", 256).alias("text_sha256")
    )
    return digests.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def only_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in ``kept``; of rows that repeat id and text one stays."""
    ids = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    return only_ids(docs, exact_duplicates(docs).where("kept"))
