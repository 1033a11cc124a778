"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; ``run`` writes
it as Parquet and hands the written table to the next stage, so a stage that
fails is repeated without the ones before it. Every stage but the last returns
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import exact_dedup, jobs, mixing, pieces, quality, simhash
from marketlake.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the base rules or lie outside their group's usual range."""
    return quality.good_documents(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return exact_dedup.without_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with linked fingerprints."""
    return simhash.without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's share; a document may appear up to three times, or not at all."""
    return mixing.mixed_documents(docs)


def piece_encoding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of every document."""
    return pieces.encoded(docs, jobs.piece_model())


STAGES = [
    ("quality rules", quality_rules),
    ("exact deduplication", exact_duplicates),
    ("near-duplicate removal", near_duplicates),
    ("source mix", source_mix),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    work = new_work_dir(spark, "corpus")
    docs = jobs.read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{work}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
