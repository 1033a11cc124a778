"""The text operators applied to the ``documents`` and ``pages`` tables under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import byte_pairs
from marketlake.llm.articles import extract_articles
from marketlake.llm.exact_dedup import exact_duplicates
from marketlake.llm.language import identify_languages
from marketlake.llm.mixing import mix_plan
from marketlake.llm.pieces import encoded
from marketlake.llm.quality import quality_report
from marketlake.llm.repeats import without_repeats
from marketlake.llm.simhash import near_duplicates
from marketlake.llm.warc import archived_pages, write_archives
from marketlake.session import new_work_dir


#: The piece model in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
#: The byte-level vocabulary in the same folder.
BYTE_PAIRS = "byte_bpe_50k.json"


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(read(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix to the target weights takes."""
    return mix_plan(read(spark, root, "documents"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether it is good enough to train on."""
    return quality_report(read(spark, root, "documents"))


def piece_encoding(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, decoded again to show that nothing is lost."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return encoded(docs, model_file or piece_model()).drop("text")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(read(spark, root, "documents"))


def web_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and report what the archives hold of it."""
    path = new_work_dir(spark, "archives")
    write_archives(read(spark, root, "pages"), path)
    return archived_pages(spark, path)


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page, with a text model fitted on the labelled documents."""
    return identify_languages(read(spark, root, "pages"), read(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages that occur earlier, by the digest of what stays."""
    kept = without_repeats(read(spark, root, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(read(spark, root, "pages"))


def byte_pair_encoding(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text that they decode to."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_PAIRS)
    ids = byte_pairs.encoded(read(spark, root, "documents").select("doc_id", "text"), file)
    texts = byte_pairs.decoded(ids.drop("text"), file)
    return texts.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
