"""Name the language of web pages by weighing several kinds of evidence.

The text is scored against character trigrams of labelled documents. What the
markup declares counts as much as declarations agree with texts elsewhere, and
the other pages of the host, its domain and its address suffix give the prior:
a host with few pages borrows from its domain, that from the suffix, and that
from the whole crawl.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from marketlake.llm.sizes import small_side
from marketlake.session import materialize

#: Labelled documents per language that the trigram model is fitted on.
SAMPLE_DOCS = 500
BUCKETS = 1 << 16
#: Trigrams overlap and repeat, so a text weighs as much as at most so many independent ones.
TEXT_WEIGHT = 50
#: Pages' worth of belief that each level of the host hierarchy takes from the level above.
BORROWED = 5.0
HIDDEN = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def trigrams(text: str) -> np.ndarray:
    """The bucket of every trigram of a text in small letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1]) * np.uint64(0x85EBCA6B) + codes[2:]
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def fit_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each trigram bucket in them.

    Reads ``doc_id``, ``lang`` and ``text``. Of each language the ``sample_docs``
    documents with the smallest hash of their id are used, whole; the others and
    documents without a language are not.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where("lang is not null and doc_id is not null")
        .select("lang", "doc_id")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= sample_docs)
        .select("doc_id", "lang")
        .distinct()
    )
    counts: dict[str, np.ndarray] = {}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                sums[lang] = sums.get(lang, 0) + np.bincount(trigrams(text or ""), minlength=BUCKETS)
        rows = [pa.array(list(sums), pa.string()), pa.array([s.astype(np.int32).tobytes() for s in sums.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(rows, ["lang", "counts"])

    sample = docs.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text").repartition(8)
    for row in sample.mapInArrow(count, "lang string, counts binary").collect():  # at most 8 rows a language
        counts[row["lang"]] = counts.get(row["lang"], 0) + np.frombuffer(row["counts"], np.int32).astype(np.float64)
    languages = sorted(counts)
    table = np.array([np.log((counts[lang] + 0.1) / (counts[lang].sum() + 0.1 * BUCKETS)) for lang in languages])
    return languages, table.reshape(len(languages), BUCKETS)


def text_scores(table: np.ndarray):
    """A column function: log likelihood of an html text's visible words in each language."""

    @F.pandas_udf(ArrayType(DoubleType()))
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            out = []
            for page in pages:
                grams = trigrams(" ".join(html.unescape(HIDDEN.sub(" ", page or "")).split()))
                weight = min(1.0, TEXT_WEIGHT / max(1, len(grams)))
                out.append(table[:, grams].sum(axis=1) * weight)
            yield pd.Series(out)

    return scores


def _softmax(scores: Column) -> Column:
    best = F.array_max(scores)
    powers = F.transform(scores, lambda s: F.exp(s - best))
    total = F.aggregate(powers, F.lit(0.0), lambda a, b: a + b)
    return F.transform(powers, lambda p: p / total)


def identify_languages(pages: DataFrame, docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """The language of every page and how sure that is.

    Reads ``page_id``, ``url`` and ``html`` of the pages and the labelled
    documents; other columns are ignored. Returns one row per page: ``page_id``,
    ``lang``, ``confidence``, ``text_lang`` (by its text alone) and ``declared``.
    A page without text is judged by what it declares and by its host; pages
    without an address share one host. Repeated rows are judged alike. Without
    any labelled document all languages are null.
    """
    languages, table = fit_languages(docs, sample_docs)
    count = len(languages)
    if not count:
        nothing = F.lit(None).cast("string")
        return pages.select(
            "page_id", nothing.alias("lang"), F.lit(None).cast("double").alias("confidence"),
            nothing.alias("text_lang"), nothing.alias("declared"),
        )
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    scored = materialize(
        pages.select(
            "page_id", host.alias("host"), declared.alias("declared"), text_scores(table)("html").alias("scores")
        ).withColumn("belief", _softmax(F.col("scores")))
    )
    each = range(count)
    sums = lambda column: F.array(*[F.sum(F.col(column)[i]) for i in each])

    hosts = scored.groupBy("host").agg(sums("belief").alias("own"))
    hosts = hosts.withColumn("domain", F.regexp_extract("host", r"([^.]*\.[^.]*)$", 1)).withColumn(
        "suffix", F.regexp_extract("host", r"([^.]*)$", 1)
    )
    domains = hosts.groupBy("domain", "suffix").agg(sums("own").alias("domain_sum"))
    suffixes = domains.groupBy("suffix").agg(sums("domain_sum").alias("suffix_sum"))
    crawl = suffixes.agg(sums("suffix_sum").alias("crawl_sum"))

    def share(own: Column, above: Column) -> Column:
        """Shares of each language, with ``BORROWED`` pages from the level above."""
        total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(own, above, lambda o, a: (o + BORROWED * a) / (total + BORROWED))

    even = F.array(*[F.lit(1.0 / count) for _ in each])
    above = (
        domains.join(suffixes, "suffix")
        .join(crawl)
        .select(
            F.col("domain").alias("of_domain"),
            F.col("suffix").alias("of_suffix"),
            share(F.col("domain_sum"), share(F.col("suffix_sum"), share(F.col("crawl_sum"), even))).alias("above"),
        )
    )
    priors = small_side(
        hosts.join(above, (F.col("domain") == F.col("of_domain")) & (F.col("suffix") == F.col("of_suffix"))).select(
            F.col("host").alias("of_host"), "own", "above"
        )
    )
    # How often pages of each language declare what this page declares.
    agreement = scored.groupBy(F.col("declared").alias("declares")).agg(sums("belief").alias("agreeing"))
    all_pages = agreement.agg(sums("agreeing").alias("all_agreeing"))
    agreement = small_side(
        agreement.join(all_pages).select(
            "declares", F.zip_with("agreeing", "all_agreeing", lambda a, n: F.log((a + 1) / (n + count))).alias("declaring")
        )
    )
    # A page is no evidence about itself, so its own part leaves its host's sum.
    others = F.zip_with("own", "belief", lambda own, mine: F.greatest(own - mine, F.lit(0.0)))
    joint = F.zip_with(
        F.zip_with("scores", "declaring", lambda a, b: a + b), share(others, F.col("above")), lambda a, p: a + F.log(p)
    )
    names = F.array(*map(F.lit, languages))
    best = lambda values: F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))
    return (
        scored.join(priors, F.col("host") == F.col("of_host"))
        .join(agreement, F.col("declared") == F.col("declares"))
        .withColumn("final", _softmax(joint))
        .select(
            "page_id",
            best(F.col("final")).alias("lang"),
            F.round(F.array_max("final"), 4).alias("confidence"),
            best(F.col("scores")).alias("text_lang"),
            F.nullif("declared", F.lit("")).alias("declared"),
        )
    )
