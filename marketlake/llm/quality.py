"""Quality rules whose thresholds follow the corpus.

Fixed cutoffs fit one language and one crawl. Here every text is measured, and
the measures' distributions are kept as quantile sketches per language and
source. Sketches merge, so a source's documents may lie in any number of
tasks. A document is rejected when a measure lies far outside its group's
usual range.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.llm.sizes import small_side
from marketlake.llm.text import WORD
from marketlake.session import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echoes")

#: A group's quartiles are averaged with those of its whole language, which count as so many documents.
LANGUAGE_WEIGHT = 100
#: A value is far outside from so many spreads beyond the quartiles.
FAR_OUT = 3
#: What is compared, per word, and what is added to the spread of each: a corpus without
#: any symbols must not reject the first text that has one. Repeated windows are left to
#: the base rule, which is stricter than any usual range.
SLACK = {
    "word_chars": 0.25,
    "n_symbols": 0.03,
    "n_dup_lines": 0.03,
    "n_echoes": 0.03,
}
#: Size of the sketches: ranks are off by some 0.2 %, and groups of up to so many documents are exact.
SKETCH_SIZE = 2048


def repeated_words(words: list[str]) -> int:
    """How many words lie in a window of ``WINDOW`` words that the text has twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not again.size:
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, again))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one whole text, in the order of ``MEASURES``."""
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(str.__eq__, words, words[1:])),
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """``measure`` for a column of texts; ``n_echoes`` counts words that repeat the word before them."""
    for texts in batches:
        yield pd.DataFrame(list(map(measure, texts)), columns=MEASURES)


# So that Spark does not push a filter below it by measuring twice.
measures = measures.asNondeterministic()


def _per_word(name: str) -> Column:
    return F.col(f"measures.{name}") / F.greatest(F.col("measures.n_words"), F.lit(1))


def usual_ranges(measured: DataFrame) -> DataFrame:
    """Lowest and highest usual value of each measure per language and source.

    Reads ``lang``, ``source`` and ``measures``. The quartiles come from one
    quantile sketch per group and measure, and a language's sketch is merged from
    those of its sources. Both are averaged by their documents, so a new source
    starts with the range of its language and moves to its own as it grows. Bounds
    are rounded outward to hundredths, so that the sketches' small errors hardly
    ever change a verdict from run to run.
    """
    size = F.lit(SKETCH_SIZE)
    sketches = measured.where("measures.n_words > 0").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("docs"),
        *[F.kll_sketch_agg_double(_per_word(m), size).alias(m) for m in SLACK],
    )
    languages = sketches.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(m, size).alias(f"all_{m}") for m in SLACK]
    )
    bounds = []
    for m, slack in SLACK.items():
        low, high = (
            (F.col("docs") * F.kll_sketch_get_quantile_double(m, F.lit(q))
             + LANGUAGE_WEIGHT * F.kll_sketch_get_quantile_double(f"all_{m}", F.lit(q))) / (F.col("docs") + LANGUAGE_WEIGHT)
            for q in (0.25, 0.75)
        )
        reach = FAR_OUT * (high - low + slack)
        bounds += [
            (F.floor((low - reach) * 100) / 100).alias(f"low_{m}"),
            (F.ceil((high + reach) * 100) / 100).alias(f"high_{m}"),
        ]
    return sketches.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *bounds
    )


def judged(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents by joining the usual range of their group.

    A text fails the base rules with under 20 words or when over 30 % of its
    words lie in repeated windows; it is kept when it passes them and no measure
    lies outside the usual range. Null languages and sources are groups of their own.
    """
    ranges = small_side(usual_ranges(measured))
    words, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    usual = F.lit(True)
    for m in SLACK:
        usual = usual & _per_word(m).between(F.col(f"low_{m}"), F.col(f"high_{m}"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return (
        measured.join(ranges, same, "left")
        .withColumn("base_failed", (words < 20) | (100 * repeated > 30 * words))
        .withColumn("kept", ~F.col("base_failed") & usual)
        .select(*measured.columns, "base_failed", "kept")
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """The measures and the verdict of every document.

    Reads ``doc_id``, ``lang``, ``source`` and ``text``; other columns are
    ignored. A null or empty text has no words and fails. Repeated rows are
    judged alike, and an empty table gives an empty report.
    """
    measured = materialize(docs.select("doc_id", "lang", "source", measures("text").alias("measures")))
    return judged(measured).select("doc_id", "measures.*", "base_failed", "kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; texts are measured again rather than shuffled."""
    own = docs.select("lang", "source", F.struct("*").alias("doc"), measures("text").alias("measures"))
    return judged(own).where("kept").select("doc.*")
