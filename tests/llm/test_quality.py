"""Quality measures by hand and verdicts on made-up corpora."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm import quality


def test_measures_by_hand():
    line = "a b c d e f g h"
    assert quality.measure(None) == (0, 0, 0, 0, 0, 0)
    assert quality.measure(" \n\t") == (0, 0, 0, 0, 0, 0)
    assert quality.measure("#1 #1 x|y\n#1 #1 x|y\n\n") == (6, 14, 6, 1, 0, 2)
    assert quality.measure(f"{line}\nnew\n{line}") == (17, 19, 0, 1, 16, 0)
    assert quality.repeated_words(["x"] * 9) == 9
    assert quality.repeated_words(["x"] * 8) == 0


def corpus(spark):
    """Two sources of made-up prose; in the second, symbols are usual. Each has ten documents of noise."""
    pick, rows = random.Random(3), []
    for source, usual in (("prose", 0.0), ("code", 0.5)):
        for i in range(200):
            words = [("#" if pick.random() < usual else "") + pick.choice("some words that people use".split()) for _ in range(80)]
            if i < 10:
                words = [word + "###" for word in words]
            rows.append((len(rows), " ".join(words), "en", source, i < 10))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, noise boolean")


def test_ranges_follow_the_source(spark):
    docs = corpus(spark)
    kept = {r.doc_id for r in quality.quality_report(docs).where("kept").collect()}
    assert kept == {r.doc_id for r in docs.where("not noise").collect()}
    good = quality.good_documents(docs)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == kept


def varied_corpus(spark):
    """Made-up texts of four sources that differ in word length, symbols, repeated lines and echoes, and one tiny source."""
    pick, rows = random.Random(8), []
    for source, size in (("plain", 300), ("markup", 300), ("lists", 250), ("songs", 250), ("tiny", 7)):
        for _ in range(size):
            words = [pick.choice("a few words that people commonly use".split()) for _ in range(60)]
            if source == "markup":
                words = [word + "#" * pick.choice([0, 0, 1, 2]) for word in words]
            if source == "songs":
                words = [word for word in words for _ in range(pick.choice([1, 1, 2]))]
            lines = [" ".join(words[i : i + 5]) for i in range(0, len(words), 5)]
            if source == "lists":
                lines += ["more"] * pick.randint(0, 20)
            if pick.random() < 0.05:
                lines = ["#".join(line.split()) + " |" * pick.randint(0, 30) for line in lines]
            rows.append((len(rows), "\n".join(lines), pick.choice(["en", None]), source))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def exact_ranges(docs):
    """The usual ranges from sorted values instead of sketches, by language and source."""
    rates = {}
    for row in docs:
        measures = dict(zip(quality.MEASURES, quality.measure(row.text)))
        rates.setdefault((row.lang, row.source), []).append([measures[m] / measures["n_words"] for m in quality.SLACK])
    ranges = {}
    for group, own in rates.items():
        language = [r for (lang, _), other in rates.items() if lang == group[0] for r in other]
        quartiles = [np.quantile(r, [0.25, 0.75], axis=0, method="inverted_cdf") for r in (own, language)]
        low, high = np.average(quartiles, axis=0, weights=[len(own), quality.LANGUAGE_WEIGHT])
        reach = quality.FAR_OUT * (high - low + list(quality.SLACK.values()))
        ranges[group] = list(zip(low - reach, high + reach))
    return ranges


def test_verdicts_equal_those_of_exact_quantiles(spark):
    docs = varied_corpus(spark)
    rows = docs.collect()
    ranges = exact_ranges(rows)
    expected = set()
    for row in rows:
        measures = dict(zip(quality.MEASURES, quality.measure(row.text)))
        n = measures["n_words"]
        inside = all(
            math.floor(low * 100) / 100 <= measures[m] / n <= math.ceil(high * 100) / 100
            for m, (low, high) in zip(quality.SLACK, ranges[row.lang, row.source])
        )
        if n >= 20 and 100 * measures["n_repeat_words"] <= 30 * n and inside:
            expected.add(row.doc_id)
    assert {r.doc_id for r in quality.quality_report(docs).where("kept").collect()} == expected
    assert 0.5 * len(rows) < len(expected) < len(rows)


def test_every_bound_follows_its_source(spark):
    measured = varied_corpus(spark).select("lang", "source", quality.measures("text").alias("measures"))
    bounds = {r.of_source: r for r in quality.usual_ranges(measured).where(F.col("of_lang") == "en").collect()}
    for measure, source in (("n_symbols", "markup"), ("n_dup_lines", "lists"), ("n_echoes", "songs"), ("word_chars", "markup")):
        assert bounds[source][f"high_{measure}"] > bounds["plain"][f"high_{measure}"], measure


def test_odd_rows(odd_documents, no_documents):
    report = quality.quality_report(odd_documents)
    assert report.count() == odd_documents.count()
    assert {r.doc_id for r in report.where("base_failed").collect()} >= {3, 4, 5, 6}
    assert quality.good_documents(odd_documents).columns == odd_documents.columns
    assert quality.quality_report(no_documents).count() == 0
