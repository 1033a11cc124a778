"""Extract the article of a web page with boosted trees over its elements.

The trees give each element a chance of belonging to the article. Taken one by
one, these choices contradict each other: a paragraph may be chosen inside an
advert that is not. So the choices of a page are made together: going down the
tree, a branch may enter the article once and leave it once, and the most
likely assignment under that rule wins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlake.llm.page_layouts import Composer
from marketlake.llm.page_tree import PageTree, features
from marketlake.session import new_work_dir

#: Crawled pages whose sentences fill the composed pages, and how many of those are made.
SAMPLE_PAGES, COMPOSED = 100, 1_000
TREES, DEPTH = 20, 5
#: How unlikely it is, in log odds, that the article begins or ends at a given element.
BORDER = 4.0
#: Trees as arrays: feature, threshold, left and right child of every node; leaves have feature -1.
Trees = list[tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def labels(page: PageTree) -> list[bool]:
    """Whether each element of a composed page lies in the marked article and in no other part of a page inside it."""
    out = []
    for parent, mark in zip(page.parents, page.marks):
        out.append(mark == "data-main" or (parent >= 0 and out[parent] and not mark))
    return out


def part_scores(pages: list[PageTree], inside: list[list[bool]]) -> dict[str, float]:
    """Log odds of each tag and attribute word (``.word``) in articles against elsewhere, smoothed towards zero."""
    counts: dict[str, list[float]] = {}
    for page, chosen in zip(pages, inside):
        for node in range(1, len(page.tags)):
            for name in {page.tags[node], *("." + word for word in page.tokens[node])}:
                counts.setdefault(name, [2.0, 2.0])[chosen[node]] += 1
    sums = [sum(c[k] for c in counts.values()) for k in (0, 1)]
    return {name: math.log((c[1] / sums[1]) / (c[0] / sums[0])) for name, c in counts.items()}


def fit_articles(pages: DataFrame, seed: int = 0) -> tuple[Trees, dict[str, float]]:
    """Fit the trees on composed pages that hold sentences of ``SAMPLE_PAGES`` crawled ones.

    The sample is the pages with the smallest hash of their id; it only lends
    its wording, so the fit hardly depends on it.
    """
    spark = pages.sparkSession
    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    sample = pages.join(F.broadcast(chosen), "page_id").orderBy("page_id").select("html").limit(SAMPLE_PAGES).collect()
    words = " ".join("".join(text for _, text in PageTree(row["html"] or "").pieces) for row in sample)
    sentences = sorted({s.strip() for s in re.findall(r"[^.]{10,300}\.", words)}) or ["A sentence of a few words."]
    composer = Composer(sentences, seed)
    composed = [PageTree(composer.page()) for _ in range(COMPOSED)]
    inside = [labels(page) for page in composed]
    scores = part_scores(composed, inside)
    rows = [
        (float(label), Vectors.dense(row))
        for page, chosen in zip(composed, inside)
        for label, row in zip(chosen, features(page, scores))
    ]
    frame = spark.createDataFrame(rows, ["label", "features"]).repartition(4).cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(frame)
    frame.unpersist()
    path = new_work_dir(spark, "article-model")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    trees = []
    for number, weight in enumerate(model.treeWeights):
        own = [n for n in nodes if n["treeID"] == number]
        split = lambda n: n["leftChild"] >= 0
        trees.append(
            (
                weight,
                np.array([n["split"]["featureIndex"] if split(n) else -1 for n in own]),
                np.array([n["split"]["leftCategoriesOrThreshold"][0] if split(n) else 0.0 for n in own]),
                np.array([n["leftChild"] for n in own]),
                np.array([n["rightChild"] for n in own]),
                np.array([n["prediction"] for n in own]),
            )
        )
    return trees, scores


def margins(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """Log odds that each element belongs to the article."""
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for weight, feature, threshold, left, right, prediction in trees:
        at = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            inner = feature[at] >= 0
            goes_left = rows[every, feature[at]] <= threshold[at]
            at = np.where(inner, np.where(goes_left, left[at], right[at]), at)
        total += weight * prediction[at]
    return 2 * total


def choose(parents: list[int], odds: list[float]) -> list[bool]:
    """The most likely elements such that every branch enters the article at most once and leaves it at most once.

    An element is before the article, in it, or in a part that was left out;
    each choice allows its children the same and the later ones.
    """
    count = len(parents)
    left_out, within, before = [0.0] * count, [0.0] * count, [0.0] * count
    for node in range(count - 1, 0, -1):
        parent = parents[node]
        within[node] += odds[node]
        left_out[parent] += left_out[node]
        within[parent] += max(within[node], left_out[node] - BORDER)
        before[parent] += max(before[node], within[node] - BORDER)
    states = [0] * count
    for node in range(1, count):
        above = states[parents[node]]
        if above == 0:
            states[node] = int(within[node] - BORDER > before[node])
        elif above == 1:
            states[node] = 1 if within[node] >= left_out[node] - BORDER else 2
        else:
            states[node] = 2
    return [state == 1 for state in states]


def article_text(page: PageTree, chosen: list[bool]) -> str:
    """The text of the chosen elements in page order, white space and borders of blocks as single spaces."""
    return " ".join("".join(text if chosen[node] else " " for node, text in page.pieces).split())


def article_column(trees: Trees, scores: dict[str, float]):
    """A column function: the article's text of an html text."""

    @F.pandas_udf(StringType())
    def articles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            out = []
            for start in range(0, len(sources), 200):
                pages = [PageTree(source or "") for source in sources[start : start + 200]]
                rows = [features(page, scores) for page in pages]
                odds = np.split(margins(trees, np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
                out += [article_text(page, choose(page.parents, own.tolist())) for page, own in zip(pages, odds)]
            yield pd.Series(out, dtype=object)

    return articles


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. Returns
    one row per input row: ``page_id``, ``url``, ``text`` and its length
    ``n_chars``. A null or empty page, and one without an article, has an empty
    text. Repeated rows give the same text, and an empty table an empty result.
    """
    trees, scores = fit_articles(pages)
    return pages.select("page_id", "url", article_column(trees, scores)("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
