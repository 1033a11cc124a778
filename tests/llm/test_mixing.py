"""Source targets by repeated sharing, and mixes that meet them."""

import random

from pyspark.sql import functions as F

from marketlake.llm import mixing


def shared_targets(sizes):
    """Share the total by weight, stop sources at their limit, and share what is left again."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    fixed = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        free = [name for name in names if name not in fixed]
        total = sum(weights[name] for name in free)
        over = [name for name in free if left * weights[name] / total > 3 * sizes[name]]
        if not over:
            return fixed | {name: left * weights[name] / total for name in free}
        fixed |= {name: 3 * sizes[name] for name in over}


def corpus(spark):
    pick, rows = random.Random(2), []
    for source, docs in (("a", 900), ("b", 60), ("c", 30), (None, 200), ("e", 300)):
        rows += [(len(rows) + i, source, "w " * pick.randint(0, 60)) for i in range(docs)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_mix_meets_the_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "QUEUE_ROWS", 50)
    plan = mixing.mix_plan(corpus(spark)).collect()
    sizes, taken = {}, {}
    for row in plan:
        sizes[row.source] = sizes.get(row.source, 0) + row.size
        taken[row.source] = taken.get(row.source, 0) + row.taken
        assert 0 <= row.taken <= 3 * row.size
    targets = shared_targets(sizes)
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert abs(row.target - targets[row.source]) < 1e-6 * row.target
    assert all(abs(taken[s] - targets[s]) <= 30 for s in sizes)


def test_reruns_and_partitions_agree(spark):
    docs = corpus(spark)
    assert sorted(mixing.mix_plan(docs).collect()) == sorted(mixing.mix_plan(docs.repartition(7)).collect())


def test_documents_repeat_as_planned(odd_documents, no_documents):
    plan = mixing.mix_plan(odd_documents)
    assert plan.count() == odd_documents.count()
    mix = mixing.mixed_documents(odd_documents)
    assert mix.columns == odd_documents.columns
    planned = {r.doc_id: r.copies for r in plan.where("doc_id != 6 and copies > 0").collect()}
    assert {r.doc_id: r.n for r in mix.where("doc_id != 6").groupBy("doc_id").agg(F.count("*").alias("n")).collect()} == planned
    assert mixing.mix_plan(no_documents).count() == 0


def test_sources_without_words(spark):
    rows = [(1, "a", None), (2, "a", " "), (3, "b", "some words here"), (4, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert {r.doc_id: r.taken for r in mixing.mix_plan(docs).collect()} == {1: 0, 2: 0, 3: 3, 4: 0}
    assert all(r.taken == 0 for r in mixing.mix_plan(docs.where("doc_id != 3")).collect())
