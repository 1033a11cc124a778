"""Periodic runs against a search that tries every period at every word."""

import random

import numpy as np

from marketlake.llm import runs


def every_run(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def composed(pick):
    """Words in which passages of many lengths repeat, also within each other."""
    kinds, words = pick.choice([1, 2, 3, 50]), []
    for _ in range(pick.randint(0, 6)):
        unit = [pick.randrange(kinds) for _ in range(pick.choice([1, 1, 2, 3, 5, 8, 13, 20, 40]))]
        words += (unit * (60 // len(unit) + 4))[: pick.randint(1, 60 + 4 * len(unit))]
    return words


def test_runs_of_many_texts_at_once(monkeypatch):
    pick = random.Random(5)
    for places in (3, 500_000):
        monkeypatch.setattr(runs, "PLACES", places)
        for _ in range(60):
            texts = [composed(pick) for _ in range(pick.randint(1, 8))]
            found = runs.find_runs([np.array(words, np.int64) for words in texts])
            assert found.tolist() == [[t, *run] for t, words in enumerate(texts) for run in every_run(words)]


def test_extensions_are_exact():
    pick = random.Random(8)
    words = np.array([-1, *composed(pick), *composed(pick), *[7] * 300, *composed(pick), -2])
    levels = runs.grammar(words)
    a = np.array([pick.randrange(len(words)) for _ in range(2_000)])
    b = np.array([pick.randrange(len(words)) for _ in range(2_000)])
    a, b = a[a != b], b[a != b]
    for x, y, length in zip(a, b, runs.common_length(levels, a, b)):
        expected = next(k for k in range(len(words)) if words[x + k] != words[y + k])
        assert length == expected


def test_documents_are_collapsed(spark, odd_documents, no_documents):
    rows = runs.collapse_runs(odd_documents)
    assert rows.columns == [*odd_documents.columns, "n_words", "runs", "collapsed"]
    for row in rows.collect():
        words = (row.text or "").encode().split()
        assert row.n_words == len(words)
        if row.doc_id is None:
            assert [tuple(run) for run in row.runs] == [(0, 36, 4)] and row.collapsed == "a text without id"
        else:
            assert row.runs == [] and row.collapsed == b" ".join(words).decode()
    assert runs.collapse_runs(no_documents).count() == 0
    long = spark.createDataFrame([("start " + "so on and " * 50_000 + "end",)], "text string")
    assert runs.collapse_runs(long).first()[1:] == (150_002, [(1, 150_000, 3)], "start so on and end")
