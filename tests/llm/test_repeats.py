"""Repeated passages against a scan of all windows in order."""

import random

from marketlake.llm import repeats


def by_hand(rows):
    seen, out = {}, {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - repeats.WINDOW + 1):
            window = tuple(words[at : at + repeats.WINDOW])
            if seen.setdefault(window, (doc_id, at)) != (doc_id, at):
                gone.update(range(at, at + repeats.WINDOW))
        kept = b" ".join(word for at, word in enumerate(words) if at not in gone).decode()
        out[doc_id] = (len(words), len(gone), kept)
    return out


def removed(docs):
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.without_repeats(docs).collect()}


def test_passages_shared_within_and_between_documents(spark):
    pick = random.Random(5)
    passages = [[f"p{k}w{i}" for i in range(pick.randint(15, 60))] for k in range(8)]
    rows = []
    for doc_id in range(60):
        words = []
        for _ in range(pick.randint(0, 5)):
            words += pick.choice(passages) if pick.random() < 0.6 else [f"u{pick.random()}" for _ in range(pick.randint(1, 30))]
        rows.append((doc_id, " ".join(words)))
    rows.append((60, "same " * 100))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert removed(docs) == by_hand(rows)


def test_odd_rows(odd_documents, no_documents):
    assert removed(odd_documents) == by_hand([(r.doc_id, r.text) for r in odd_documents.collect()])
    assert removed(no_documents) == {}


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SKETCH_CELLS", 64)
    rows = [(i, " ".join(f"{i % 7}-{k}" for k in range(30))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert removed(docs) == by_hand(rows)


def test_texts_made_to_collide_stay(spark):
    """Made-up words whose letters follow a pattern that defeats sums of powers, whatever the base."""
    pattern = [bin(i).count("1") % 2 for i in range(2048)]
    shared = " ".join(f"w{i}" for i in range(19))
    rows = [(i, f"{shared} {''.join(letters[bit] for bit in pattern)}") for i, letters in enumerate(["ab", "ba"])]
    rows += [(2, f"{rows[0][1][::-1]} end"), (3, f"{rows[1][1][::-1]} end")]
    assert removed(spark.createDataFrame(rows, "doc_id long, text string")) == by_hand(rows)
