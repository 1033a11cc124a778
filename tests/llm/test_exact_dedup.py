"""Exact duplicates against a dictionary of normalized texts."""

import hashlib
import re

from marketlake.llm.exact_dedup import exact_duplicates, without_exact_duplicates


def test_groups_equal_texts(odd_documents):
    rows = [(r.doc_id, re.sub(r"[ \t\n\v\f\r]+", " ", r.text or "")) for r in odd_documents.collect()]
    want = []
    for doc_id, text in rows:
        ids = [other for other, same in rows if same == text]
        keep = min((i for i in ids if i is not None), default=None)
        want.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, exact_duplicates(odd_documents).collect()), key=str) == sorted(want, key=str)


def test_one_row_of_each_group_stays(odd_documents):
    kept = without_exact_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 3, 5, 6, 7, 8, None]


def test_empty_table(no_documents):
    assert exact_duplicates(no_documents).count() == 0
