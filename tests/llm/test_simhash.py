"""Fingerprints bit by bit, links and groups against all pairs."""

import random
import re

import pytest
import xxhash

from marketlake.llm import simhash
from marketlake.llm.components import component_roots


def fingerprint(text):
    words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """The smallest member that each fingerprint reaches in steps of at most three bits."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {p: find(p) for p in prints}


def test_fingerprints(odd_documents):
    found = {(r.text, r.own % (1 << 64)) for r in odd_documents.select("text", simhash.fingerprints("text").alias("own")).collect()}
    assert found == {(text, fingerprint(text)) for text, _ in found}


@pytest.mark.parametrize("paired", [500, 1])
def test_links_connect_what_is_close(spark, paired):
    pick, prints = random.Random(paired), set()
    for _ in range(15):
        centre = pick.getrandbits(64)
        for _ in range(12):
            near = centre
            for bit in pick.choices(range(64), k=pick.randint(0, 5)):
                near ^= 1 << bit
            prints.add(near - (1 << 64) if near >> 63 else near)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), paired)
    roots = {r.node: r.root for r in component_roots(links).collect()}
    assert {p: roots.get(p, p) for p in prints} == groups(prints)


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {(r.node, r.root) for r in component_roots(links).collect()} == {(n, 0) for n in range(1, 300)}


def test_odd_rows(odd_documents, no_documents):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_documents).collect()}
    assert found[3] == found[4] == found[5] == ("0" * 16, 3)
    assert found[1] == found[2] and found[2][1] == 1
    kept = simhash.without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 3, 6, 7, 8, None]
    assert simhash.near_duplicates(no_documents).count() == 0
