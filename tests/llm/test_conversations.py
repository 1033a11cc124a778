"""The prefix trie against one built in memory. All turns are made up for the tests."""

import hashlib
import random

import pytest

from marketlake.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"


def trie(talks):
    """Every beginning of the conversations, as a dictionary from smallest member and depth."""
    members, below, out = {}, {}, {}
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    for start in members:
        if start:
            below.setdefault(start[:-1], []).append(start)
    totals = {}
    for start in sorted(members, key=len, reverse=True):
        children = below.get(start, [])
        saved = (len(members[start]) - 1) * len(start[-1][1]) if start else 0
        leaves = sum(totals[child][0] for child in children) or 1
        totals[start] = leaves, saved + sum(totals[child][1] for child in children)
        ends = ",".join(str(c) for c in sorted(members[start]) if len(talks[c]) == len(start))
        out[min(members[start]), len(start)] = (
            min(members[start[:-1]]) if start else None, len(members[start]), len(children), *totals[start],
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def talks_of_all_depths():
    """Conversations that leave a common one after some turns; copies, an empty one, and texts that only differ in their borders."""
    pick = random.Random(2)
    common = tuple((("user", "assistant")[i % 2], f"turn {i} " + "x" * (i % 7)) for i in range(90))
    talks = {i: common[: pick.choice([0, 1, 3, 4, 15, 16, 17, 33, 64, 90])] + (("user", f"own {i % 9}"),) for i in range(60)}
    return talks | {100: (), 101: common, 102: common, 103: (("a", "bc"),), 104: (("ab", "c"),), -5: common[:2]}


@pytest.mark.parametrize("band, ids", [(2, 3), (4, 10_000), (16, 10_000)])
def test_totals_equal_those_of_a_trie_in_memory(spark, monkeypatch, band, ids):
    monkeypatch.setattr(conversations, "BAND", band)
    monkeypatch.setattr(conversations, "IDS", ids)
    talks = talks_of_all_depths()
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    named = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    found = conversations.conversation_trie(spark.createDataFrame(rows, TURNS), named)
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == trie(talks)


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "first"), (1, 0, None, None), (1, 5, "user", "same"), (1, 5, "user", "same"),
        (2, None, "user", "first"), (2, 3, "", ""), (None, 1, "user", "of no conversation"), (3, 1, "user", "long " * 100_000),
    ]
    clashing = spark.createDataFrame([(*row, 1, "k", [2]) for row in rows], TURNS + ", depth int, key string, above array<int>")
    start, empty, same = ("user", "first"), ("", ""), ("user", "same")
    talks = {1: (start, empty, same, same), 2: (start, empty), 3: (("user", "long " * 100_000),)}
    assert {(r[0], r[1]): tuple(r[2:]) for r in conversations.conversation_trie(clashing).collect()} == trie(talks)
    assert conversations.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
