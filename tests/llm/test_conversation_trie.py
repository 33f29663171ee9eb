"""Shared beginnings of conversations against plain Python."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from blotter.llm import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def _expected(rows):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in rows:
        sequence = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv)
        ends[sequence].append(conv)
    found = []
    for node, convs in members.items():
        under = [m for m in members if m[:len(node)] == node]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^ \t-\r]+", m[-1][1])) for m in under if m)
        leaves = sum(not any(o[:-1] == m and o for o in members) for m in under)
        children = sum(len(m) == len(node) + 1 for m in under)
        ids = ",".join(map(str, sorted(ends[node]))).encode()
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children, leaves,
                      saved, hashlib.sha256(ids).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("shard_turns", [1, 7, 200_000])
def test_nodes(spark, shard_turns):
    rng = random.Random(shard_turns)
    # Made up for the test: few different turns, so that conversations share beginnings.
    turn = lambda: (rng.choice(["user", "bot", None]), rng.choice(["hi there", "a  b\nc", "", None, "ÿ", "1:x"]))
    rows = [(i * 37 % 5000, [turn() for _ in range(rng.choice([0, 1, 2, 3, 6]))]) for i in range(90)]
    rows += [(10_000 + i, rows[5][1]) for i in range(40)] + [(7, None), (7, None), (8, [("user", "x")] * 300)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    found = conversation_trie.prefix_nodes(docs, shard_turns)
    assert found.columns == [c.split()[0] for c in conversation_trie.RESULT.split(", ")]
    assert sorted(map(tuple, found.collect()), key=str) == _expected(rows)


def test_without_conversations(spark):
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
    assert conversation_trie.prefix_nodes(spark.createDataFrame([(None, [("a", "b")], None)], SCHEMA)).count() == 0
    only = conversation_trie.prefix_nodes(spark.createDataFrame([(3, [], None)], SCHEMA)).collect()
    assert [r[:7] for r in only] == [(3, 0, None, 1, 0, 1, 0)]
