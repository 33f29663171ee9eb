"""Collocations against plain Python, and n-gram filters against their input."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from blotter.llm import collocations, phrase_filters


@pytest.mark.parametrize("n", [2, 3, 5])
def test_filters_lose_nothing(n):
    rng = np.random.default_rng(n)
    ids = rng.choice(np.array([1, 2, 3, 70_000, 2**32 - 1], np.uint32), 5000)
    at = np.arange(len(ids) - n + 1)
    counts = np.where(at % 7 == 0, 1000, 1).astype(np.uint64)
    expected = Counter()
    for i, count in zip(at, counts.tolist()):
        expected[tuple(ids[i:i + n].tolist())] += count
    keys, sums = phrase_filters.add_up(phrase_filters.pack(ids, at, n), counts)
    found = {}
    for shard, written in phrase_filters.write_filters(keys, sums, 4).items():
        shard_keys, shard_counts = phrase_filters.read_filter(shard, written, n)
        found |= dict(zip(map(tuple, phrase_filters.unpack(shard_keys, n).tolist()), shard_counts.tolist()))
    assert found == expected


def _expected(rows, least, top):
    totals, found = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 6):
                found[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in found.items():
        candidates = [g for g, a in f.items() if len(g) > 1 and a >= least]
        rows = []
        for g in candidates:
            if any(len(o) > len(g) and f[o] >= f[g] and any(o[i:i + len(g)] == g for i in range(len(o))) for o in candidates):
                continue
            score, _, l, r = min((1000 * f[g] * totals[lang] // (f[g[:k]] * f[g[k:]]), k, f[g[:k]], f[g[k:]]) for k in range(1, len(g)))
            rows.append((-score, -f[g], " ".join(g).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_collocations(spark, no_docs):
    rng = random.Random(4)
    # Made up for the test: words that follow each other, odd spaces, letters and languages.
    phrases = ["New York", "new york CITY", "a b a b a", "ÉTÉ é", "\x00 \x1c", "as well as", "the"]
    line = lambda: "".join(rng.choice(phrases) + rng.choice([" ", " ", "\t ", ", ", ".", "\n", " \x0b"]) for _ in range(rng.randrange(60)))
    rows = [(rng.choice(["en", "en", "en", "de", None]), line()) for _ in range(120)] + [("en", None), ("fr", ""), ("xx", "only once")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, rank int").repartition(5)
    for least, top in ((5, 1000), (12, 9)):
        found = collocations.find_collocations(docs, least=least, top=top)
        assert sorted(map(tuple, found.collect())) == _expected(rows, least, top)
    assert collocations.find_collocations(no_docs.selectExpr("text", "source as lang")).count() == 0


def test_scores_beyond_64_bits(spark):
    """a * n alone may pass 64 bits in a large corpus; here the arithmetic is checked by itself."""
    row = spark.sql("SELECT cast(9000000000000 * 1000 AS decimal(19,0)) * cast(80000000000001 AS decimal(19,0)) over, "
                    "cast(9000000000007 AS decimal(19,0)) * cast(9000000000001 AS decimal(19,0)) under").selectExpr("over div under").first()
    assert row[0] == 9000000000000 * 1000 * 80000000000001 // (9000000000007 * 9000000000001)
