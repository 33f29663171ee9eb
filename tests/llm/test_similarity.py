"""The similarity join against all pairs, on small rows made up for the test."""

import random
import re

from blotter.llm import jaccard_join


def _components(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {i: (len(sets[i]), root(i)) for i in ids}


def _near_copies(seed):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    passage = rng.choices(vocabulary, k=40)
    rows = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randrange(3, 120)) + passage * rng.randrange(2)
        for _ in range(rng.randrange(1, 9)):
            words = [w.upper() if rng.random() < 0.1 else w for w in base]
            for _ in range(rng.randrange(0, 5)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" \n".join(words))
    rng.shuffle(rows)
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


def test_components_equal_all_pairs(spark, odd_docs, monkeypatch):
    rows = _near_copies(1) + [(9000 + r.doc_id, r.text) for r in odd_docs.collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = _components(rows)
    assert len({c for _, c in expected.values()}) < len(rows) - 40
    for block in (1000, 3):  # in one block, and in pairs of blocks
        monkeypatch.setattr(jaccard_join, "BLOCK", block)
        found = jaccard_join.link_similar(docs).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_one_of_each_stays(spark, no_docs):
    docs = spark.createDataFrame([(5, "a b c", 1), (2, "A  b c", 2), (7, "", 3), (8, "", 4), (None, "a b c", 5), (9, None, 6)],
                                 "doc_id long, text string, shingles int")
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.shingles for r in kept.collect()} == {2, 3, 4, 5, 6}
    assert jaccard_join.link_similar(no_docs).count() == 0
