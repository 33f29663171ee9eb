"""Repeated passages against plain Python, on small rows made up for the test."""

import random
import re


from blotter.llm import substring_dedup


def _expected(rows):
    words = {i: re.findall(r"[^ \t-\r]+", text or "") for i, text in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < i:
                gone.update(range(k, k + 13))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_repeats_equal_plain_python(spark, odd_docs, no_docs):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcé漢", k=5)) for _ in range(300)]
    passages = [rng.choices(vocabulary, k=k) for k in (12, 13, 14, 30, 90)]
    rows = []
    for i in range(150):
        text = []
        for _ in range(rng.randrange(1, 6)):
            text += rng.choices(vocabulary, k=rng.randrange(0, 40)) + rng.choice(passages)[rng.randrange(0, 3):]
        rows.append((10_000 - 7 * i, " ".join(text).replace(" ", " \n", 3)))
    rows += [(r.doc_id, r.text) for r in odd_docs.collect()] + [(20_000, "To " * 300), (20_001, "To " * 200)]
    expected = _expected(rows)
    assert sum(n for _, n, _ in expected.values()) > 5000
    for parts in (1, 7):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        found = substring_dedup.remove_repeats(docs).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
        assert len(found) == len(rows)
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, text, 1), (4, text, 2), (4, text, 3), (9, text, 4), (1, None, 5)],
                                 "doc_id long, text string, n_words int")
    found = substring_dedup.remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (4, 0), (4, 0), (9, 20)]


def test_own_columns_stay(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, text, 5, "a", 0), (2, text, 6, "b", 0)], "doc_id long, text string, repeats int, text_bytes string, _id int")
    found = substring_dedup.remove_repeats(docs)
    assert found.columns == [*docs.columns, "n_words", "n_removed", "kept_text"]
    assert sorted((r.doc_id, r.repeats, r.text_bytes, r.n_removed) for r in found.collect()) == [(1, 5, "a", 0), (2, 6, "b", 20)]
