"""Copies, lines, shards and benchmark passages against plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from blotter.llm import decontamination, exact_dedup, line_dedup, sharding

SPACE = re.compile(r"[ \t-\r]+")


def test_exact_copies(spark, odd_docs, no_docs, scratch):
    index = exact_dedup.DigestIndex(spark, scratch, buckets=4)
    groups = defaultdict(list)
    for row in odd_docs.collect():
        groups[hashlib.sha256(SPACE.sub(" ", row.text or "").encode()).hexdigest()].append(row.doc_id)
    found = exact_dedup.mark_duplicates(odd_docs, index).collect()
    assert len(found) == odd_docs.count()
    for row in found:
        ids = groups[row.text_sha256]
        assert row.doc_id in ids
        assert (row.keep_id, row.group_size, row.kept) == (min(ids), len(ids), row.doc_id == min(ids))
    # A later batch loses what the index has and keeps what is new.
    later = spark.createDataFrame([(1, "wholly new"), (2, "wholly  new"), (3, ""), (None, "no id"), (4, "again"), (4, "again")],
                                  "doc_id long, text string")
    kept = exact_dedup.mark_duplicates(later, index).where("kept").collect()
    assert Counter(r.doc_id for r in kept) == {1: 1, None: 1, 4: 1}
    assert exact_dedup.mark_duplicates(no_docs, index).count() == 0


def test_copies_are_found_across_ranges(spark, odd_docs, scratch):
    # Made up for the test: texts without a doc_id, one of them also in the table with one.
    docs = odd_docs.select("doc_id", "text").union(odd_docs.where("doc_id % 9 = 0").selectExpr("doc_id + 100000", "text"))
    docs = docs.union(spark.createDataFrame([(None, "no id"), (None, "no id"), (None, "")], "doc_id long, text string"))
    whole = exact_dedup.mark_duplicates(docs, exact_dedup.DigestIndex(spark, f"{scratch}/whole", buckets=4))
    index = exact_dedup.DigestIndex(spark, f"{scratch}/ranges", buckets=4)
    found = exact_dedup.mark_duplicates(docs, index, ranges=3, batch="first")
    assert Counter(found.collect()) == Counter(whole.collect())
    # The same batch again, as after a stopped run, finds its own rows; another batch finds copies.
    assert Counter(exact_dedup.mark_duplicates(docs, index, batch="first").collect()) == Counter(whole.collect())
    assert exact_dedup.mark_duplicates(docs, index, batch="second").where("kept").count() == 0
    kept = exact_dedup.drop_duplicates(docs, exact_dedup.DigestIndex(spark, f"{scratch}/dropped", buckets=4), ranges=3)
    assert kept.count() == whole.where("kept").count()


def test_a_batch_adds_one_file_to_each_bucket(spark, scratch):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    index = exact_dedup.DigestIndex(spark, scratch, buckets=4)
    exact_dedup.mark_duplicates(docs, index)
    files = [len(index.rows().select(F.input_file_name().alias("file")).distinct().collect())]
    exact_dedup.mark_duplicates(docs.withColumn("text", F.concat("text", F.lit("x"))), index)
    files.append(len(index.rows().select(F.input_file_name().alias("file")).distinct().collect()))
    assert files == [4, 8] and index.bucketed().count() == 1000


def test_dropping_copies_keeps_columns(spark, odd_docs, scratch):
    index = exact_dedup.DigestIndex(spark, scratch, buckets=4)
    twice = odd_docs.union(odd_docs)
    kept = exact_dedup.drop_duplicates(twice, index)
    assert kept.columns == odd_docs.columns
    texts = [SPACE.sub(" ", r.text or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({SPACE.sub(" ", r.text or "") for r in odd_docs.collect()})


def _without_repeated_lines(rows, least=10):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate({c: c + 32 for c in range(65, 91)})

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or min(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_repeated_lines(spark, odd_docs, no_docs, scratch):
    # Made up for the test: lines in many documents, also with other case and white space.
    more = [(5000 + i, "\n".join(f" Common LINE number {k % (i + 1)} " if k % 2 else f"own {i} {k}" for k in range(i % 9)))
            for i in range(60)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    expected = _without_repeated_lines([(r.doc_id, r.text) for r in docs.collect()])
    for batches in (1, 5):
        found = line_dedup.drop_repeated_lines_in_order(docs, f"{scratch}/{batches}", batches).collect()
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in found} == expected
        assert len(found) == len(expected)
    assert line_dedup.drop_repeated_lines_in_order(no_docs, f"{scratch}/none").count() == 0


def test_line_runs_are_merged_and_rows_without_id_stay(spark, scratch):
    runs = line_dedup.LineRuns(spark, scratch, fan_in=2)
    line = "a line of some length"
    for i in range(4):
        docs = spark.createDataFrame([(i, f"{line}\nonly in document {i}"), (None, line)], "doc_id long, text string")
        dropped = {r.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(docs, runs).collect()}
        assert dropped == {i: int(i > 0), None: 0}
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert runs.read().count() == 5


def test_shards_keep_the_mixture(spark, no_docs):
    docs = spark.range(5003).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 7 > 0, "mid").alias("source"))
    docs = docs.union(docs.where("doc_id = 5"))
    rows = sharding.interleave(docs, shards=8, rows_per_range=100).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    slots = defaultdict(list)
    mixture = Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.shard, r.source] += 1
    sizes = [len(v) for v in slots.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    for source in ("big", "mid", None):
        counts = [mixture[k, source] for k in range(8)]
        assert max(counts) - min(counts) <= 2
    again = sharding.interleave(docs.repartition(3), shards=8, rows_per_range=900).collect()
    assert Counter((r.doc_id, r.shard, r.slot) for r in again) == Counter((r.doc_id, r.shard, r.slot) for r in rows)
    assert sharding.interleave(no_docs).count() == 0
    dealt_before = sharding.interleave(docs.limit(9).selectExpr("*", "'x' AS shard", "0 AS slot"), shards=3)
    assert dealt_before.columns == [*docs.columns, "shard", "slot"] and {r.shard for r in dealt_before.collect()} == {0, 1, 2}


def test_benchmark_passages(spark, odd_docs, no_docs):
    # Made up for the test: passages whole, cut, with replaced words, and words in common only.
    item = [f"word{i}" for i in range(30)]
    other = [f"else{i}" for i in range(400)]
    swapped = [f"new{i}" if i % 7 == 3 else w for i, w in enumerate(item)]
    docs = spark.createDataFrame([
        (1, " ".join(other[:50] + item + other[50:])), (2, " ".join(item).upper()), (3, " ".join(other + swapped)),
        (4, " ".join(other + item[12:])), (5, " ".join(item[::-1])), (6, " ".join(other + item[:9])), (7, None), (8, ""),
        (None, " ".join(item))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, "too short"), (12, None), (None, "x " * 30),
                                       (13, " ".join(other[100:110]))], "item_id long, text string")
    for seeds in (5, 500_000):
        found = decontamination.find_benchmark_passages(docs, benchmark, block_seeds=seeds).collect()
        assert {(r.doc_id, r.item_id): (r.n_matched, r.at_word) for r in found} == {
            (1, 10): (30, 50), (2, 10): (30, 0), (3, 10): (26, 400), (4, 10): (18, 388),
            (1, 13): (10, 130), (3, 13): (10, 100), (4, 13): (10, 100), (6, 13): (10, 100)}
    clean = decontamination.drop_contaminated(docs, benchmark.where("item_id = 10"))
    assert {r.doc_id for r in clean.collect()} == {5, 6, 7, 8, None}
    assert decontamination.find_benchmark_passages(no_docs, benchmark).count() == 0
    assert decontamination.drop_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


def _best_alignments(docs, items):
    """Every pair within the rule, by trying all alignments."""
    out = {}
    for i, text in docs.items():
        for k, item in items.items():
            agree = {at: sum(0 <= at + j < len(text) and text[at + j] == w for j, w in enumerate(item))
                     for at in range(1 - len(item), len(text))}
            at = min(agree, key=lambda a: (-agree[a], a))
            if agree[at] >= min(12, -(-3 * len(item) // 4)):
                out[i, k] = (agree[at], at)
    return out


def _passages(spark, docs, items):
    texts = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = decontamination.find_benchmark_passages(texts, benchmark).collect()
    pairs = {(r.doc_id, r.item_id): (r.n_matched, r.at_word) for r in found}
    assert len(pairs) == len(found)
    return pairs


def test_benchmark_passages_with_any_words_replaced(spark):
    # Made up for the test: each way to replace as many words of an item as the rule allows.
    items = {n: [f"w{n}.{i}" for i in range(n)] for n in (9, 10, 12, 13, 16, 40, 150)}
    texts = [["before", *("new" if i in gone else w for i, w in enumerate(item)), "after"]
             for n, item in items.items() if n <= 16 for gone in combinations(range(n), n - min(12, -(-3 * n // 4)))]
    texts += [["new" if i % 3 == 2 else w for i, w in enumerate(items[40])],
              [w if i % 13 == 5 else "new" for i, w in enumerate(items[150])]]
    docs = dict(enumerate(texts))
    expected = _best_alignments(docs, items)
    assert {i for i, _ in expected} == set(docs)
    assert _passages(spark, docs, items) == expected


def test_short_benchmark_items(spark):
    # Made up for the test: items of 1 to 8 words, whole and with one word replaced.
    items = {n: [f"w{n}.{i}" for i in range(n)] for n in range(1, 9)}
    texts = [[*item[:gone], "new", *item[gone + 1:], "after"] for item in items.values() for gone in range(len(item))]
    docs = dict(enumerate([*items.values(), *texts]))
    expected = _best_alignments(docs, items)
    assert {(n - 1, n) for n in items} <= set(expected)
    assert _passages(spark, docs, items) == expected


def test_benchmark_passages_among_common_words(spark):
    # Made up for the test: few different words, so that many alignments agree by chance.
    rng = random.Random(5)
    items = {n: rng.choices("abcdefgh", k=n) for n in range(1, 60)}
    docs = {i: rng.choices("abcdefgh", k=rng.randrange(1, 90)) for i in range(60)}
    expected = _best_alignments(docs, items)
    assert 0 < len(expected) < len(docs) * len(items)
    assert _passages(spark, docs, items) == expected
