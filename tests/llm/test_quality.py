"""The quality model on held-out texts made up for the test."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from blotter.llm import quality


def test_held_out_texts_are_told_apart(spark, odd_docs, no_docs):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(300)]
    rows, labels = [], []
    for i in range(1500):
        text = rng.choices(words, k=rng.randrange(20, 120))
        good = i % 4 != 0
        if not good:
            text = [w + rng.choice(["!!", "###", " |"]) for w in text] if i % 8 else [w for w in text for _ in range(9)]
        rows.append((i, " ".join(text)))
        if i % 3:
            labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, quality int")
    model = quality.train(docs, labelled, sample=500)
    scored = quality.score_texts(docs, model).withColumn("held_out", quality.held_out(F.col("doc_id"))).collect()
    right = [(r.score >= 0.3) == (r.doc_id % 4 != 0) for r in scored if r.held_out]
    assert 200 < len(right) < 400 and sum(right) > 0.95 * len(right)
    odd = quality.score_texts(odd_docs.withColumn("score", F.lit("x")), model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality.score_texts(no_docs, model).count() == 0
    assert quality.score_texts(docs, quality.train(no_docs, labelled.limit(0))).first().score == 0.5


def test_features_do_not_depend_on_the_batch():
    texts = ["abc abc abc", None, "", "x", " é é ", "abc"]
    together = quality.features(pa.array(texts))
    for row, text in zip(together, texts):
        assert (quality.features(pa.array([text], pa.string()))[0] == row).all()
