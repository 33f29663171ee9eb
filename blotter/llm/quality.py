"""Score text quality from trusted good texts and unlabelled ones.

Positive-unlabelled learning: bad examples are never shown.  The unlabelled
texts are a mixture of good and bad, so the risk on bad texts is the
unlabelled risk less the good texts' share of it, and that difference is
kept from going below zero (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017).  The good share is estimated from the
labels.  The model is linear over byte-pair frequencies and the share of
repeated words; it is fitted on a bounded sample, and scoring is one pass
over whole texts where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.chunks import slices, text_bytes
from blotter.llm.word_hashes import hash_words

PAIRS = 1024
FEATURES = PAIRS + 2  # byte pairs, repeated words, and words per byte
FOLDS = 5
#: Text that is measured at once; that takes about 100 times as much memory.
SLICE_BYTES = 1_000_000
#: A text with this score or more counts as good.
GOOD_FROM = 0.3

_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 62, (2, 256)).astype(np.uint64)


def features(texts: pa.Array) -> np.ndarray:
    """A row per text; null and empty texts have zeros."""
    data, at = text_bytes(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    if not len(data):
        return out
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    size = np.maximum(np.diff(at), 1)
    codes = ((_BYTE_CODES[0][data[:-1]] + _BYTE_CODES[1][data[1:]]) >> np.uint64(40)).astype(np.int64) % PAIRS
    inside = text[:-1] == text[1:]
    counts = np.bincount(text[:-1][inside] * PAIRS + codes[inside], minlength=len(texts) * PAIRS)
    out[:, :PAIRS] = np.sqrt(counts.reshape(-1, PAIRS) / size[:, None])
    words = hash_words(texts)
    n_words = np.diff(words.at)
    of = np.repeat(np.arange(len(texts)), n_words)
    same = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    out[:, PAIRS] = np.bincount(of[1:][same], minlength=len(texts)) / np.maximum(n_words, 1)
    out[:, PAIRS + 1] = n_words / size
    return out


class Model(NamedTuple):
    weights: np.ndarray
    bias: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.bias, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05,
        decay: float = 0.02) -> Model:
    """Minimise the non-negative risk with Adam over all rows at once."""
    if not len(good) or not len(unlabelled):
        return Model(np.zeros(FEATURES, np.float32), 0.0)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    weights = np.zeros(FEATURES + 1, np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda g: 1 / (1 + np.exp(-np.clip(g, -30, 30)))
    for step in range(1, steps + 1):
        g_good, g_all = good @ weights[:-1] + weights[-1], unlabelled @ weights[:-1] + weights[-1]
        # Sigmoid loss; its slope has the same form for either label.
        s_good, s_all = sigmoid(g_good), sigmoid(g_all)
        slope_good, slope_all = s_good * (1 - s_good) / len(good), s_all * (1 - s_all) / len(unlabelled)
        bad_risk = s_all.mean() - prior * s_good.mean()
        to_bad = np.append(slope_all @ unlabelled - prior * (slope_good @ good), slope_all.sum() - prior * slope_good.sum())
        to_good = -prior * np.append(slope_good @ good, slope_good.sum())
        slope = to_good + to_bad if bad_risk >= 0 else -to_bad
        slope[:-1] += decay * weights[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights[:-1] /= scale
    return Model(weights[:-1].astype(np.float32), float(weights[-1] - mean @ weights[:-1]))


def held_out(doc_id: Column) -> Column:
    """The fifth of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def _sampled(rows: DataFrame, most: int) -> np.ndarray:
    """Features of at most about ``most`` rows, chosen by a hash of the id."""
    share = min(1.0, most / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=SLICE_BYTES):
                yield pa.RecordBatch.from_pydict({"row": pa.array([r.tobytes() for r in features(part["text"])], pa.binary())})

    found = [np.frombuffer(r.row, np.float32) for r in chosen.mapInArrow(measure, "row binary").toLocalIterator()]
    return np.array(found, np.float32).reshape(-1, FEATURES)


def train(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> Model:
    """Fit on about ``sample`` good and ``sample`` unlabelled texts.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  Held-out documents
    take no part.  Without any good text all scores are 0.5.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    prior = usable.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0]
    learnt = docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text")
    good = usable.where("quality = 1").select("doc_id").distinct()
    good_docs = learnt.join(good, "doc_id", "left_semi")
    return fit(_sampled(good_docs, sample), _sampled(learnt, sample), min(prior or 0.5, 0.98))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row, from the whole
    text alone; an existing column of that name is replaced."""
    kept = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=SLICE_BYTES):
                scores = pa.array(model.scores(features(part["text"])).astype(np.float64))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, "score"])

    return kept.mapInArrow(score, kept.withColumn("score", F.lit(0.0)).schema)
