"""Remove passages that a document with a smaller id already has.

Seed and extend.  Winnowing picks a few anchors from each text so that any
two copies of a passage of ``LENGTH`` words pick the same one inside it.
Anchors found in several documents are seeds.  From each seed the match is
extended to both sides, over the windows that hold it, and windows that
begin in a smaller doc_id merge into maximal repeats, which are removed.

What occurs several times among the texts of one task is settled there and
leaves it once, so a passage in very many documents is a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.chunks import slices, take_runs
from blotter.llm.word_hashes import Words, hash_runs, hash_words

#: Words of a passage that count as a repeat, and of an anchor.
LENGTH, ANCHOR = 13, 5
#: Bytes of text taken at once; the arrays made from them are some 30 times as large.
SLICE = 3_000_000


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts as Zstandard frames with their lengths, for the way to their repeats."""
    codec = pa.Codec("zstd")
    for batch in (part for whole in batches for part in slices(whole, most_bytes=SLICE)):
        texts = [(text or "").encode() for text in batch["text"].to_pylist()]
        packed = {"text": pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary()),
                  "text_bytes": pa.array([len(t) for t in texts], pa.int64())}
        yield pa.RecordBatch.from_pydict({c: packed[c] if c in packed else batch[c]
                                          for c in [*batch.schema.names, "text_bytes"]})


def _unpacked(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Undo ``_packed``, a few rows at a time."""
    codec = pa.Codec("zstd")
    for start in range(0, batch.num_rows, 1000):
        part = batch.slice(start, 1000)
        sizes = part["text_bytes"].to_pylist()
        texts = [codec.decompress(t, n, asbytes=True) for t, n in zip(part["text"].to_pylist(), sizes)]
        columns = {c: part[c] for c in part.schema.names if c != "text_bytes"}
        texts = pa.array(texts, pa.binary()).cast(pa.string())
        yield from slices(pa.RecordBatch.from_pydict(columns | {"text": texts}), most_bytes=SLICE)


class Windows:
    """The ``LENGTH``-word windows of a batch of texts and their anchors."""

    def __init__(self, texts: pa.Array, doc_ids: pa.Array):
        words = hash_words(texts)
        n_words = np.diff(words.at)
        inside = np.maximum(n_words - LENGTH + 1, 0)
        self.starts = take_runs(np.arange(len(words.hashes) + 1), words.at[:-1], inside)
        row = np.repeat(np.arange(len(texts)), inside)
        self.row, self.doc_id, self.first_word = row, doc_ids.to_numpy()[row], words.at[:-1][row]
        self.hashes = hash_runs(words.hashes, LENGTH)[self.starts] if len(self.starts) else np.zeros(0, np.uint64)
        self.grams = hash_runs(words.hashes, ANCHOR)
        # The leftmost of the least anchor hashes in the window: the same place in every copy.
        choices = LENGTH - ANCHOR + 1
        least, self.anchors = self.grams[self.starts], self.starts.copy()
        for k in range(1, choices):
            gram = self.grams[self.starts + k]
            lower = gram < least
            least[lower] = gram[lower]
            self.anchors[lower] = self.starts[lower] + k


def _settle(hashes: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row: the smallest and largest doc_id among rows of its hash,
    and whether it is the first row of the smallest."""
    order = np.lexsort((doc_ids, hashes))
    begins = np.ones(len(order), bool)
    begins[1:] = hashes[order][1:] != hashes[order][:-1]
    group = np.cumsum(begins) - 1
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(order))[:len(starts)] - 1
    low, high, first = np.empty_like(doc_ids), np.empty_like(doc_ids), np.zeros(len(order), bool)
    low[order], high[order] = doc_ids[order][starts][group], doc_ids[order][ends][group]
    first[order[starts]] = True
    return low, high, first


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``at`` is the anchor's word in the text.  ``shared`` rows have company
    in the batch; a row without a place bears witness of it to other tasks."""
    for batch in batches:
        for part in slices(batch, most_bytes=SLICE):
            w = Windows(part["text"], part["doc_id"])
            places, which = np.unique(w.anchors, return_index=True)
            hashes, ids, at = w.grams[places], w.doc_id[which], places - w.first_word[which]
            low, high, first = _settle(hashes, ids)
            shared = low != high
            witness = shared & first
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([hashes, hashes[witness]]).view(np.int64)), pa.array(np.concatenate([ids, ids[witness]])),
                pa.array(np.concatenate([at, np.full(witness.sum(), -1)]).astype(np.int32)),
                pa.array(np.concatenate([shared, np.zeros(witness.sum(), bool)]))], ["hash", "doc_id", "at", "shared"])


def _extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows around the seeds.  ``repeated`` ones begin in a smaller
    doc_id of the batch; the smallest one's windows still ask other tasks."""
    for batch in batches:
        for part in _unpacked(batch):
            w = Windows(part["text"], part["doc_id"])
            lists = part["seeds"]
            seeds = lists.flatten().to_numpy()
            of = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            stride = np.int64(1) << 32
            near = np.isin(w.row * stride + w.anchors - w.first_word, of * stride + seeds)
            hashes, ids, at = w.hashes[near], w.doc_id[near], (w.starts - w.first_word)[near]
            repeated = _settle(hashes, ids)[0] < ids
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids), pa.array(at.astype(np.int32)),
                                              pa.array(repeated)], ["hash", "doc_id", "at", "repeated"])


def _covered(words: Words, starts: pa.Array) -> np.ndarray:
    """Which words lie in a window that begins at one of the ``starts``."""
    counts = np.array([n or 0 for n in starts.value_lengths().to_pylist()], np.int64)
    first = np.repeat(words.at[:-1], counts) + starts.flatten().to_numpy()
    turns = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(turns, first, 1)
    np.add.at(turns, first + LENGTH, -1)
    return np.cumsum(turns)[:-1] > 0


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _unpacked(batch):
            words = hash_words(part["text"])
            stay = np.flatnonzero(~_covered(words, part["repeats"]))
            kept_at = np.searchsorted(stay, words.at)
            n_words, n_kept = np.diff(words.at), np.diff(kept_at)
            # Each kept word with the byte after it, which becomes the space.
            lengths = words.ends[stay] - words.starts[stay] + 1
            text = take_runs(np.append(words.data, np.uint8(32)), words.starts[stay], lengths)
            ends = np.cumsum(lengths)
            text[ends - 1] = 32
            ends = np.append(0, ends)
            low, high = ends[kept_at[:-1]], ends[kept_at[1:]] - (n_kept > 0)
            data = memoryview(text.tobytes())
            kept = [str(data[a:b], "utf-8") for a, b in zip(low.tolist(), high.tolist())]
            yield pa.RecordBatch.from_pydict({c: part[c] for c in part.schema.names if c != "repeats"} | {
                "n_words": pa.array(n_words), "n_removed": pa.array(n_words - n_kept), "kept_text": pa.array(kept, pa.string())})


def _columns(docs: DataFrame, text: str, *more: str) -> str:
    """A schema: the columns of ``docs`` with ``text`` as the type of the text, and more."""
    own = (f"`{f.name}` {text if f.name == 'text' else f.dataType.simpleString()}" for f in docs.schema)
    return ", ".join([*own, *more])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to every row.

    A word goes if a run of 13 words around it also begins in a document
    with a smaller doc_id, in the texts as given.  ``kept_text`` joins the
    other words by single spaces.  A null text has no words and comes back empty.  A row without
    a doc_id loses nothing and takes nothing from others.  Rows may repeat,
    but a doc_id must not stand for several texts.  Other columns stay.
    """
    own = {c: f"own {c}" for c in ("repeats", "text_bytes", "_id") if c in docs.columns}
    docs = docs.withColumnsRenamed(own)
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    anchors = texts.mapInArrow(_anchors, "hash long, doc_id long, at int, shared boolean")
    company = Window.partitionBy("hash")
    asked = (anchors.where("not shared").withColumn("low", F.min("doc_id").over(company))
                    .withColumn("high", F.max("doc_id").over(company)).where("low <> high and at >= 0"))
    seeds = (anchors.where("shared").select("doc_id", "at").union(asked.select("doc_id", "at"))
                    .groupBy("doc_id").agg(F.collect_set("at").alias("seeds")))
    packed = texts.mapInArrow(_packed, _columns(texts, "binary", "text_bytes long"))
    windows = packed.join(seeds, "doc_id").mapInArrow(_extensions, "hash long, doc_id long, at int, repeated boolean")
    elsewhere = (windows.where("not repeated").withColumn("low", F.min("doc_id").over(company)).where("low < doc_id"))
    repeats = (windows.where("repeated").select("doc_id", "at").union(elsewhere.select("doc_id", "at"))
                      .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("at").alias("repeats")))
    kept = docs.drop("n_words", "n_removed", "kept_text")
    packed = kept.mapInArrow(_packed, _columns(kept, "binary", "text_bytes long"))
    joined = packed.join(repeats, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    found = joined.mapInArrow(_removed, _columns(kept, "string", "n_words long", "n_removed long", "kept_text string"))
    return found.withColumnsRenamed({new: old for old, new in own.items()})
