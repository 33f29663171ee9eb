"""Write a corpus as packed token ids, and read it back.

Documents are dealt out by ranges of ``doc_id`` and sorted, so that the
files in order hold the corpus in order.  A file is a Parquet table of
packs.  A pack is a run of documents: their ids and token counts, and all
their tokens as Simple-8b words with the offsets of the blocks.  The files
are written by Spark's own committer, so a repeated task leaves no trace.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import simple8b
from blotter.llm.chunks import PieceTable, slices, split_texts, take_runs
from blotter.llm.token_counts import encode_pieces, load_tokenizer, read_tokenizer

#: Text in a pack.  Coding takes about 20 times as much memory.
PACK_BYTES = 2_000_000
PACK_SCHEMA = ("part int, pack int, n_ids long, doc_ids array<long>, n_tokens array<int>, "
               "words binary, block_words binary, block_escapes binary")


@functools.lru_cache(maxsize=2)
def _ids(spec: str) -> PieceTable:
    tokenizer = load_tokenizer(spec)
    return PieceTable(lambda pieces: encode_pieces(tokenizer, pieces), pa.list_(pa.uint32()))


def encode_batch(texts: pa.Array, spec: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in order, each text closed by ``end_id``, and the
    ids of each text counted."""
    pieces, at = split_texts(texts)
    # The end of a text is a piece of its own, with a code behind the others.
    coded = pieces.dictionary_encode()
    found = _ids(spec).lookup(coded.dictionary)
    lengths = np.append(np.diff(found.offsets.to_numpy()), 1)
    ids = np.append(found.flatten().to_numpy(), np.uint32(end_id))
    codes = np.insert(coded.indices.to_numpy(), at[1:], len(found))
    lengths_at = np.cumsum(lengths) - lengths
    total = np.concatenate([[0], np.cumsum(lengths[codes])])
    return take_runs(ids, lengths_at[codes], lengths[codes]), np.diff(total[at + np.arange(len(at))])


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of every text to ``path``, in ascending ``doc_id`` order.

    A null or empty text is its end id alone.  Rows without a doc_id come
    first; repeated rows are written as often as they come.
    """
    spec = read_tokenizer(tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for run in slices(batch, most_bytes=PACK_BYTES):
                ids, n_tokens = encode_batch(run["text"], spec, end_id)
                packed = simple8b.encode(ids.astype(np.uint64))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "pack": pa.array([number], pa.int32()),
                    "n_ids": pa.array([len(ids)], pa.int64()),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, run.num_rows], pa.int32()), run["doc_id"]),
                    "n_tokens": pa.array([n_tokens.astype(np.int32)], pa.list_(pa.int32())),
                    **{k: pa.array([getattr(packed, k).tobytes()], pa.binary())
                       for k in ("words", "block_words", "block_escapes")}})
                number += 1

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, PACK_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids`` (little-endian unsigned 32-bit; left
    out unless ``with_ids``) and their ``ids_crc32``."""
    packs = spark.read.schema(PACK_SCHEMA).parquet(path)
    # One row per pack, so the running sum is over a small table.
    sizes = packs.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before_part = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    in_part = Window.partitionBy("part").orderBy("pack")
    before_pack = (packs.select("part", "pack", "n_ids")
                        .withColumn("pack_start", F.sum("n_ids").over(in_part) - F.col("n_ids"))
                        .join(before_part, "part")
                        .select("part", "pack", (F.col("part_start") + F.col("pack_start")).alias("before")))
    columns = "part int, pack int, doc_id long, inside long, n_tokens long, ids_crc32 long" + (", ids binary" if with_ids else "")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch[name][row] for name in batch.schema.names}
                ids = simple8b.decode(simple8b.Packed(
                    one["n_ids"].as_py(), np.frombuffer(one["words"].as_py(), np.uint64),
                    *(np.frombuffer(one[k].as_py(), np.uint16) for k in ("block_words", "block_escapes"))))
                n_tokens = one["n_tokens"].values.to_numpy().astype(np.int64)
                ends = np.cumsum(n_tokens)
                data = memoryview(ids.astype("<u4").tobytes())
                each = [data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), n_tokens.tolist())]
                found = {"part": pa.array(np.full(len(each), one["part"].as_py(), np.int32)),
                         "pack": pa.array(np.full(len(each), one["pack"].as_py(), np.int32)),
                         "doc_id": one["doc_ids"].values, "inside": pa.array(ends - n_tokens), "n_tokens": pa.array(n_tokens),
                         "ids_crc32": pa.array([zlib.crc32(x) for x in each], pa.int64())}
                yield pa.RecordBatch.from_pydict(found | ({"ids": pa.array(each, pa.binary())} if with_ids else {}))

    # Documents find the start of their pack after decoding, so packs stay where they are read.
    rows = packs.mapInArrow(unpack, columns).join(before_pack, ["part", "pack"])
    return rows.select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", *(["ids"] if with_ids else []), "ids_crc32")
