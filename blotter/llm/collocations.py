"""Find phrases whose words stand together more often than by chance.

Words are numbered once.  N-grams are then counted length by length in
quotient filters: every task fills filters of its own, and those of a shard
are merged.  Only n-grams whose two shorter parts may be frequent are counted
at all, so the filters stay small beside the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.chunks import slices, text_bytes
from blotter.llm.phrase_filters import QUOTIENT_BITS, Filter, Marks, add_up, pack, read_filter, unpack, write_filters
from blotter.session import scratch_path

#: Text that is coded at once, and n-grams that a task holds before it writes filters.
SLICE_BYTES, MOST_HELD = 4_000_000, 2_000_000
#: A shard has about as many n-grams at most; it is merged in one task.
SHARD_SIZE = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK, _SPACE = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_SPACE[list(b" \t")] = True

CODED = "lang string, n_words long, words array<string>, counts array<long>, codes binary"
MERGED = "shard int, grams array<array<long>>, counts array<long>, marks binary"
FILTER = "shard int, " + ", ".join(f"{name} binary" for name in Filter._fields)


def code_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of the texts, how often each comes, and all words
    in order as numbers from 1, with a 0 wherever a piece ends."""
    data, at = text_bytes(texts)
    # A line break between two texts keeps their words apart.
    data = np.append(np.insert(_LOWER[data], at[1:-1], 10), np.uint8(10))
    inside = ~(_BREAK | _SPACE)[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
    codes = words.indices.to_numpy()
    piece = np.cumsum(_BREAK[data])[starts]
    return (words.dictionary, np.bincount(codes, minlength=len(words.dictionary)),
            np.insert(codes + 1, np.flatnonzero(np.diff(piece)) + 1, 0).astype(np.uint32))


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, most_bytes=SLICE_BYTES):
            for lang in pc.unique(part["lang"]).to_pylist():
                words, counts, codes = code_words(part["text"].filter(pc.equal(part["lang"], lang)))
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang]), "n_words": pa.array([int(counts.sum())], pa.int64()),
                    "words": pa.array([words.to_pylist()], pa.list_(pa.string())), "counts": pa.array([counts], pa.list_(pa.int64())),
                    "codes": pa.array([codes.tobytes()], pa.binary())})


def _renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the numbers of frequent words in place of a slice's own; other words are breaks."""
    for batch in batches:
        for row in range(batch.num_rows):
            codes = np.frombuffer(batch["codes"][row].as_py(), np.uint32)
            known = np.zeros(int(codes.max(initial=0)) + 1, np.uint32)
            known[batch["places"][row].values.to_numpy() + 1] = batch["ids"][row].values.to_numpy()
            ids = known[codes]
            keep = np.append(True, (ids[1:] != 0) | (ids[:-1] != 0))[:len(ids)]
            yield pa.RecordBatch.from_pydict({"ids": pa.array([ids[keep].tobytes()], pa.binary())})


def _filter_batch(keys: np.ndarray, counts: np.ndarray, shard_bits: int) -> pa.RecordBatch:
    found = write_filters(keys, counts, shard_bits)
    columns = [pa.array(column, pa.binary()) for column in zip(*found.values())] or [pa.array([], pa.binary())] * len(Filter._fields)
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *columns], ["shard", *Filter._fields])


def _count(batches: Iterator[pa.RecordBatch], n: int, marks: Marks | None, shard_bits: int) -> Iterator[pa.RecordBatch]:
    """Filters of the n-grams of a task; ``marks`` tells which (n-1)-grams may be frequent."""
    held, size = [], 0
    for batch in batches:
        for row in range(batch.num_rows):
            ids = np.frombuffer(batch["ids"][row].as_py(), np.uint32)
            breaks = np.append(0, np.cumsum(ids == 0))
            part = max(n - 1, 1)
            whole = np.flatnonzero(breaks[part:] == breaks[:-part])
            if marks is not None:
                whole = whole[marks.has(pack(ids, whole, part))]
            # An n-gram needs the part that starts with it and the one a word later.
            at = whole[:-1][np.diff(whole) == 1] if n > 1 else whole
            if len(at):
                held.append(add_up(pack(ids, at, n), np.ones(len(at), np.uint64)))
                size += len(held[-1][0])
            if size > MOST_HELD:
                held = [add_up(*(np.concatenate(x) for x in zip(*held)))]
                size = len(held[0][0])
                if size > MOST_HELD // 2:
                    yield _filter_batch(*held[0], shard_bits)
                    held, size = [], 0
    if held:
        yield _filter_batch(*add_up(*(np.concatenate(x) for x in zip(*held))), shard_bits)


def _merge(table: pa.Table, n: int, least: int, shard_bits: int) -> pa.Table:
    """The frequent n-grams of one shard, and their marks."""
    shard = table["shard"][0].as_py()
    parts = [read_filter(shard, Filter(*(table[f][row].as_py() for f in Filter._fields)), n) for row in range(table.num_rows)]
    keys, counts = add_up(*(np.concatenate(x) for x in zip(*parts)))
    keys, counts = keys[counts >= least], counts[counts >= least]
    return pa.table({
        "shard": pa.array([shard], pa.int32()), "grams": pa.array([unpack(keys, n).tolist()], pa.list_(pa.list_(pa.int64()))),
        "counts": pa.array([counts.astype(np.int64)], pa.list_(pa.int64())), "marks": pa.array([Marks.of_shard(keys, shard, shard_bits)])})


def _number_words(coded: DataFrame, least: int, path: str) -> DataFrame:
    """``id, lang, word, f`` of all words that come ``least`` times in a language, numbered from 1."""
    spark = coded.sparkSession
    each = coded.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).select("lang", "w.words", "w.counts")
    frequent = each.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("f")).where(F.col("f") >= least)
    frequent.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.schema("lang string, word string, f long, row long").parquet(path)
    # A row number is a partition and a place in it; the running sum is over one row per partition.
    part, place = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    sizes = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return rows.withColumn("part", part).join(before, "part").select((F.col("before") + place + 1).alias("id"), "lang", "word", "f")


def _count_length(ids: DataFrame, n: int, least: int, marks: Broadcast | None, shard_bits: int) -> DataFrame:
    """The frequent n-grams of one length, a row per shard."""
    filters = ids.mapInArrow(lambda batches: _count(batches, n, marks and marks.value, shard_bits), FILTER)
    return filters.groupBy("shard").applyInArrow(lambda table: _merge(table, n, least, shard_bits), MERGED)


def count_phrases(docs: DataFrame, least: int, longest: int, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words found at least ``least`` times in a language.

    Returns ``gram, f`` with phrases as arrays of word ids, ``id, lang,
    word`` and ``lang, n``, the words of each language.  Tables are kept
    under ``path``.
    """
    spark, context = docs.sparkSession, docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    texts.mapInArrow(_code, CODED).withColumn("slice", F.monotonically_increasing_id()).write.parquet(f"{path}/coded")
    coded = spark.read.schema(f"{CODED}, slice long").parquet(f"{path}/coded")
    _number_words(coded, least, f"{path}/frequent").write.parquet(f"{path}/words")
    words = spark.read.schema("id long, lang string, word string, f long").parquet(f"{path}/words")
    own = coded.select("slice", "lang", F.posexplode("words").alias("place", "word"))
    known = (own.join(words, ["lang", "word"]).groupBy("slice")
                .agg(F.collect_list(F.struct("place", "id")).alias("w")).select("slice", "w.place", "w.id").toDF("slice", "places", "ids"))
    coded.select("slice", "codes").join(known, "slice").select("codes", "places", "ids").mapInArrow(_renumber, "ids binary").write.parquet(f"{path}/ids")
    ids = spark.read.schema("ids binary").parquet(f"{path}/ids")

    total = words.agg(F.sum("f")).first()[0] or 0
    shard_bits = min(max(math.ceil(math.log2(total / SHARD_SIZE + 1)), 3), QUOTIENT_BITS)
    marks, found = None, words.select(F.array("id").alias("gram"), "f")
    for n in range(2, longest + 1):
        _count_length(ids, n, least, marks, shard_bits).write.parquet(f"{path}/grams-{n}")
        merged = spark.read.schema(MERGED).parquet(f"{path}/grams-{n}")
        found = found.union(merged.select(F.explode(F.arrays_zip("grams", "counts")).alias("g")).select("g.grams", "g.counts"))
        if n < longest:  # 8 MB in all, whatever the input
            marks = context.broadcast(Marks.of_all({r.shard: bytes(r.marks) for r in merged.select("shard", "marks").toLocalIterator()}, shard_bits))
    found.write.parquet(f"{path}/phrases")
    return (spark.read.schema("gram array<long>, f long").parquet(f"{path}/phrases"), words,
            coded.groupBy("lang").agg(F.sum("n_words").alias("n")))


def find_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); null texts are empty,
    and repeated rows count each time.  Texts are cut into pieces at
    punctuation and line breaks, and a phrase lies within a piece.  Phrases
    of 2 to ``longest`` words that come ``least`` times are cut in two
    wherever they can be; the score, 1000 times the observed over the
    expected frequency, is that of the cut that explains the phrase best.
    A phrase that only ever comes within a longer one is left out.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its frequency),
    ``l`` and ``r`` (those of its parts), ``n`` (words of the language) and
    ``score``.
    """
    grams, words, totals = count_phrases(docs, least, longest, scratch_path(docs.sparkSession, "phrases"))
    phrases = grams.where(F.size("gram") > 1).withColumnRenamed("f", "a")
    size = F.size("gram")
    parts = phrases.where(size > 2).select(
        F.explode(F.array(F.slice("gram", F.lit(1), size - 1), F.slice("gram", F.lit(2), size - 1))).alias("gram"), "a").distinct()
    whole = phrases.join(parts, ["gram", "a"], "left_anti")

    cuts = whole.select("gram", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    left = grams.select(F.col("gram").alias("first"), F.col("f").alias("l"))
    right = grams.select(F.col("gram").alias("rest"), F.col("f").alias("r"))
    cuts = (cuts.withColumn("first", F.slice("gram", F.lit(1), F.col("k"))).join(left, "first")
                .withColumn("rest", F.slice("gram", F.col("k") + 1, size)).join(right, "rest"))
    of_lang = words.join(totals, "lang").select("id", "lang", "n")
    wide = lambda column: column.cast("decimal(19,0)")
    scored = (cuts.join(of_lang, F.col("gram")[0] == F.col("id"))
                  .withColumn("over", wide(F.col("a") * 1000) * wide(F.col("n"))).withColumn("under", wide(F.col("l")) * wide(F.col("r")))
                  .withColumn("score", F.expr("over div under")))
    best = (scored.groupBy("lang", "n", "gram", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
                  .select("lang", "n", "gram", "a", "cut.score", "cut.l", "cut.r"))

    # Phrases with equal figures are told apart by their words, which only the leading ones need.
    order = [F.desc("score"), F.desc("a")]
    leading = best.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top).drop("rank")
    named = (leading.select("*", F.posexplode("gram").alias("place", "id")).join(words.select("id", "word"), "id")
                    .groupBy("lang", "n", "gram", "a", "score", "l", "r").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("w"))
                    .withColumn("phrase", F.array_join("w.word", " ")))
    row = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long")
    return named.withColumn("rank", row).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
