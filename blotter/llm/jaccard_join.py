"""Link documents by the Jaccard similarity of their word shingles, exactly.

A prefix join: two sets can only be similar if they share one of their
rarest elements.  Work shrinks in steps, none of which loses a link:

1.  Equal sets are one set from here on.
2.  A set with more than a quarter of its shingles in no other document has
    no partner.  A part of the shingles, chosen by hash, shows this for most
    documents; all shingles of the rest show it for most of those.
3.  What remains is brought together where rare prefix shingles agree, in
    blocks of bounded size.  A region of similar sets larger than a block is
    compared as pairs of blocks.
4.  In a pair of blocks, sets with the same prefix and size form a group.
    Pairs of groups are filtered by prefix and size, then expanded, and their
    members verified.  Only as many links leave the task as connect the same
    sets, so a region of many copies never becomes its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.chunks import slices
from blotter.llm.word_hashes import hash_runs, hash_words, mix
from blotter.operators.components import connected_components
from blotter.session import scratch_path

SHINGLE = 5
#: Links need PART * intersection >= SHARE * union, in whole numbers.
SHARE, PART = 75, 100
#: Eighths of all shingles that the first look takes.
FIRST_LOOK = 3
BLOCK = 1000
#: Text that is hashed at once; that takes about 50 times as much memory.
SLICE_BYTES = 1_000_000


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  A text of fewer words
    has one shingle of all its words, and none without words."""
    words = hash_words(texts, lower=True)
    runs = hash_runs(words.hashes, SHINGLE)
    sets = []
    for start, stop in zip(words.at[:-1].tolist(), words.at[1:].tolist()):
        if stop - start >= SHINGLE:
            sets.append(np.unique(runs[start:stop - SHINGLE + 1]))
        else:
            sets.append(hash_runs(words.hashes[start:stop], stop - start) if stop > start else runs[:0])
    return sets


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    at = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), _signed(np.concatenate(arrays)))


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, most_bytes=SLICE_BYTES):
            sets = shingle_sets(part["text"])
            keys = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), _signed(keys)],
                                             ["doc_id", "n_shingles", "key"])


def _first_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, most_bytes=SLICE_BYTES):
            some = [s[s % np.uint64(8) < FIRST_LOOK] for s in shingle_sets(part["text"])]
            ids = np.repeat(part["doc_id"].to_numpy(), [len(s) for s in some])
            yield pa.RecordBatch.from_arrays([pa.array(ids), _signed(np.concatenate(some))], ["doc_id", "shingle"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, most_bytes=SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(shingle_sets(part["text"]))], ["doc_id", "shingles"])


def _with_partners(shingles: DataFrame, sizes: DataFrame) -> DataFrame:
    """``doc_id`` of the sets that do not have too many shingles of their own."""
    alone = (shingles.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("other"))
                     .where("doc_id = other").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_alone")))
    most = F.expr(f"n_shingles * {PART - SHARE} div {PART}")
    return (sizes.join(alone, "doc_id", "left").where(F.coalesce("n_alone", F.lit(0)) <= most)
                 .select("doc_id", "n_shingles"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def link_block(ids: np.ndarray, sets: list[np.ndarray], prefixes: list[np.ndarray], side: np.ndarray,
               across: bool) -> list[tuple[int, int]]:
    """Links that connect whatever is similar among the sets of one or two
    blocks; with ``across`` only links between the blocks count."""
    n = np.array([len(s) for s in sets])
    groups: dict[tuple, list[int]] = {}
    for i, prefix in enumerate(prefixes):
        groups.setdefault((len(sets[i]), prefix.tobytes()), []).append(i)
    members = list(groups.values())
    firsts = [m[0] for m in members]
    size = n[firsts]
    found = np.unique(np.concatenate(prefixes), return_inverse=True)[1]
    starts = np.cumsum([0, *map(len, prefixes)])
    coded = [found[starts[i]:starts[i + 1]] for i in firsts]
    holders: dict[int, list[int]] = {}
    for g, codes in enumerate(coded):
        for code in codes.tolist():
            holders.setdefault(code, []).append(g)
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    vocabulary, flat = np.unique(np.concatenate(sets), return_inverse=True)
    at = np.cumsum([0, *n])
    marked = np.zeros(len(vocabulary), bool)
    links = []
    for g, codes in enumerate(coded):
        near = np.unique(np.concatenate([holders[c] for c in codes.tolist()])) if len(codes) else np.array([g])
        near = near[(near >= g) & (PART * np.minimum(size[near], size[g]) >= SHARE * np.maximum(size[near], size[g]))]
        others = [j for h in near.tolist() for j in members[h]]
        for i in members[g]:
            own = root(i)
            rest = [j for j in others if j != i and root(j) != own and (not across or side[j] != side[i])]
            if not rest:
                continue
            marked[flat[at[i]:at[i + 1]]] = True
            rest = np.array(rest)
            places = np.concatenate([flat[at[j]:at[j + 1]] for j in rest])
            both = np.add.reduceat(marked[places].astype(np.int64), np.cumsum(n[rest]) - n[rest])
            marked[flat[at[i]:at[i + 1]]] = False
            for j in rest[PART * both >= SHARE * (n[i] + n[rest] - both)].tolist():
                if root(j) != root(i):
                    parent[root(j)] = root(i)
                    links.append((int(ids[i]), int(ids[j])))
    return links


def _link_blocks(block: pd.DataFrame) -> pd.DataFrame:
    """One or two blocks; sets of a region that fits one block are all on side 0."""
    sets = [np.asarray(s, np.int64) for s in block["shingles"]]
    prefixes = [np.sort(np.asarray(p, np.int64)) for p in block["prefix"]]
    across = bool(block["across"].iloc[0])
    links = link_block(block["doc_id"].to_numpy(), sets, prefixes, block["side"].to_numpy(), across)
    return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")


def link_similar(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable over links.

    Two documents link when their shingle sets have a Jaccard similarity of
    0.75 or more.  Letters A-Z count as a-z.  A text without words has no
    shingles and links with nothing.  A row without a doc_id links with
    nothing and has no component.  Rows may repeat, but a doc_id must not
    stand for several texts.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    heads = _stored(texts.mapInArrow(_heads, "doc_id long, n_shingles long, key long"), "shingle-heads")
    named = heads.where("doc_id is not null and n_shingles > 0")
    firsts = _stored(named.groupBy("key", "n_shingles").agg(F.min("doc_id").alias("first")), "first-of-set")

    known = texts.where("doc_id is not null")
    sizes = firsts.select(F.col("first").alias("doc_id"), "n_shingles")
    looked = known.mapInArrow(_first_look, "doc_id long, shingle long")
    likely = _stored(_with_partners(looked, sizes), "likely-partners")
    chosen = known.join(likely.select("doc_id"), "doc_id", "left_semi")
    sets = _stored(chosen.mapInArrow(_whole_sets, "doc_id long, shingles array<long>"), "shingle-sets").where("size(shingles) > 0")
    shingles = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    left = _stored(_with_partners(shingles, likely), "partners")

    # The rarest quarter of a set, and one more.  What no other set has comes first and needs no row.
    rows = shingles.join(left, "doc_id")
    shared = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_sets")).where("n_sets > 1")
    ranked = (rows.join(shared, "shingle").groupBy("doc_id", "n_shingles")
                  .agg(F.sort_array(F.collect_list(F.struct("n_sets", "shingle"))).alias("shared")))
    places = F.expr(f"cast(n_shingles * {PART - SHARE} div {PART} + 1 - (n_shingles - size(shared)) as int)")
    prefixes = _stored(ranked.withColumn("prefix", F.slice("shared.shingle", 1, F.greatest(places, F.lit(0))))
                             .where("size(prefix) > 0").select("doc_id", "prefix"), "prefixes")

    # Sets that may be similar share a region.
    at = prefixes.select("doc_id", F.explode("prefix").alias("shingle"))
    pivots = at.groupBy("shingle").agg(F.min("doc_id").alias("dst"))
    edges = at.join(pivots, "shingle").where("doc_id <> dst").select(F.col("doc_id").alias("src"), "dst").distinct()
    regions = _stored(connected_components(prefixes.select(F.col("doc_id").alias("node")), edges), "regions")
    region_sizes = regions.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bundles = regions.count() // BLOCK + 1
    n_blocks = F.expr(f"cast((n + {BLOCK - 1}) div {BLOCK} as int)")
    placed = (regions.join(region_sizes, "component").withColumn("blocks", n_blocks)
                     .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
                     .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    # Small regions are bundled, so that a task has about a block of sets.
    region = F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("component"), F.lit(bundles))).otherwise(F.col("component"))
    placed = placed.select(F.col("node").alias("doc_id"), region.alias("region"), F.least("own", "other").alias("low"),
                           F.greatest("own", "other").alias("high"), F.col("own").alias("side"),
                           (F.col("own") != F.col("other")).alias("across"))
    members = placed.join(prefixes, "doc_id").join(sets, "doc_id")
    links = _stored(members.groupBy("region", "low", "high").applyInPandas(_link_blocks, "src long, dst long"), "links")
    components = connected_components(links.select(F.col("src").alias("node")).union(links.select("dst")), links)

    labels = (firsts.join(components, F.col("first") == F.col("node"), "left")
                    .select("key", "n_shingles", F.coalesce("component", "first").alias("component_id")))
    return (heads.join(_stored(labels, "labels"), ["key", "n_shingles"], "left")
                 .select("doc_id", "n_shingles",
                         F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Drop all but the smallest doc_id of each component, with all columns."""
    dropped = link_similar(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
