"""Count what conversations share from their first turn on.

Conversations are sequences of turns.  They are sorted and cut into range
shards, and each shard becomes a ternary search tree over the numbers of its
turns, balanced by inserting the median sequence first.  One pass over its
nodes, children before parents, adds up members, leaves and savings.  Only
the first and the last sequence of a shard can go on in another, so only the
nodes on these two are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
#: Turns in a shard, at least one conversation.  A tree takes about 200 bytes a turn.
SHARD_TURNS = 200_000
RESULT = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string")
#: ``key`` and ``parent_key`` name a node in all shards, ``node`` and ``parent_node`` in its own.
NODE = RESULT + ", shard long, node int, parent_node int, key binary, parent_key binary, n_words long, ends binary"
_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
NODE_ARROW = pa.schema([(name, _ARROW[kind]) for name, kind in (column.split() for column in NODE.split(", "))])
MERGED = RESULT + ", places array<struct<shard long, node int>>"


class TurnTree:
    """A ternary search tree of turn sequences; node 0 is the root of all.

    ``low`` and ``high`` lead to siblings with a smaller or larger turn,
    ``down`` to the children.
    """

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.down = [-1], [0], [0], [0]
        self.parent, self.depth, self.n_words = [0], [0], [0]

    def _add(self, parent: int, turn: int, n_words: int) -> int:
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.down, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.n_words, n_words)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], n_words: list[int]) -> int:
        """Add a sequence; returns the node it ends in."""
        node = 0
        for turn, words in zip(turns, n_words):
            links, at = self.down, node
            while links[at]:
                at = links[at]
                if turn == self.turn[at]:
                    break
                links = self.low if turn < self.turn[at] else self.high
            else:
                links[at] = self._add(node, turn, words)
                at = links[at]
            node = at
        return node

    def path(self, node: int) -> list[int]:
        """The nodes below the root down to ``node``."""
        found = []
        while node:
            found.append(node)
            node = self.parent[node]
        return found[::-1]


def medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of each range before its halves."""
    ranges = deque([(0, n)])
    while ranges:
        low, high = ranges.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _joined(ids: list[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def _numbered(digests: pa.Array) -> list[int]:
    """Turns as numbers in the order of their digests."""
    coded = digests.dictionary_encode()
    rank = np.empty(len(coded.dictionary), np.int64)
    rank[pc.sort_indices(coded.dictionary).to_numpy()] = np.arange(len(rank))
    return rank[coded.indices.to_numpy()].tolist()


def shard_nodes(shard: int, rows: pa.Table) -> pa.RecordBatch:
    """All nodes of sorted conversations; those on the first and last sequence stay open."""
    conv_ids = rows["conv_id"].to_pylist()
    digests = pa.chunked_array([c.flatten() for c in rows["path"].chunks], pa.binary()).combine_chunks()
    turns, n_words = _numbered(digests), [n for c in rows["n_words"].chunks for n in c.flatten().to_pylist()]
    at = np.concatenate([[0], np.cumsum(pc.list_value_length(rows["path"]).to_numpy())]).tolist()
    starts = [i for i in range(len(conv_ids)) if not i or turns[at[i]:at[i + 1]] != turns[at[i - 1]:at[i]]]
    stops = [*starts[1:], len(conv_ids)]

    tree, end_of = TurnTree(), {}
    for k in medians(len(starts)):
        span = slice(at[starts[k]], at[starts[k] + 1])
        end_of[k] = tree.insert(turns[span], n_words[span])
    ends = {node: conv_ids[starts[k]:stops[k]] for k, node in end_of.items()}
    keys = {0: b""}
    for k in {0, len(starts) - 1}:
        chain = hashlib.sha256()
        for node, turn in zip(tree.path(end_of[k]), range(at[starts[k]], at[starts[k] + 1])):
            chain.update(digests[turn].as_py())
            keys[node] = chain.digest()

    everyone, parents = range(len(tree.turn)), tree.parent
    first = [ends[n][0] if n in ends else None for n in everyone]
    members = [len(ends.get(n, ())) for n in everyone]
    children, leaves, saved = ([0] * len(everyone) for _ in range(3))
    for node in reversed(everyone[1:]):  # children have larger numbers than their parent
        parent = parents[node]
        members[parent] += members[node]
        first[parent] = first[node] if first[parent] is None else min(first[parent], first[node])
        if node not in keys:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * tree.n_words[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]

    joined = [",".join(map(str, ends.get(n, ()))).encode() for n in everyone]
    opened = [n in keys for n in everyone]
    columns = {
        "conv_id": first, "depth": tree.depth, "parent_conv_id": [None if opened[p] else first[p] for p in parents],
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": [None if o else hashlib.sha256(j).hexdigest() for o, j in zip(opened, joined)],
        "shard": [shard] * len(everyone), "node": everyone, "parent_node": [p if opened[p] else None for p in parents],
        "key": [keys.get(n) for n in everyone], "parent_key": [keys[parents[n]] if n and opened[n] else None for n in everyone],
        "n_words": tree.n_words, "ends": [j if o else None for o, j in zip(opened, joined)]}
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in NODE_ARROW], schema=NODE_ARROW)


def _shards(batches: Iterator[pa.RecordBatch], most_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of shards of about ``most_turns`` turns, in the order of the rows."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch["path"]).to_numpy() + 1)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_turns - size, "right")))
            held.append(batch.slice(start, stop - start))
            size += ends[stop - 1] - before
            start = stop
            if size >= most_turns or start < batch.num_rows:
                yield shard_nodes(number, pa.Table.from_batches(held))
                number, held, size = number + 1, [], 0
    if held:
        yield shard_nodes(number, pa.Table.from_batches(held))


class _Merged:
    """One node put together from its shares in several shards."""

    def __init__(self, row: dict):
        self.depth, self.parent, self.n_words = row["depth"], row["parent_key"], row["n_words"]
        self.first, self.places, self.ends, self.any_end = row["conv_id"], [], hashlib.sha256(), False
        self.members = self.children = self.leaves = self.saved = 0

    def add(self, row: dict) -> None:
        self.places.append({"shard": row["shard"], "node": row["node"]})
        self.first = min(self.first, row["conv_id"])
        self.members += row["n_convs"]
        self.children += row["n_children"]
        self.leaves += row["n_leaves"]
        self.saved += row["saved_tokens"]
        if row["ends"]:  # shards come in order, so the ids of equal conversations do too
            self.ends.update(b"," + row["ends"] if self.any_end else row["ends"])
            self.any_end = True


def _merge_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the open nodes of all shards, given in the order of the shards."""
    nodes: dict[bytes, _Merged] = {}
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch[name][k].as_py() for name in batch.schema.names}
            nodes.setdefault(row["key"], _Merged(row)).add(row)
    ordered = sorted(nodes.values(), key=lambda n: -n.depth)
    for node in ordered:
        node.leaves = node.leaves if node.children else 1
        node.saved += (node.members - 1) * node.n_words
        if node.depth:
            parent = nodes[node.parent]
            parent.children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved
    for start in range(0, len(ordered), 10_000):
        part = ordered[start:start + 10_000]
        yield pa.RecordBatch.from_pydict({
            "conv_id": pa.array([n.first for n in part], pa.int64()), "depth": pa.array([n.depth for n in part], pa.int64()),
            "parent_conv_id": pa.array([nodes[n.parent].first if n.depth else None for n in part], pa.int64()),
            "n_convs": pa.array([n.members for n in part], pa.int64()), "n_children": pa.array([n.children for n in part], pa.int64()),
            "n_leaves": pa.array([n.leaves for n in part], pa.int64()), "saved_tokens": pa.array([n.saved for n in part], pa.int64()),
            "ends_sha256": pa.array([n.ends.hexdigest() for n in part], pa.string()),
            "places": pa.array([n.places for n in part], pa.list_(pa.struct([("shard", pa.int64()), ("node", pa.int32())])))})


def turn_digest(turn: Column) -> Column:
    """128 bits of SHA-256 that tell a turn's role and text from all others; null counts as empty."""
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    return F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row for every distinct beginning of conversations, the empty one too.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text`` in order; other columns are not read.  A null array
    has no turns, and rows without a conv_id are no conversations.  Rows that
    repeat a conv_id count as conversations of their own.

    ``shard_turns`` bounds a task's memory and changes no result.

    The members of a node are the conversations that begin with it.  Columns:
    ``conv_id``, the smallest member, which with ``depth``, the number of
    turns, names the node; ``parent_conv_id``; ``n_convs``, the members;
    ``n_children``; ``n_leaves``, the childless nodes under it, itself
    included; ``saved_tokens``, the words that are stored once instead of
    once per member, summed over the nodes under it and itself; and
    ``ends_sha256``, of the ascending ids of members that end here, joined
    by commas.

    A task holds a shard, and one conversation's digests at least.  The nodes
    merged in the last task are two sequences per shard.
    """
    spark, path = conversations.sparkSession, scratch_path(conversations.sparkSession, "turn-tries")
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    words = lambda turn: F.regexp_count(F.coalesce(turn["text"], F.lit("")), F.lit(WORD)).cast("long")
    (conversations.where("conv_id is not null")
        .select(F.col("conv_id").cast("long"), F.transform(turns, turn_digest).alias("path"), F.transform(turns, words).alias("n_words"))
        .write.parquet(f"{path}/sequences"))
    rows = spark.read.schema("conv_id long, path array<binary>, n_words array<long>").parquet(f"{path}/sequences")
    # The conv_id keeps very many equal conversations from being one range.
    order = ["path", "conv_id"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lambda batches: _shards(batches, shard_turns), NODE).write.parquet(f"{path}/nodes")
    nodes = spark.read.schema(NODE).parquet(f"{path}/nodes")
    opened = nodes.where("key is not null").repartition(1).sortWithinPartitions("shard", "node")
    opened.mapInArrow(_merge_open, MERGED).write.parquet(f"{path}/merged")
    merged = spark.read.schema(MERGED).parquet(f"{path}/merged")
    closed = nodes.where("key is null")
    places = merged.select(F.col("conv_id").alias("above"), F.explode("places").alias("place"))
    under = (closed.where("parent_node is not null")
                   .join(places, (F.col("shard") == F.col("place.shard")) & (F.col("parent_node") == F.col("place.node")))
                   .withColumn("parent_conv_id", F.col("above")))
    columns = merged.columns[:-1]
    return closed.where("parent_node is null").select(columns).union(under.select(columns)).union(merged.select(columns))
