"""Which beginnings conversations share, as a tree of their turns.

Conversations are sorted by their turns' digests and dealt to shards by range.
Each shard numbers its turns in a dictionary and inserts its conversations into
ternary search trees, the middle one first, then the middles of both halves, so
that the trees stay balanced.  A pass from the last node to the first gathers
what lies below each.

Only nodes on a shard's first or last path can go on in other shards.  These
boundary nodes are merged by their keys.  What one of them adds to those above it
is counted on one path that it lies on, by running sums along the paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tessera.llm.documents import scratch

#: Turns in a shard, on average.
SHARD_TURNS = 200_000
#: Bytes of a turn's or a path's digest.
KEY = 16
WORD = r"[^\x20\x09-\x0D]+"

NODES = pa.schema({
    "shard": pa.int32(), "is_open": pa.bool_(), "on_first": pa.bool_(), "on_last": pa.bool_(), "key": pa.binary(), "parent_key": pa.binary(),
    "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(),
    "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "words": pa.int64(), "ends": pa.string()})


class SearchTree:
    """Ternary search trees over turn numbers: siblings form a binary tree, and each has the trees of what follows it.

    Node 0 is the beginning that all share.  Nodes come after those above them.
    """

    def __init__(self):
        self.turn, self.lower, self.higher, self.below = [-1], [0], [0], [0]
        self.parent, self.depth, self.words, self.count, self.least = [0], [0], [0], [0], [None]

    def _add(self, turn: int, parent: int, words: int) -> int:
        for column, value in ((self.turn, turn), (self.lower, 0), (self.higher, 0), (self.below, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.words, words), (self.count, 0), (self.least, None)):
            column.append(value)
        return len(self.turn) - 1

    def _count(self, node: int, members: int, least: int) -> None:
        self.count[node] += members
        if self.least[node] is None or least < self.least[node]:
            self.least[node] = least

    def insert(self, turns: list[int], words: list[int], members: int, least: int) -> int:
        """Add a sequence of turns that so many members have, the ``least`` among them, and return its last node."""
        node = 0
        self._count(0, members, least)
        for turn, size in zip(turns, words):
            branch, at, owner = self.below, self.below[node], node
            while at and self.turn[at] != turn:
                branch, owner = (self.lower if turn < self.turn[at] else self.higher), at
                at = branch[at]
            if not at:
                at = branch[owner] = self._add(turn, node, size)
            node = at
            self._count(node, members, least)
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the shared beginning to this one."""
        found = [node]
        while node:
            node = self.parent[node]
            found.append(node)
        return found[::-1]


def _middles(size: int) -> Iterator[int]:
    """All numbers below ``size``, the middle one first, then those of both halves."""
    parts = [(0, size)]
    while parts:
        start, end = parts.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            parts += [(middle + 1, end), (start, middle)]


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard's conversations, which come sorted by path and id."""
    shard = TaskContext.get().partitionId()
    rows = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", "words")))]
    if not rows:
        return
    starts = [i for i, row in enumerate(rows) if not i or row[0] != rows[i - 1][0]]
    ends = [*starts[1:], len(rows)]
    split = [[path[i:i + KEY] for i in range(0, len(path), KEY)] for path in (rows[i][0] for i in starts)]
    number = {key: i for i, key in enumerate(sorted({key for keys in split for key in keys}))}
    tree, last = SearchTree(), [0] * len(starts)
    for i in _middles(len(starts)):
        _, least, words = rows[starts[i]]
        last[i] = tree.insert([number[key] for key in split[i]], words, ends[i] - starts[i], least)
    members = {node: ",".join([str(row[1]) for row in rows[a:b]]) for node, a, b in zip(last, starts, ends)}

    keys: dict[int, bytes] = {}  # of nodes that may go on in other shards
    on_first, on_last = set(tree.path(last[0])), set(tree.path(last[-1]))
    for i in (0, -1):
        digest = hashlib.sha256()
        for node, key in zip(tree.path(last[i]), [b"", *split[i]]):
            digest.update(key)
            keys[node] = digest.digest()[:KEY]

    size = len(tree.turn)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        if node not in keys:  # boundary nodes add to those above them once they are merged
            leaves[node] = leaves[node] or 1
            saved[node] += (tree.count[node] - 1) * tree.words[node]
            above = tree.parent[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    for start in range(0, size, 10_000):
        part = range(start, min(size, start + 10_000))
        parent = [tree.parent[i] if i else None for i in part]
        yield pa.RecordBatch.from_pydict({
            "shard": [shard] * len(part), "is_open": [i in keys for i in part], "on_first": [i in on_first for i in part], "on_last": [i in on_last for i in part],
            "key": [keys.get(i) for i in part], "parent_key": [keys.get(p) for p in parent],
            "conv_id": [tree.least[i] for i in part], "depth": [tree.depth[i] for i in part],
            "parent_conv_id": [None if p is None or p in keys else tree.least[p] for p in parent],
            "n_convs": [tree.count[i] for i in part], "n_children": [children[i] for i in part], "n_leaves": [leaves[i] for i in part],
            "saved_tokens": [saved[i] for i in part], "words": [tree.words[i] for i in part],
            "ends": [members.get(i) if i in keys else hashlib.sha256(members.get(i, "").encode()).hexdigest() for i in part],
        }, NODES)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key's lists of ids, which come sorted, so that no list has to be held whole."""
    key, digest = None, None
    for batch in batches:
        done = []
        for own, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if own == key:
                digest.update(b",")
            else:
                done += [(key, digest.hexdigest())] if key else []
                key, digest = own, hashlib.sha256()
            digest.update(ends.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.binary()), "ends": pa.array([d for _, d in done], pa.string())})
    if key:
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends": pa.array([digest.hexdigest()], pa.string())})


def _merged(boundary: DataFrame) -> DataFrame:
    """One row for each boundary node, with what all shards hold of it and below it."""
    path = F.when(F.col("on_first"), F.struct("shard", F.lit(0).alias("side"))).otherwise(F.struct("shard", F.lit(1).alias("side")))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    one = boundary.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                      F.first("words").alias("words"), F.min(path).alias("counted_on"), *sums)
    below = one.where("parent_key IS NOT NULL").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    own = (one.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
           .withColumn("n_leaves", F.col("n_leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0))
           .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")))
    sides = F.array(F.when(F.col("on_first"), 0), F.when(F.col("on_last"), 1))
    paths = boundary.select("key", "shard", F.explode(F.array_compact(sides)).alias("side"))
    upwards = Window.partitionBy("shard", "side").orderBy(F.desc("depth"))
    here = F.col("counted_on") == F.struct("shard", "side")
    totals = (paths.join(own.select("key", "depth", "counted_on", "n_leaves", "saved_tokens"), "key")
              .select("key", *[F.sum(F.when(here, F.col(c)).otherwise(0)).over(upwards).alias(c) for c in ("n_leaves", "saved_tokens")])
              .groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    ends = (boundary.where("ends IS NOT NULL").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
            .select("key", "ends").mapInArrow(_end_digests, "key binary, ends string"))
    above = one.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (own.drop("n_leaves", "saved_tokens").join(totals, "key").join(ends, "key", "left").join(above, "parent_key", "left")
            .withColumn("ends", F.coalesce("ends", F.sha2(F.lit(""), 256))))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct beginnings of conversations, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` lists the ``conv_id`` of those that may have no turns.  A
    beginning of ``depth`` turns has ``n_convs`` members, and ``conv_id`` is the least
    of them; ``parent_conv_id`` is that of the beginning without its last turn.
    ``n_children`` counts those one turn longer, ``n_leaves`` the ends of branches
    from here on.  ``saved_tokens`` is how many words need not be read again from
    here on if shared turns are read once.  ``ends_sha256`` is the digest of the ids,
    in order, of members that end here.

    Turns stand in order of ``turn``, null first, then of their digests; repeated
    rows are turns of their own.  A null role or text counts as empty, and rows
    without ``conv_id`` belong to no conversation.  Without conversations there are
    no rows.  Of a conversation, a task holds 16 bytes for each turn, of texts nothing.
    """
    store = scratch(turns.sparkSession, "trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * KEY)
    entry = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").cast("long").alias("turn"), key.alias("key"),
                     F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    entries = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), entry.alias("entry"))
    if conversations is not None:
        entries = entries.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"),
                                                                                        F.lit(None).cast(entries.schema["entry"].dataType).alias("entry")))
    paths = store.save(entries.groupBy("conv_id").agg(F.array_sort(F.collect_list("entry")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.words").alias("words")), "paths")
    shards = max(1, -(-(paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0) // SHARD_TURNS))
    dealt = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")

    nodes = store.save(dealt.mapInArrow(_shard_nodes, from_arrow_schema(NODES)), "nodes")
    boundary = nodes.where("is_open")
    merged = store.save(_merged(boundary), "boundary")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256")]
    # The least member of a boundary node is known only now; each shard takes those of its own paths.
    known = boundary.select("shard", "key").join(merged.select("key", F.col("conv_id").alias("above")), "key")
    inner = nodes.where("NOT is_open")
    below = (inner.where("parent_key IS NOT NULL").join(known.withColumnRenamed("key", "parent_key"), ["shard", "parent_key"])
             .withColumn("parent_conv_id", F.col("above")))
    return merged.select(*columns).unionByName(below.select(*columns)).unionByName(inner.where("parent_key IS NULL").select(*columns))
