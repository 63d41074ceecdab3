"""The trie of conversations: how many share each sequence of first turns, and what sharing saves.

Conversations are reduced to sequences of turn keys, and equal sequences to one path.  The
paths are dealt into shards by their order, so that a shard holds neighbouring branches.  In
a shard every turn gets a dense id, and the trie is packed into a double array: a node's
child for turn ``t`` lies at ``BASE[node] + t``, and ``CHECK`` names its parent.  All paths walk
it together, turn by turn, and leave their counts at the nodes they pass.

Only the upper nodes that two neighbouring shards share need merging.  Their counts add up;
what both shards counted once too often lies on the common beginning of one shard's last
path and the next one's first, and is taken off there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import written
from basketry.sources.tables import read_table

SHARD_PATHS = 50_000
SHARED_TURNS, GROUP = 9, 5
NOTHING = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """A trie over dense ids from 1, grown level by level; node 0 is the root."""

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0
        self.free = 1  # no slot before it is free
        self.end = 1  # no slot from it on is taken

    def _grow(self, size: int) -> None:
        if size > len(self.base):
            more = max(size, 2 * len(self.base)) - len(self.base)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def add(self, node: int, turns: np.ndarray) -> None:
        """Give a node without children a child for each of the sorted ``turns``."""
        slot = self.free
        if len(turns) > 1:
            for slot in range(self.free, min(self.end, self.free + 64)):  # a few tries to fill gaps, then the end
                at = turns + (slot - turns[0])
                if at[-1] < len(self.check) and (self.check[at] < 0).all():
                    break
            else:
                slot = self.end
        at = turns + (slot - turns[0])
        self._grow(int(at[-1]) + 2)
        self.base[node] = slot - turns[0]
        self.check[at] = node
        self.end = max(self.end, int(at[-1]) + 1)
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` for ``turns``, -1 where there is none."""
        at = self.base[nodes] + turns
        inside = (at > 0) & (at < len(self.check))
        return np.where(inside & (self.check[np.where(inside, at, 0)] == nodes), at, -1)


def packed_trie(turns: np.ndarray, sizes: np.ndarray) -> tuple[DoubleArray, list[np.ndarray]]:
    """The trie of paths given as one array of dense ids, and each level's nodes in the order of the paths that reach them."""
    trie = DoubleArray()
    starts = np.cumsum(sizes) - sizes
    levels = [np.zeros(len(sizes), np.int64)]
    active = np.arange(len(sizes))
    nodes = levels[0]
    depth = 0
    while True:
        going = sizes[active] > depth
        active, nodes = active[going], nodes[going]
        if not len(active):
            return trie, levels
        here = turns[starts[active] + depth]
        pairs = np.unique(np.stack([nodes, here]), axis=1)
        cuts = np.flatnonzero(np.diff(pairs[0], prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], pairs.shape[1])):
            trie.add(int(pairs[0, a]), pairs[1, a:b])
        nodes = trie.step(nodes, here)
        levels.append(nodes)
        depth += 1


_NODE = "key binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends string, edge boolean"
_SHARD = f"{_NODE}, shard int, first array<binary>, last array<binary>, last_bytes array<long>"


def chain(parent: bytes, turn: bytes) -> bytes:
    """The key of a node from its parent's and its own turn's."""
    return hashlib.md5(parent + turn).digest()


def _nodes_of(paths: pa.Table) -> dict[str, list]:
    """All nodes of one shard's paths with what this shard knows of them, upper nodes first."""
    keys = paths.column("turns").to_pylist()
    lengths = np.array([len(k) for k in keys], np.int64)
    order = sorted(range(len(keys)), key=keys.__getitem__)
    flat = [t for k in keys for t in k]
    dense: dict[bytes, int] = {}
    for i in order:  # siblings get neighbouring ids, which packs them tightly
        for t in keys[i]:
            dense.setdefault(t, len(dense) + 1)
    trie, levels = packed_trie(np.fromiter(map(dense.__getitem__, flat), np.int64, len(flat)), lengths)
    size = trie.end
    starts = np.cumsum(lengths) - lengths
    n = paths.column("n_convs").to_numpy()
    least = paths.column("conv_id").to_numpy()
    turn_bytes = np.array([b for row in paths.column("bytes").to_pylist() for b in row], np.int64)
    count, first, depth, text = (np.zeros(size, np.int64) for _ in range(4))
    first += np.iinfo(np.int64).max
    example = np.zeros(size, np.int64)
    active = np.arange(len(keys))
    ends: dict[int, str] = {}
    for level, nodes in enumerate(levels):  # every path walks the trie and leaves its counts
        if level:
            active = active[lengths[active] >= level]
            text[nodes] = turn_bytes[starts[active] + level - 1]
        depth[nodes], example[nodes] = level, active
        np.add.at(count, nodes, n[active])
        np.minimum.at(first, nodes, least[active])
        done = lengths[active] == level
        ends.update(zip(nodes[done].tolist(), (paths.column("ends")[int(i)].as_py() for i in active[done])))
    used = np.flatnonzero(count)
    used = used[np.argsort(depth[used], kind="stable")]
    parent = trie.check[:size].copy()
    children, leaves, saved = np.zeros(size, np.int64), np.zeros(size, np.int64), (count - 1) * text
    np.add.at(children, parent[used[1:]], 1)
    leaves[used] = children[used] == 0
    cuts = np.flatnonzero(np.diff(depth[used], prepend=-1))
    for a, b in reversed(list(zip(cuts[1:], np.append(cuts[2:], len(used))))):  # from the deepest level up
        for total in (leaves, saved):
            np.add.at(total, parent[used[a:b]], total[used[a:b]])
    edge = np.zeros(size, bool)
    for i in (order[0], order[-1]):
        for level in range(lengths[i] + 1):
            edge[levels[level][np.searchsorted(np.flatnonzero(lengths >= level), i)]] = True
    names = {0: b""}
    for node in used[1:].tolist():
        names[node] = chain(names[int(parent[node])], keys[example[node]][depth[node] - 1])
    listed = used.tolist()
    above = [None if not node else int(parent[node]) for node in listed]
    return {
        "key": [names[x] for x in listed], "parent": [None if p is None else names[p] for p in above], "depth": depth[used].tolist(),
        "conv_id": first[used].tolist(), "parent_conv_id": [None if p is None else int(first[p]) for p in above], "n_convs": count[used].tolist(),
        "n_children": children[used].tolist(), "n_leaves": leaves[used].tolist(), "saved": saved[used].tolist(), "ends": [ends.get(x) for x in listed],
        "edge": edge[used].tolist(), "first": keys[order[0]], "last": keys[order[-1]], "last_bytes": paths.column("bytes")[order[-1]].as_py(),
    }


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a partition's trie, its first and last path beside the root."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    paths = pa.Table.from_batches(held)
    found = _nodes_of(paths)
    size = len(found["key"])
    beside = {
        "shard": [TaskContext.get().partitionId()] + [None] * (size - 1), "first": [found.pop("first")] + [None] * (size - 1),
        "last": [found.pop("last")] + [None] * (size - 1), "last_bytes": [found.pop("last_bytes")] + [None] * (size - 1),
    }
    kinds = {
        "key": pa.binary(), "parent": pa.binary(), "ends": pa.string(), "edge": pa.bool_(), "shard": pa.int32(),
        "first": pa.list_(pa.binary()), "last": pa.list_(pa.binary()), "last_bytes": pa.list_(pa.int64()),
    }
    columns = found | beside
    yield from pa.table({name: pa.array(values, kinds.get(name, pa.int64())) for name, values in columns.items()}).to_batches(10_000)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each two neighbouring shards, what their counts of the nodes they share have too much or too little in sum."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["before"] is None:
                continue
            shared = 0
            while shared < min(len(row["before"]), len(row["first"])) and row["before"][shared] == row["first"][shared]:
                shared += 1
            extended = len(row["before"]) == shared  # a leaf to the shard before, though it goes on in this one
            key, keys = b"", [b""]
            for turn in row["first"][:shared]:
                key = chain(key, turn)
                keys.append(key)
            saved = np.cumsum([0, *row["before_bytes"][:shared]][::-1])[::-1].tolist()
            rows += [(k, -(i < shared), -int(extended), saved[i]) for i, k in enumerate(keys)]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int64()))], ["key", "n_children", "n_leaves", "saved"]
        )


def sequences(conversations: DataFrame, spark: SparkSession) -> DataFrame:
    """``conv_id`` with the keys of its turns in order and the size of their texts, after each is given the beginning it shares.

    Conversations go in groups of ``GROUP`` by id.  All of a group begin with turns of its first: as many as a hash of
    their own id says, followed by their own turns from there on.
    """
    empty = F.lit("")
    said = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    turns = written(spark, said.select(
        "conv_id", F.row_number().over(order).alias("place"), F.unhex(F.md5(whole)).alias("key"), F.octet_length("text").cast("long").alias("bytes")
    ), "conversation-turns")
    shared: Column = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(SHARED_TURNS))
    members = turns.select("conv_id").distinct().select("conv_id", shared.alias("shared"), (F.col("conv_id") - F.col("conv_id") % GROUP).alias("head"))
    heads = turns.where((F.col("conv_id") % GROUP == 0) & (F.col("place") < SHARED_TURNS)).withColumnRenamed("conv_id", "head")
    begun = members.join(heads, "head").where("place <= shared").select("conv_id", "place", "key", "bytes")
    own = turns.where(F.col("place") > shared)
    none = members.select("conv_id", F.lit(None).cast("int"), F.lit(None).cast("binary"), F.lit(None).cast("long"))
    turn = F.when(F.col("place").isNotNull(), F.struct("place", "key", "bytes"))
    rebuilt = own.union(begun).union(none).groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("said"))
    return rebuilt.select("conv_id", F.col("said.key").alias("turns"), F.col("said.bytes").alias("bytes"))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, smallest and hash of the ids of each path; rows come sorted by path and id, and are never held together."""
    path, n, first, digest = None, 0, 0, hashlib.sha256()
    row = lambda: pa.RecordBatch.from_pydict({"path": [path], "n_convs": [n], "conv_id": [first], "ends": [digest.hexdigest()]})
    for batch in batches:
        paths, ids = batch.column("path").to_pylist(), batch.column("conv_id").to_numpy()
        cuts = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]]
        for a, b in zip(cuts, [*cuts[1:], len(paths)]):
            if paths[a] != path:
                if n:
                    yield row()
                path, n, first, digest = paths[a], 0, int(ids[a]), hashlib.sha256()
            digest.update((("," if n else "") + ",".join(map(str, ids[a:b].tolist()))).encode())
            n += b - a
    if n:
        yield row()


def prefix_nodes(spark: SparkSession, conversations: DataFrame, shard_paths: int = SHARD_PATHS) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations that :func:`sequences` gives.

    Returns ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` and ``ends_sha256``.  Turns go by number, those without one first, and equal numbers
    by role and text; each row is a turn, repeated ones too.  A null role or text is empty.  Rows without a ``conv_id``
    are left out.  An empty table has no nodes.
    """
    whole = written(spark, sequences(conversations, spark).withColumn("path", F.unhex(F.md5(F.array_join(F.transform("turns", F.hex), "")))), "conversation-paths")
    ended = whole.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        _ends, "path binary, n_convs long, conv_id long, ends string"
    )
    paths = written(spark, whole.groupBy("path").agg(F.first("turns").alias("turns"), F.first("bytes").alias("bytes")).join(ended, "path"), "distinct-paths")
    shards = max(1, -(-paths.count() // shard_paths))
    found = written(spark, paths.repartitionByRange(shards, "turns").mapInArrow(_shards, _SHARD), "trie-nodes")
    by_shard = Window.orderBy("shard")  # one row per shard
    borders = found.where("shard is not null").select(
        "first", F.lag("last").over(by_shard).alias("before"), F.lag("last_bytes").over(by_shard).alias("before_bytes")
    )
    twice = borders.mapInArrow(_counted_twice, "key binary, n_children long, n_leaves long, saved long")
    nodes = found.drop("shard", "first", "last", "last_bytes")
    merged = written(spark, nodes.where("edge").unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")), F.max("ends").alias("ends"),
    ), "shared-nodes")
    upper = merged.select(F.col("key").alias("parent"), F.col("conv_id").alias("upper_id"))
    both = nodes.where("not edge").drop("edge").unionByName(merged, allowMissingColumns=True)
    return both.join(upper, "parent", "left").select(
        "conv_id", "depth", F.coalesce("upper_id", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256"),
    )


def conversation_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shared beginning of the conversations, with what shares it."""
    return prefix_nodes(spark, read_table(spark, tables_dir, "conversations"))
