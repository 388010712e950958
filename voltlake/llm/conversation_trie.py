"""Tree of all conversations, in which those that begin alike share their first turns.

A node stands for a sequence of first turns (role and text).  The tree tells
how many conversations go through each node and how much text is saved when
shared beginnings are processed once, as prompt caches and tree-shaped
training batches do.

Conversations are sorted by their turns, so that all below a node lie side by
side, and cut into shards of bounded size.  Each shard packs its part of the
tree into a double array (``BASE`` and ``CHECK``) over dense turn numbers and
walks all its conversations down that array together.  Only nodes on the way
to a shard's first or last conversation can go on in another shard.  There are
few of them; their totals are merged by Spark.

A task holds one shard and the turns' digests, 20 bytes a turn, but no text.
Its memory also follows the longest single conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.tables import written

# Bytes of a turn in a path: 16 of its digest and 4 with its number of words.
DIGEST, RECORD = 16, 20

# Turns and conversations that one shard holds, about 300 MB of a task's memory.
SHARD_SIZE = 1_000_000

NODE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
PARTS = ("key binary, parent_key binary, trail string, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, words bigint, ends_sha256 string, first_end bigint, ends string")


class DoubleArray:
    """A tree of numbered turns in two arrays.

    From state ``s``, turn ``c`` leads to slot ``base[s] + c`` if ``check``
    holds ``s`` there, and nowhere otherwise.  State 0 is the root.
    """

    FREE = -1

    def __init__(self, size: int = 1024):
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, self.FREE, np.int64)
        self.check[0] = 0
        self.low = self.top = 1

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, self.FREE, np.int64)])

    def _open_slots(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        found, seen, at = [], 0, self.low
        while seen < count:
            stop = at + max(1024, 2 * count)
            self._reach(stop)
            found.append(at + np.flatnonzero(self.check[at:stop] == self.FREE))
            seen, at = seen + len(found[-1]), stop
        slots = np.concatenate(found)[:count]
        self.low = int(slots[0])
        return slots

    def _fit(self, turns: np.ndarray) -> int:
        """A base from which all of the turns lead to free slots."""
        least, width = int(turns.min()), int(turns.max() - turns.min()) + 1
        tried = self._open_slots(32)
        self._reach(max(int(tried[-1]), self.top) + width)
        fits = np.flatnonzero((self.check[tried[:, None] + (turns - least)] == self.FREE).all(axis=1))
        slot = int(tried[fits[0]]) if len(fits) else self.top
        self.top = max(self.top, slot + width)
        return slot - least

    def add(self, states: np.ndarray, turns: np.ndarray) -> None:
        """Give each state its different next turns; those of one state stand together."""
        first = np.flatnonzero(np.r_[True, states[1:] != states[:-1]])
        count = np.diff(np.r_[first, len(states)])
        forks = np.flatnonzero(count > 1)
        for i in forks[np.argsort(-count[forks], kind="stable")]:
            state, own = states[first[i]], turns[first[i]:first[i] + count[i]]
            self.base[state] = self._fit(own)
            self.check[self.base[state] + own] = state
        single = first[count == 1]
        if len(single):
            slots = self._open_slots(len(single))
            self.base[states[single]] = slots - turns[single]
            self.check[slots] = states[single]
            self.top = max(self.top, int(slots[-1]) + 1)

    def step(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The states that the turns lead to, -1 where there is none."""
        slots = self.base[states] + turns
        inside = (slots > 0) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == states), slots, -1)


class Shard:
    """The part of the tree below sorted conversations, with totals per node.

    Nodes are numbered by depth; node 0 is the root.
    """

    def __init__(self, convs: np.ndarray, lengths: np.ndarray, records: np.ndarray):
        self.convs, self.lengths, self.records = convs, lengths, records
        self.starts = np.cumsum(lengths) - lengths
        self._grow(self._turn_numbers())
        self._sum_up()

    def _turn_numbers(self) -> np.ndarray:
        """Dense numbers of equal turns, in order of depth, so that siblings get close ones."""
        depth = np.arange(len(self.records)) - np.repeat(self.starts, self.lengths)
        order = np.argsort(depth, kind="stable")
        digests = np.ascontiguousarray(self.records[order, :DIGEST])
        column = pa.FixedSizeBinaryArray.from_buffers(pa.binary(DIGEST), len(order), [None, pa.py_buffer(digests)])
        numbers = np.empty(len(order), np.int64)
        numbers[order] = column.dictionary_encode().indices.to_numpy()
        return numbers

    def _grow(self, turns: np.ndarray) -> None:
        words = np.ascontiguousarray(self.records[:, DIGEST:]).view(">u4").ravel().astype(np.int64)
        tree, state, alive = DoubleArray(), np.zeros(len(self.convs), np.int64), np.arange(len(self.convs))
        slots, parents = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        least, members, texts = [self.convs.min(keepdims=True)], [np.array([len(self.convs)])], [np.zeros(1, np.int64)]
        depth = 0
        while len(alive := alive[self.lengths[alive] > depth]):
            before, at = state[alive], self.starts[alive] + depth
            turn = turns[at]
            heads = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (turn[1:] != turn[:-1])])
            tree.add(before[heads], turn[heads])
            state[alive] = tree.step(before, turn)
            slots.append(state[alive[heads]])
            parents.append(before[heads])
            least.append(np.minimum.reduceat(self.convs[alive], heads))
            members.append(np.diff(np.r_[heads, len(alive)]))
            texts.append(words[at[heads]])
            depth += 1
        self.levels = np.cumsum([0] + [len(level) for level in slots])
        node_of = np.zeros(len(tree.check), np.int64)
        node_of[np.concatenate(slots)] = np.arange(self.levels[-1])
        self.parent = node_of[np.concatenate(parents)]
        self.end = node_of[state]
        self.depth = np.repeat(np.arange(len(slots)), np.diff(self.levels))
        self.least, self.members, self.words = map(np.concatenate, (least, members, texts))

    def way(self, row: int) -> list[int]:
        """Nodes from the root to the end of a conversation."""
        nodes = [int(self.end[row])]
        while nodes[-1]:
            nodes.append(int(self.parent[nodes[-1]]))
        return nodes[::-1]

    def _sum_up(self) -> None:
        """Totals of each node's subtree; an open node counts only what can't go on elsewhere."""
        self.ways = [self.way(0), self.way(-1)]
        self.open = np.zeros(len(self.parent), bool)
        self.open[self.ways[0] + self.ways[1]] = True
        closed = np.flatnonzero(~self.open)
        self.children = np.bincount(self.parent[closed], minlength=len(self.parent))
        self.leaves = np.where(self.open | (self.children > 0), 0, 1)
        self.saved = np.where(self.open, 0, (self.members - 1) * self.words)
        for depth in range(len(self.levels) - 2, 0, -1):
            level = np.arange(self.levels[depth], self.levels[depth + 1])
            level = level[~self.open[level]]
            np.add.at(self.leaves, self.parent[level], self.leaves[level])
            np.add.at(self.saved, self.parent[level], self.saved[level])

    def endings(self) -> dict[int, tuple[int, str]]:
        """For each node at which conversations end, the first of them and the list of all."""
        first = np.flatnonzero(np.r_[True, self.end[1:] != self.end[:-1]])
        stops = np.r_[first[1:], len(self.end)]
        return {int(self.end[a]): (int(self.convs[a]), ",".join(map(str, self.convs[a:b].tolist()))) for a, b in zip(first, stops)}


EMPTY = hashlib.sha256().hexdigest()
_SCHEMA = pa.schema([(name, {"binary": pa.binary(), "string": pa.string(), "bigint": pa.int64()}[kind])
                     for name, kind in (column.split() for column in PARTS.split(", "))])


def _batch(**columns: object) -> pa.RecordBatch:
    rows = len(columns["conv_id"])
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _SCHEMA],
                                      schema=_SCHEMA)


def _closed_nodes(shard: Shard, keys: dict[int, bytes], ends: dict[int, tuple[int, str]]) -> pa.RecordBatch:
    nodes = np.flatnonzero(~shard.open)
    above = shard.parent[nodes]
    return _batch(
        parent_key=[keys.get(p) for p in above.tolist()], conv_id=shard.least[nodes], depth=shard.depth[nodes],
        parent_conv_id=pa.array(shard.least[above], pa.int64(), mask=shard.open[above]), n_convs=shard.members[nodes],
        n_children=shard.children[nodes], n_leaves=shard.leaves[nodes], saved_tokens=shard.saved[nodes],
        ends_sha256=[hashlib.sha256(ends[n][1].encode()).hexdigest() if n in ends else EMPTY for n in nodes.tolist()])


def _open_nodes(shard: Shard, keys: dict[int, bytes], ends: dict[int, tuple[int, str]], name: str) -> pa.RecordBatch:
    """Nodes on the two outer ways, each way whole; a node's totals go with its first mention."""
    rows, told = [], set()
    for side, way in enumerate(shard.ways):
        for node in way:
            new = node not in told
            told.add(node)
            total = lambda values: int(values[node]) if new else 0
            first, listed = ends.get(node, (None, None)) if new else (None, None)
            rows.append((keys[node], keys[int(shard.parent[node])] if node else None, f"{name}-{side}", int(shard.least[node]), int(shard.depth[node]),
                         None, total(shard.members), total(shard.children), total(shard.leaves), total(shard.saved), int(shard.words[node]),
                         None, first, listed))
    return _batch(**dict(zip(_SCHEMA.names, map(list, zip(*rows)))))


def _open_keys(shard: Shard) -> dict[int, bytes]:
    """A digest of all turns that lead to each open node, equal in every shard."""
    keys = {}
    for row, way in zip((0, len(shard.convs) - 1), shard.ways):
        digest = hashlib.md5(usedforsecurity=False)
        for node in way:
            if node:
                digest.update(shard.records[shard.starts[row] + shard.depth[node] - 1, :DIGEST].tobytes())
            keys[node] = digest.digest()
    return keys


def _pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted conversations into shards and list the nodes of each."""
    held: list[tuple[np.ndarray, ...]] = []
    number = 0

    def close() -> Iterator[pa.RecordBatch]:
        shard = Shard(*(np.concatenate(part) for part in zip(*held)))
        keys, ends = _open_keys(shard), shard.endings()
        yield _closed_nodes(shard, keys, ends)
        yield _open_nodes(shard, keys, ends, f"{TaskContext.get().partitionId()}-{number}")

    weight = 0
    for batch in batches:
        paths = batch["path"].cast(pa.large_binary())
        bounds = np.frombuffer(paths.buffers()[1], np.int64)[paths.offset:paths.offset + len(paths) + 1]
        data = np.frombuffer(paths.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(paths):
            cost = (bounds[at + 1:] - bounds[at]) // RECORD + np.arange(1, len(paths) - at + 1)
            stop = at + max(1, int(np.searchsorted(cost, size - weight, side="right")))
            held.append((batch["conv_id"].to_numpy()[at:stop], np.diff(bounds[at:stop + 1]) // RECORD,
                         data[bounds[at]:bounds[stop]].reshape(-1, RECORD)))
            weight += int(cost[stop - at - 1])
            at = stop
            if weight >= size:
                yield from close()
                held.clear()
                number, weight = number + 1, 0
    if held:
        yield from close()


def _hash_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's sorted lists of conversations as one; only one list is held at a time."""
    last, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])

    for batch in batches:
        for key, text in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if key != last:
                if digest:
                    yield row()
                last, digest = key, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
    if digest:
        yield row()


def conversation_paths(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """Each conversation as the digests of its turns in order, one after another."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    record = F.concat(digest, F.lpad(F.hex(words), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("bigint"), F.struct("turn", role.alias("role"), record.alias("record")).alias("step"))
    if everyone is not None:
        rows = rows.unionByName(everyone.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    steps = F.sort_array(F.collect_list("step"))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(
        F.unhex(F.array_join(F.transform(steps, lambda s: s["record"]), "")).alias("path"))


def _merge_open(parts: DataFrame) -> DataFrame:
    """Totals of the nodes that several shards share, each with its key."""
    nodes = parts.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("words").alias("words"), F.min("trail").alias("owner"))
    nodes = written(nodes, "open-nodes")
    below = nodes.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    nodes = nodes.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # Each node counts once, on the way that owns it; sums from the end of every
    # way up to a node, added over its ways, are then the node's subtree.
    own = nodes.select("key", "owner", (F.col("n_leaves") + (F.col("n_children") == 0).cast("int")).alias("leaves"),
                       (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    upward = Window.partitionBy("trail").orderBy(F.desc("depth"))
    once = lambda c: F.sum(F.when(F.col("owner") == F.col("trail"), F.col(c)).otherwise(0)).over(upward)
    sums = (parts.select("key", "trail", "depth").join(own, "key")
            .select("key", once("leaves").alias("leaves"), once("saved").alias("saved"))
            .groupBy("key").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    ends = (parts.where("ends is not null").select("key", "first_end", "ends").repartition("key").sortWithinPartitions("key", "first_end")
            .mapInArrow(_hash_endings, "key binary, ends_sha256 string"))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(sums, "key").join(ends, "key", "left").join(parents, "parent_key", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY))))


def build_tree(turns: DataFrame, everyone: DataFrame | None = None, shard_size: int = SHARD_SIZE) -> DataFrame:
    """One row per node of the tree of conversations.

    ``turns`` has ``conv_id, turn, role, text``; ``everyone`` may name
    conversations that have no turns.  Returned are ``conv_id``, the smallest
    conversation that goes through the node, its ``depth``, the parent's
    ``parent_conv_id`` (null for the root), ``n_convs`` through it,
    ``n_children``, the ``n_leaves`` below it, ``saved_tokens`` - words that
    repeat in its subtree and need processing only once - and ``ends_sha256``,
    the hash of the sorted, comma-joined conversations that end at it.

    Turns are ordered by ``turn``, null first, then by role; equal ones beyond
    that have a fixed order.  A null role or text counts as empty, repeated
    rows as repeated turns.  Rows without ``conv_id`` are left out, other
    columns ignored, and no conversations give no nodes.
    """
    paths = written(conversation_paths(turns, everyone), "conversation-paths")
    parts = written(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                    .mapInArrow(partial(_pack, size=shard_size), PARTS), "conversation-shards")
    merged = written(_merge_open(parts.where("key is not null")), "shared-nodes")
    closed = parts.where("key is null")
    under_open = closed.where("parent_key is not null").drop("parent_conv_id").join(
        merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key")
    return merged.select(*NODE).unionByName(closed.where("parent_key is null").select(*NODE)).unionByName(under_open.select(*NODE))
