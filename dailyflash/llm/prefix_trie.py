"""The trie of shared beginnings of conversations, with what each node's subtree holds.

Every conversation is a path from the root, one node for each turn. A node is known by
a 128-bit digest of all turns up to it. Conversations are dealt to shards, which list
their distinct nodes; sums over the shards tell how many conversations share a node.
Each node is then counted in one shard only: that of its smallest conversation, which
also holds all nodes above it. A shard gives its nodes slots of a minimal perfect hash,
scatters their counts into flat arrays and adds them up through the array of parent
slots, deepest nodes first. The sums of all shards make up the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import mix, stored

# Turns that a shard holds on average.
SHARD_TURNS = 100_000
NODE = "shard long, x long, y long, up_x long, up_y long, depth long, bytes long, n_convs long, conv_id long, inner boolean, ends array<long>"
SUMS = "x long, y long, depth long, n_convs long, conv_id long, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


class Slots:
    """A minimal perfect hash: numbers from 0 for distinct digests of two 64-bit halves.

    Digests that have a place to themselves keep it; the others go on to a next, smaller
    level. The digest is kept at its slot, so others are told from those that have one.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, given = np.arange(len(x)), 0
        while len(left):
            place = self._place(x[left], y[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((alone, given + np.cumsum(alone) - 1))
            given, left = given + int(alone.sum()), left[~alone[place]]
        slot = self._slot(x, y)
        self.x, self.y = np.empty_like(x), np.empty_like(y)
        self.x[slot], self.y[slot] = x, y

    @staticmethod
    def _place(x: np.ndarray, y: np.ndarray, level: int, places: int) -> np.ndarray:
        return ((mix(x, level) + mix(y, level + 1)) % np.uint64(places)).astype(np.int64)

    def _slot(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        slot, left = np.full(len(x), -1), np.arange(len(x))
        for level, (alone, number) in enumerate(self.levels):
            place = self._place(x[left], y[left], level, len(alone))
            hit = alone[place]
            slot[left[hit]], left = number[place[hit]], left[~hit]
        return slot

    def find(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Slot of each digest, or -1 if it has none."""
        slot = self._slot(x, y)
        known = slot >= 0
        known[known] = (self.x[slot[known]] == x[known]) & (self.y[slot[known]] == y[known])
        return np.where(known, slot, -1)


def shard_nodes(key: tuple, rows: pa.Table) -> pa.Table:
    """Distinct nodes of one shard's conversations, with the conversations that end there.

    A row without ``bytes`` names a conversation without adding a turn to it.
    """
    rows = rows.sort_by([("conv_id", "ascending"), ("late", "ascending"), ("turn", "ascending"), ("a", "ascending"), ("b", "ascending")])
    convs = np.unique(rows["conv_id"].to_numpy())
    rows = rows.filter(rows["bytes"].is_valid())
    conv, size = rows["conv_id"].to_numpy(), rows["bytes"].to_numpy()
    begins = np.searchsorted(conv, convs)
    many = np.diff(np.r_[begins, len(conv)])
    depth = np.arange(len(conv)) - np.repeat(begins, many) + 1
    # The roots of all conversations go before their turns; this is where each conversation ends.
    last = np.where(many > 0, len(convs) + begins + many - 1, np.arange(len(convs)))
    halves = []
    for name, seed in (("a", 1), ("b", 2)):
        # The sum of hashes of a turn and its place tells all turns so far.
        sums = np.r_[np.uint64(0), np.cumsum(mix(rows[name].to_numpy().view(np.uint64) ^ mix(depth.astype(np.uint64), seed), seed))]
        own = sums[1:] - sums[:-1][np.arange(len(conv)) - depth + 1]
        halves.append((np.r_[np.zeros(len(convs), np.uint64), own], np.r_[np.zeros(len(convs), np.uint64), np.where(depth > 1, np.r_[np.uint64(0), own[:-1]], 0).astype(np.uint64)]))
    (x, up_x), (y, up_y) = halves
    depth, size, conv = np.r_[np.zeros(len(convs), np.int64), depth], np.r_[np.zeros(len(convs), np.int64), size], np.r_[convs, conv]
    # Each node's rows follow each other, those of the smallest conversation first.
    order = np.lexsort((conv, y, x))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(x[order]) != 0) | (np.diff(y[order]) != 0)
    first, node = order[fresh], np.empty(len(order), np.int64)
    node[order] = np.cumsum(fresh) - 1
    ended = node[last]
    by_node = np.argsort(ended, kind="stable")
    bounds = np.searchsorted(ended[by_node], np.arange(len(first) + 1))
    inner = np.bincount(node, minlength=len(first)) > np.diff(bounds)
    signed = lambda values: pa.array(values[first].view(np.int64))
    return pa.table({
        "shard": pa.array(np.full(len(first), key[0].as_py())), "x": signed(x), "y": signed(y), "up_x": signed(up_x), "up_y": signed(up_y),
        "depth": pa.array(depth[first]), "bytes": pa.array(size[first]), "n_convs": pa.array(np.bincount(node, minlength=len(first))),
        "conv_id": pa.array(conv[first]), "inner": pa.array(inner), "ends": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(convs[by_node])),
    })


def subtree_sums(rows: pa.Table) -> pa.Table:
    """What the nodes counted in one shard add to themselves and to all nodes above them."""
    x, y, up_x, up_y = (rows[name].to_numpy().view(np.uint64) for name in ("x", "y", "up_x", "up_y"))
    slots = Slots(x, y)
    at = slots.find(x, y)

    def scattered(values: np.ndarray) -> np.ndarray:
        flat = np.empty(len(at), np.int64)
        flat[at] = values
        return flat

    own, inner = rows["own"].to_numpy(), rows["inner"].to_numpy()
    depth, convs, least = (scattered(rows[name].to_numpy()) for name in ("depth", "n_convs", "conv_id"))
    parent = scattered(slots.find(up_x, up_y))
    counted, leaves = scattered(own), scattered(own & ~inner)
    saved = scattered(own * (rows["n_convs"].to_numpy() - 1) * rows["bytes"].to_numpy())
    below = depth > 0
    children = np.bincount(parent[below], counted[below], len(at)).astype(np.int64)
    by_depth = np.argsort(depth, kind="stable")
    cuts = np.searchsorted(depth[by_depth], np.arange(1, depth.max(initial=0) + 2))
    for first, last in zip(cuts[-2::-1], cuts[:0:-1]):
        level = by_depth[first:last]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    values = [slots.x.view(np.int64), slots.y.view(np.int64), depth, convs, least, np.where(below, least[parent], 0), children, leaves, saved]
    table = pa.table([pa.array(column) for column in values], names=[part.split()[0] for part in SUMS.split(", ")])
    return table.set_column(5, "parent_conv_id", pa.array(values[5], mask=~below)).filter(pa.array((counted > 0) | (children > 0) | (leaves > 0) | (saved > 0)))


def end_digests(nodes: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in ascending order and with commas between.

    A node's ids are joined in many tasks, and only hashed one after the other.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, ids = (batch.column(k).to_numpy() for k in range(3))
            cuts = np.r_[0, np.flatnonzero((np.diff(x) != 0) | (np.diff(y) != 0)) + 1, len(x)]
            pieces = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(cuts, cuts[1:]) if b > a]
            rows = batch.take(pa.array(cuts[:-1][np.diff(cuts) > 0]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(pieces, pa.string())], ["x", "y", "least", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        as_batch = lambda: pa.RecordBatch.from_arrays([*(pa.array([half], pa.int64()) for half in node), pa.array([sha.hexdigest()])], ["x", "y", "ends_sha256"])
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3))):
                if (x, y) == node:
                    sha.update(b",")
                else:
                    if node:
                        done.append(as_batch())
                    node, sha = (x, y), hashlib.sha256()
                sha.update(ids.encode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if node:
            yield as_batch()

    ends = nodes.select("x", "y", F.explode("ends").alias("conv_id")).repartitionByRange("x", "y", "conv_id").sortWithinPartitions("x", "y", "conv_id")
    pieces = ends.mapInArrow(joined, "x long, y long, least long, ids string")
    return pieces.repartition("x", "y").sortWithinPartitions("x", "y", "least").mapInArrow(hashed, "x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of its
    turns and ``parent_conv_id`` the ``conv_id`` of the beginning one turn shorter. Then
    follow the conversations that share it (``n_convs``), the beginnings one turn longer
    (``n_children``), those in its subtree that none continues (``n_leaves``), the bytes
    of text that storing every turn of the subtree once saves (``saved_tokens``), and a
    digest of the conversations that end there (``ends_sha256``).

    Turns are ordered by ``turn``, null first; equal ones by a hash of role and text. A
    null role or text is empty. Rows without ``conv_id`` are left out. ``conversations``
    (conv_id) may name more conversations, which then count even without a turn. Other
    columns are ignored. Without conversations the result is empty.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").isNotNull().cast("int").alias("late"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        zero = F.lit(0).cast("long")
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        rows = rows.union(named.select("conv_id", F.lit(0), zero, zero, zero, F.lit(None).cast("long")))
    rows = stored(rows, "turns")
    shards = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // SHARD_TURNS)
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("conv_id"), F.lit(shards)))
    nodes = stored(dealt.groupBy("shard").applyInArrow(shard_nodes, NODE), "trie-nodes")

    # A node has one row in each shard, however many conversations share it.
    everywhere = Window.partitionBy("x", "y")
    counted = nodes.drop("ends").withColumns({
        "n_convs": F.sum("n_convs").over(everywhere), "least": F.min("conv_id").over(everywhere), "inner": F.max("inner").over(everywhere)})
    counted = counted.withColumn("own", F.col("conv_id") == F.col("least")).drop("conv_id").withColumnRenamed("least", "conv_id")
    sums = counted.groupBy("shard").applyInArrow(subtree_sums, SUMS).groupBy("x", "y").agg(
        *(F.max(name).alias(name) for name in ("conv_id", "depth", "parent_conv_id", "n_convs")),
        *(F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")))
    return sums.join(end_digests(nodes), ["x", "y"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
