"""Prefix tries of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns; its members are the
conversations that start with it. Turns are known by a 128-bit digest of role
and text, so texts are read once and never shuffled. Equal conversations are
counted as one sequence first. The sequences are sorted and cut into ranges,
and each range builds a ternary search tree over its dictionary-encoded turns.

Only nodes on the border between two ranges occur in both. Every range knows
the sequences next to it, so it counts a border node's text, child and leaf
only where the node occurs first; border nodes then merge by adding up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.runtime import cut_lineage

SHARD_TURNS = 1_000_000
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_chars", "n_ends")
NODES = ("key binary, parent_key binary, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, "
         "n_leaves long, saved_chars long, n_ends long, end_id long")


def encode_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``keys`` (digests of its turns in order) and ``sizes`` (code points).

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text`` and any other
    columns. Turns are ordered by ``turn``, null first, equal ones by digest.
    A null role or text counts as empty, a repeated row as a turn of its own;
    rows without ``conv_id`` are left out. ``conversations`` may name further
    ids, which get no turns. The keys of one conversation, 16 bytes a turn,
    must fit into a task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.encode(F.concat(F.length(role), F.lit(":"), role, text), "UTF-8"), 256)), 1, 16)
    turn = F.struct("turn", digest.alias("key"), F.length(text).alias("size"))
    listed = turns.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    out = listed.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.size").alias("sizes"))
    if conversations is None:
        return out
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
    none = F.array().cast("array<binary>"), F.array().cast("array<int>")
    return out.unionByName(ids.join(out, "conv_id", "left_anti").select("conv_id", none[0].alias("keys"), none[1].alias("sizes")))


def insertion_order(n: int) -> Iterator[int]:
    """0..n-1 with the middle of every range before the rest of it."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += (middle + 1, high), (low, middle)


class SearchTree:
    """Ternary search tree over integer sequences; node 0 stands for the empty one.

    ``inner[v]`` is the top of the tree of v's children, which ``low`` and
    ``high`` part by label. Parents always come before their children.
    """

    def __init__(self) -> None:
        self.label, self.low, self.high, self.inner = [-1], [-1], [-1], [-1]
        self.parent, self.depth, self.size = [-1], [0], [0]

    def _new(self, label: int, parent: int, size: int) -> int:
        for values, value in ((self.label, label), (self.low, -1), (self.high, -1), (self.inner, -1),
                              (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.size, size)):
            values.append(value)
        return len(self.label) - 1

    def insert(self, labels: list[int], sizes: list[int]) -> int:
        """Add a sequence; returns the node at which it ends."""
        node = 0
        for label, size in zip(labels, sizes):
            side, at = self.inner, node
            while (child := side[at]) >= 0 and self.label[child] != label:
                side, at = (self.low if label < self.label[child] else self.high), child
            if child < 0:
                child = self._new(label, node, size)
                side[at] = child
            node = child
        return node

    def path(self, labels: list[int]) -> list[int]:
        """Nodes of the longest stored prefix of a sequence, the root first."""
        out = [0]
        for label in labels:
            child = self.inner[out[-1]]
            while child >= 0 and self.label[child] != label:
                child = (self.low if label < self.label[child] else self.high)[child]
            if child < 0:
                break
            out.append(child)
        return out


def shard_nodes(rows: pa.Table, border: pa.Table) -> pa.Table:
    """Nodes of one range of distinct, sorted sequences.

    ``border`` has one row with ``before`` and ``after``: the last sequence of
    the range before and the first of the one after, or null. ``key`` is set
    for nodes that occur in another range too, ``parent_key`` for their children.
    """
    rows = rows.combine_chunks().sort_by("position")
    keys = rows["keys"].combine_chunks()
    turns = keys.flatten().dictionary_encode()
    labels, sizes = turns.indices.to_pylist(), rows["sizes"].combine_chunks().flatten().to_pylist()
    bounds = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False))]).tolist()
    number = {key: i for i, key in enumerate(turns.dictionary.to_pylist())}

    tree, ends = SearchTree(), {}
    ids, copies = rows["conv_id"].to_pylist(), rows["copies"].to_pylist()
    for i in insertion_order(len(ids)):
        ends[tree.insert(labels[bounds[i]:bounds[i + 1]], sizes[bounds[i]:bounds[i + 1]])] = i

    digests, seen, continued = {}, set(), set()
    for side, nodes in (("before", seen), ("after", continued)):
        if (sequence := border[side][0].as_py()) is not None:
            nodes.update(shared := tree.path([number.get(key, -1) for key in sequence]))
            state = blake2b(digest_size=16)
            for depth, node in enumerate(shared):
                if depth:
                    state.update(sequence[depth - 1])
                digests[node] = state.digest()

    n = len(tree.label)
    least, end_id = [None] * n, [None] * n
    members, children, leaves, saved, n_ends = ([0] * n for _ in range(5))
    for node, i in ends.items():
        least[node] = end_id[node] = ids[i]
        members[node] = n_ends[node] = copies[i]
    for node in range(n - 1, -1, -1):  # children before their parents
        new = node not in seen
        if tree.inner[node] < 0 and node not in continued:
            leaves[node] = 1
        saved[node] += (members[node] - new) * tree.size[node]
        if node:
            parent = tree.parent[node]
            children[parent] += new
            for values in (members, leaves, saved):
                values[parent] += values[node]
            if least[parent] is None or least[node] < least[parent]:
                least[parent] = least[node]
    parents = tree.parent
    return pa.table([
        pa.array([digests.get(v) for v in range(n)], pa.binary()), pa.array([digests.get(p) for p in parents], pa.binary()),
        pa.array(least, pa.int64()), pa.array([None if p < 0 else least[p] for p in parents], pa.int64()),
        *(pa.array(x, pa.int64()) for x in (tree.depth, members, children, leaves, saved, n_ends, end_id)),
    ], ["key", "parent_key", "conv_id", "parent_conv_id", "depth", *COUNTS, "end_id"])


def prefix_trie(conversations: DataFrame, *, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The trie of encoded conversations (see ``encode_conversations``), one row per node.

    Columns: ``conv_id`` (the smallest member, which with ``depth`` names the
    node), ``parent_conv_id`` (null for the root), ``depth``, ``n_convs``
    members, ``n_children``, ``n_leaves`` childless nodes in the subtree,
    ``saved_chars`` (code points that need not be stored or processed again if
    every node of the subtree is kept once), ``n_ends`` conversations that end
    at the node and ``end_id``, the smallest of them or null. No conversations
    give no nodes. A range holds ``shard_turns`` turns on average, or one
    sequence if that is longer.
    """
    spark = conversations.sparkSession
    distinct = cut_lineage(conversations.groupBy("keys").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"), F.first("sizes").alias("sizes")))
    turns = distinct.agg(F.sum(F.size("keys"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // shard_turns))
    ranges = cut_lineage(distinct.repartitionByRange(shards, "keys").sortWithinPartitions("keys").select(
        "*", F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("position")))

    edges = ranges.groupBy("shard").agg(F.min("keys").alias("first"), F.max("keys").alias("last"))
    in_order = Window.orderBy("shard")  # one row per range
    borders = edges.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    nodes = cut_lineage(ranges.groupBy("shard").cogroup(borders.groupBy("shard")).applyInArrow(shard_nodes, NODES))

    shared = nodes.filter("key is not null").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in COUNTS], F.max("end_id").alias("end_id"))
    out = ["conv_id", "parent_conv_id", "depth", *COUNTS, "end_id"]
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.filter("key is null and parent_key is not null").drop("key", "parent_conv_id").unionByName(shared.drop("key"))
    apart = nodes.filter("key is null and parent_key is null").select(*out)
    return apart.unionByName(below.join(parents, "parent_key", "left").select(*out))
