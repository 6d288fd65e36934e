"""Prefix trie of conversations: which openings are shared, by how many, and what storing them once would save.

A node is a distinct sequence of first turns.  Turns get numbers from a dictionary, so that sequences are short lists
of integers.  Distinct sequences are sorted and dealt into shards by range, which puts those with common openings side
by side and splits even an opening that most conversations share.

Each shard builds a ternary search tree: every node holds one turn number, links to siblings with smaller and greater
numbers, and a link to the turns that follow.  Sequences go in by their medians, which keeps the siblings balanced.  Nodes
are numbered as they appear, so one pass from the last to the first adds up whole subtrees without recursion.

Only nodes on the outer paths of a shard can also lie in its neighbours.  Each shard is told how much of these paths it shares,
which settles who counts a node; the parts of such nodes are then added up.
"""

from __future__ import annotations

import hashlib
import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeline.llm.common import joined_digests, stored

#: Turns of one shard, which bounds the memory of the task that builds its tree.
TURNS_PER_SHARD = 200_000
#: Characters that are not ASCII white space, in a row.
WORD = r"[^\x20\x09-\x0D]+"

PARTS = ("shard int, node int, parent int, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ending string, shared binary")


class SearchTree:
    """A ternary search tree over sequences of turn numbers; node 0 is the root and stands for no turn."""

    def __init__(self) -> None:
        self.turn, self.low, self.same, self.high = [0], [0], [0], [0]
        self.parent, self.depth, self.words = [0], [0], [0]

    def insert(self, turns: list[int], words: list[int]) -> int:
        """Add a sequence; returns the node of its last turn."""
        at = 0
        for turn, n_words in zip(turns, words):
            link, before = self.same, at
            node = link[before]
            while node and self.turn[node] != turn:
                link, before = self.low if turn < self.turn[node] else self.high, node
                node = link[before]
            if not node:
                node = link[before] = len(self.turn)
                for column, value in ((self.turn, turn), (self.low, 0), (self.same, 0), (self.high, 0),
                                      (self.parent, at), (self.depth, self.depth[at] + 1), (self.words, n_words)):
                    column.append(value)
            at = node
        return at

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = [node]
        while node:
            node = self.parent[node]
            found.append(node)
        return found[::-1]


def medians(n: int) -> Iterator[int]:
    """The numbers below ``n``, the middle one first, then the middles of both halves and so on."""
    spans = deque([(0, n)])
    while spans:
        low, high = spans.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += (low, middle), (middle + 1, high)


def _shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """What one shard knows of its nodes; ``shared`` identifies those that other shards have too."""
    rows = rows.iloc[sorted(range(len(rows)), key=[t.tolist() for t in rows["turns"]].__getitem__)]
    turns, words = ([t.tolist() for t in rows[c]] for c in ("turns", "words"))
    tree, ends = SearchTree(), [0] * len(rows)
    for i in medians(len(rows)):
        ends[i] = tree.insert(turns[i], words[i])
    n = len(tree.turn)
    members, least, ending = [0] * n, [2**63 - 1] * n, [None] * n
    for node, count, conv_id, name in zip(ends, rows["n_convs"].tolist(), rows["conv_id"].tolist(), rows["ending"]):
        members[node], least[node], ending[node] = count, conv_id, name
    before, after = int(rows["shared_before"].iloc[0]), int(rows["shared_after"].iloc[0])
    first, last = tree.path(ends[0])[: before + 1], tree.path(ends[-1])[: after + 1]
    # an earlier shard counts the nodes that it shares with this one
    own = [1] * n
    for node in first:
        own[node] = 0
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, -1, -1):
        continued = node == ends[-1] and tree.depth[node] == after
        leaves[node] += not tree.same[node] and not continued
        saved[node] += (members[node] - own[node]) * tree.words[node]
        if node:
            up = tree.parent[node]
            members[up] += members[node]
            least[up] = min(least[up], least[node])
            children[up] += own[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    shared = [None] * n
    for path in (first, last):
        digest = hashlib.sha256()
        for node in path:
            digest.update(tree.turn[node].to_bytes(8, "little", signed=True))
            shared[node] = digest.digest()
    # the parent's smallest member is known here unless other shards have the parent too
    named = pd.array([least[up] if node and not shared[up] else None for node, up in enumerate(tree.parent)], "Int64")
    return pd.DataFrame({"shard": rows["shard"].iloc[0], "node": np.arange(n), "parent": [-1, *tree.parent[1:]], "depth": tree.depth,
                         "conv_id": least, "parent_conv_id": named, "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
                         "ending": ending, "shared": shared})


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, turns, words, ending`` of every conversation; ``ending`` is a digest of its whole sequence."""
    known = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n_words"),
        F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("digest"))
    known = stored(known, "turns")
    numbers = stored(known.select("digest").distinct().withColumn("number", F.monotonically_increasing_id()), "turn-numbers")
    one = F.struct("turn", "digest", "number", "n_words")
    grouped = known.join(numbers, "digest").groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("all"))
    found = grouped.select("conv_id", F.col("all.number").alias("turns"), F.col("all.n_words").alias("words"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").distinct().join(known.select("conv_id").distinct(), "conv_id", "left_anti")
        nothing = F.array().cast("array<bigint>")
        found = found.union(silent.select("conv_id", nothing, nothing))
    return found.withColumn("ending", F.sha2(F.array_join(F.col("turns").cast("array<string>"), ","), 256))


def _shards(sequences: DataFrame) -> DataFrame:
    """Distinct sequences dealt out by range, with how many turns a shard shares with those before and after (-1: no such shard)."""
    distinct = sequences.groupBy("ending").agg(F.any_value("turns").alias("turns"), F.any_value("words").alias("words"),
                                               F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    distinct = stored(distinct, "sequences")
    n_turns = distinct.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    dealt = distinct.repartitionByRange(max(1, math.ceil(n_turns / TURNS_PER_SHARD)), "turns").withColumn("shard", F.spark_partition_id())
    dealt = stored(dealt, "shards")
    # one row for each shard
    order = Window.orderBy("shard")
    outer = dealt.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    outer = outer.withColumns({"previous": F.lag("last").over(order), "next": F.lead("first").over(order)})

    def common(a: str, b: str) -> F.Column:
        equal = F.transform(F.arrays_zip(F.col(a).alias("a"), F.col(b).alias("b")), lambda t: t["a"].eqNullSafe(t["b"]))
        return F.coalesce(F.array_position(equal, False) - 1, F.lit(-1))

    edges = outer.select("shard", common("first", "previous").alias("shared_before"), common("last", "next").alias("shared_after"))
    return dealt.join(edges, "shard")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie, and where every conversation ends.

    ``turns`` has conv_id (bigint), turn, role and text; a conversation's turns are taken in the order of ``turn``, nulls first.
    ``conversations`` (conv_id) may list conversations without turns, which belong to the root alone.

    Nodes: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (conversations that
    start so), ``n_children``, ``n_leaves`` (in the subtree), ``saved_tokens`` (words that the subtree would save if each node's
    last text were stored once) and ``ending`` (null where no conversation ends).  Endings: ``conv_id, ending``.

    A null role or text counts as empty, rows without a conv_id are left out, repeated rows are repeated turns, and other turns
    with equal numbers are taken in a fixed order.  Other columns are ignored.  No nodes for no conversations.  The
    turn numbers of one conversation, 8 bytes each, must fit a task.
    """
    empty = F.lit("")
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    sequences = stored(_sequences(rows, conversations), "conversations")
    parts = stored(_shards(sequences).groupBy("shard").applyInPandas(_shard_nodes, PARTS), "trie")

    sums = [F.sum(c).cast("bigint").alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = parts.where("shared IS NOT NULL").groupBy("shared").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *sums, F.max("ending").alias("ending"))
    merged = stored(merged, "trie-merged")
    # what shared nodes are called, by shard, so that the many children of one of them don't meet in one task
    outer = parts.where("shared IS NOT NULL").select("shard", "node", "parent", "shared").join(merged.select("shared", "conv_id"), "shared")
    names = stored(outer, "trie-names").select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("merged_conv_id"))
    inner = parts.where("shared IS NULL").join(names, ["shard", "parent"], "left")
    ups = outer.select("shard", "parent", "shared").join(names, ["shard", "parent"], "left").groupBy("shared").agg(F.min("merged_conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ending"]
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "merged_conv_id"))
    return inner.select(columns).union(merged.join(ups, "shared").select(columns)), sequences.select("conv_id", "ending")


def digest_members(endings: DataFrame, block: int = 1024) -> DataFrame:
    """``ending, digest``: SHA-256 of the ids that end there, in ascending order and joined by commas.

    Many tasks join the ids in blocks; only the digest itself is the work of one.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    return joined_digests(endings.groupBy("ending", F.floor(F.col("conv_id") / block).alias("block")).agg(ids), "ending", "block", "ids", ",")
