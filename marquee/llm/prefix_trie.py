"""Prefix trie of conversations: what they share from the start, and what that saves.

1. Each conversation becomes its path of turn codes. Conversations of one path are
   counted together, so that copies cost one path however many there are.
2. Paths are range-partitioned in their own order, so a shard holds neighbouring
   branches, and no common start, however frequent, has to fit in one shard. Each
   shard numbers its turns densely, packs a double-array trie over them (``Trie``)
   and walks all its paths through it, which gives every node's aggregates.
3. Only nodes on a shard's first or last path can stand in other shards too. Their
   aggregates are merged over all shards. What neighbouring shards both counted,
   on the start that the last path of one shares with the first of the next, is
   taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.scratch import stored
from marquee.llm.words import mixed

SHARD_TURNS = 1 << 20  # turns that a trie holds at most, unless one path is longer
IDS_TOGETHER = 1 << 12  # conversation ids that are listed together before they are hashed
NOTHING = hashlib.sha256(b"").hexdigest()


class Path(NamedTuple):
    """The turns of a conversation, their words, and the conversations that are equal to it."""

    codes: np.ndarray
    words: np.ndarray
    n: int
    smallest: int
    ends: str


class Trie:
    """A double-array trie: the child of node s by turn t is ``base[s] + t``, if
    ``check`` of that place is s. Node 0 is the root. Turns are numbered densely, level
    by level, so the children of a node get neighbouring places."""

    def __init__(self, paths: list[np.ndarray]):
        """Pack paths that are sorted and all different."""
        self.length = np.array([len(path) for path in paths])
        start = np.cumsum(self.length) - self.length
        codes = np.concatenate(paths)
        level = np.arange(len(codes)) - np.repeat(start, self.length)
        order = np.argsort(level, kind="stable")
        _, first, number = np.unique(codes[order], return_index=True, return_inverse=True)
        self.turns = np.empty(len(codes), np.int64)
        self.turns[order] = np.argsort(np.argsort(first))[number]
        self.start = start
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1, np.int64)
        self.check[0] = 0
        self.free_from = 1
        state = np.zeros(len(paths), np.int64)
        for depth in range(self.length.max(initial=0)):
            on = np.flatnonzero(self.length > depth)
            parent, turn = state[on], self.turns[start[on] + depth]
            new = np.append(True, (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1]))
            places = self.place(parent[new], turn[new])
            state[on] = places[np.cumsum(new) - 1]

    def place(self, parent: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """Find places for new nodes; those of one parent stand together."""
        while (self.check < 0).sum() < len(turn) + int(turn.max() - turn.min()) + 1 or self.check[-1] >= 0:
            self.base = np.append(self.base, np.zeros_like(self.base))
            self.check = np.append(self.check, np.full_like(self.check, -1))
        places = np.empty(len(turn), np.int64)
        first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
        count = np.diff(np.append(first, len(parent)))
        for at, n in zip(first[count > 1].tolist(), count[count > 1].tolist()):
            offsets = turn[at:at + n] - turn[at:at + n].min()
            places[at:at + n] = self.room(offsets) + offsets
            self.check[places[at:at + n]] = parent[at]
        single = first[count == 1]
        places[single] = self.free(len(single))
        self.check[places[single]] = parent[single]
        self.base[parent] = places - turn
        return places

    def free(self, n: int) -> np.ndarray:
        """The first ``n`` free places."""
        found = np.flatnonzero(self.check[self.free_from:] < 0)[:n] + self.free_from
        if n:
            self.free_from = int(found[-1]) + 1
        return found

    def room(self, offsets: np.ndarray) -> int:
        """A place from which all ``offsets`` are free: among a few free ones, else behind the last node."""
        while self.free_from < len(self.check) and self.check[self.free_from] >= 0:
            self.free_from += 1
        near = self.check[self.free_from:self.free_from + int(offsets.max()) + 64]
        for candidate in np.flatnonzero(near[:64] < 0).tolist():
            if candidate + offsets.max() < len(near) and (near[candidate + offsets] < 0).all():
                return self.free_from + candidate
        behind = len(self.check) - int(np.argmax(self.check[::-1] >= 0))
        while behind + offsets.max() >= len(self.check):
            self.base = np.append(self.base, np.zeros_like(self.base))
            self.check = np.append(self.check, np.full_like(self.check, -1))
        return behind

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Follow all paths through the arrays at once: per level the paths that go on, and their nodes."""
        node = np.zeros(len(self.length), np.int64)
        yield np.arange(len(node)), node.copy()
        for depth in range(self.length.max(initial=0)):
            on = np.flatnonzero(self.length > depth)
            child = self.base[node[on]] + self.turns[self.start[on] + depth]
            assert (self.check[child] == node[on]).all()
            node[on] = child
            yield on, child


def node_names(codes: np.ndarray) -> np.ndarray:
    """64-bit names of the path's starts, from the root's to its own: equal in every shard."""
    place = mixed(np.arange(1, len(codes) + 1).astype(np.uint64))
    return mixed(np.append(np.uint64(0), np.cumsum(mixed(codes.view(np.uint64) ^ place)))).view(np.int64)


def shard_nodes(paths: list[Path]) -> pa.RecordBatch:
    """All nodes of one shard. On those that other shards may have too (``shared``),
    the figures are this shard's part. The first row also has the shard's first and last path."""
    trie = Trie([path.codes for path in paths])
    size = len(trie.check)
    n, smallest, depth, words, name = (np.zeros(size, np.int64) for _ in range(5))
    smallest[:] = np.iinfo(np.int64).max
    times, least = np.array([path.n for path in paths]), np.array([path.smallest for path in paths])
    names, all_words = np.concatenate([node_names(path.codes) for path in paths]), np.concatenate([path.words for path in paths])
    name_start = trie.start + np.arange(len(paths))
    ends = np.full(size, None, object)
    shared = np.zeros(size, bool)
    levels = []
    for level, (on, node) in enumerate(trie.walk()):
        np.add.at(n, node, times[on])
        np.minimum.at(smallest, node, least[on])
        name[node], depth[node] = names[name_start[on] + level], level
        if level:
            words[node] = all_words[trie.start[on] + level - 1]
        done = trie.length[on] == level
        ends[node[done]] = [paths[k].ends for k in on[done].tolist()]
        shared[node[(on == 0) | (on == len(paths) - 1)]] = True
        levels.append(np.unique(node))
    children = np.bincount(np.concatenate([trie.check[nodes] for nodes in levels[1:]]), minlength=size) if len(levels) > 1 else np.zeros(size, np.int64)
    leaves, saved = (children == 0).astype(np.int64), (n - 1) * words
    for nodes in levels[:0:-1]:
        np.add.at(leaves, trie.check[nodes], leaves[nodes])
        np.add.at(saved, trie.check[nodes], saved[nodes])
    nodes = np.concatenate(levels)
    above = trie.check[nodes]
    root = nodes == 0
    first, last = paths[0], paths[-1]
    once = [None] * (len(nodes) - 1)
    longs = pa.list_(pa.int64())
    return pa.record_batch({
        "node": pa.array(name[nodes]), "parent": pa.array(name[above], mask=root), "depth": pa.array(depth[nodes]),
        "conv_id": pa.array(smallest[nodes]), "parent_conv_id": pa.array(smallest[above], mask=root | shared[above]),
        "n_convs": pa.array(n[nodes]), "n_children": pa.array(children[nodes]), "n_leaves": pa.array(leaves[nodes]),
        "saved_tokens": pa.array(saved[nodes]), "ends_sha256": pa.array(ends[nodes], pa.string()), "shared": pa.array(shared[nodes]),
        "first": pa.array([first.codes, *once], longs), "first_words": pa.array([first.words, *once], longs), "last": pa.array([last.codes, *once], longs)})


NODE = ("node long, parent long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, shared boolean, first array<long>, first_words array<long>, last array<long>")


def shard_tries(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Read ``path``, ``words`` and ``ids`` in order, and give the nodes of one trie after the other."""
    paths: list[Path] = []
    turns, codes = 0, None

    def close() -> None:
        if codes is not None:
            paths.append(Path(codes, words, n, smallest, digest.hexdigest()))

    for batch in batches:
        for k in range(batch.num_rows):
            found, ids = (batch.column(c)[k].values.to_numpy() for c in (0, 2))
            if codes is None or not np.array_equal(found, codes):
                close()
                if turns > shard_turns:
                    yield shard_nodes(paths)
                    paths, turns = [], 0
                codes, words, n, smallest, digest = found, batch.column(1)[k].values.to_numpy(), 0, int(ids[0]), hashlib.sha256()
                turns += len(codes) + 1
            digest.update(("," * (n > 0) + ",".join(map(str, ids.tolist()))).encode())
            n += len(ids)
    close()
    if paths:
        yield shard_nodes(paths)


def counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to shared nodes for every pair of neighbouring shards: ``last`` path
    of the one, ``first`` path of the next and its ``first_words``."""
    for batch in batches:
        for k in range(batch.num_rows):
            last, first, words = (batch.column(c)[k].values.to_numpy() for c in range(3))
            size = min(len(last), len(first))
            common = int(np.append(last[:size] == first[:size], False).argmin())
            words = words[:common]
            yield pa.record_batch({
                "node": pa.array(node_names(first[:common])),
                "n_children": pa.array(np.append(np.full(common, -1), 0)),
                # The last path ends where the next shard goes on: it looked like a leaf.
                "n_leaves": pa.array(np.full(common + 1, -int(common == len(last)))),
                "saved_tokens": pa.array(np.append(words, 0)[::-1].cumsum()[::-1] + np.append(0, words))})


def coded_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``code`` (a 64-bit hash of role and text) and ``words`` (runs of
    characters other than ASCII white space in the text) of every row. Null is an empty role or text."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                F.xxhash64(role, text).alias("code"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))


def prefix_nodes(turns: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node, that is per different start of the conversations in ``turns``
    (see ``coded_turns``; a row with a null ``code`` adds no turn, only its conversation).

    ``conv_id`` is the smallest conversation that starts so (a member), ``depth`` the
    number of turns, ``parent_conv_id`` the ``conv_id`` of the start without the last turn
    (null for the root, which every conversation shares). ``n_convs`` counts members,
    ``n_children`` the different next turns, ``n_leaves`` the starts in the node's subtree
    (itself included) that none continues. ``saved_tokens`` is what keeping each shared
    turn once saves in words, over the subtree. ``ends_sha256`` is a digest of the ascending
    ids, comma-joined, of the members that end here. ``node`` and ``parent`` name the nodes.

    Turns are ordered by ``turn``, null first; equal ones by their codes, and repeated rows
    are repeated turns. Rows without a ``conv_id`` are left out, and no rows give no nodes.
    One conversation's turns, 16 bytes each, are held by one task."""
    turn = F.when(F.col("code").isNotNull(), F.struct("turn", "code", "words"))
    paths = (turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .select("conv_id", F.col("turns.code").alias("path"), F.col("turns.words").alias("words")))
    together = (paths.groupBy(F.col("path"), F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part"))
                .agg(F.first("words").alias("words"), F.sort_array(F.collect_list("conv_id")).alias("ids")))
    in_order = stored(together, "paths").repartitionByRange("path").sortWithinPartitions("path", "part")
    found = stored(in_order.select("path", "words", "ids").mapInArrow(partial(shard_tries, shard_turns=shard_turns), NODE), "nodes")

    neighbours = (found.where("first is not null").select(F.lag("last").over(Window.orderBy("first")).alias("last"), "first", "first_words")
                  .where("last is not null"))  # one row per shard
    twice = neighbours.mapInArrow(counted_twice, "node long, n_children long, n_leaves long, saved_tokens long")
    columns = found.columns[:10]
    shared = (found.where("shared").select(columns).unionByName(twice, allowMissingColumns=True).groupBy("node")
              .agg(*(F.max(name).alias(name) for name in ("parent", "depth")), F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
                   *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256")))
    shared = stored(shared, "shared")
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return (found.where("not shared").select(columns).unionByName(shared).join(above, "parent", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"), "node", "parent"))
