"""The tree of all conversation prefixes: which openings conversations share, and what that saves.

A node is a distinct sequence of first turns, each a role and a text; conversations that
start with it are its members.  Conversations are sorted by their turns, so those with a
common opening lie together, and are dealt out in shards.  Every shard packs its openings
into a double-array trie over dense turn numbers, walks its conversations through it and
returns one row per node.  Nodes near the root appear in many shards; their rows are added
up by the hash of the whole path.

Figures of whole subtrees need no walk down the merged tree.  Each node is owned by its
smallest member.  What the nodes of one owner add is summed per conversation and sent
through the tries again: the owners that pass a node own all that lies below it, and
besides only nodes above it on the path of its own owner, which are subtracted.

Long conversations are cut into stretches of ``STRETCH`` turns, each a path of its own that
starts where the last one ended, so no conversation has to fit a task.

Defined results: turns are ordered by ``turn``, nulls first, and where that ties by a hash
of role and text.  A null role or text counts as empty.  Rows without a conversation id
are left out.  A table without conversations has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changehouse.operators.keys import dense_keys
from changehouse.session import pin, stored

STRETCH = 256
_IDS_TOGETHER = 10_000
PATH = ["path_a", "path_b"]
PARENT = ["parent_a", "parent_b"]


class DoubleArrayTrie:
    """Transitions in two arrays: turn ``t`` leads from node ``s`` to ``base[s] + t`` if ``check`` holds ``s`` there."""

    FREE, ROOT = -1, -2

    def __init__(self, roots: int):
        self.base = np.zeros(roots, np.int64)
        self.check = np.full(roots, self.ROOT, np.int64)

    def _grow(self, size: int) -> None:
        more = max(size - len(self.check), 0)
        self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
        self.check = np.concatenate([self.check, np.full(more, self.FREE)])

    def _fit(self, turns: np.ndarray) -> int:
        """The first base that puts all the turns on free places."""
        span = turns - turns[0]
        self._grow(len(self.check) + int(span[-1]) + 1)
        starts = np.flatnonzero(self.check == self.FREE)
        starts = starts[starts + span[-1] < len(self.check)]
        step = max(1, 1_000_000 // len(turns))
        for k in range(0, len(starts), step):
            fits = (self.check[starts[k : k + step, None] + span] == self.FREE).all(axis=1)
            if fits.any():
                return int(starts[k + fits.argmax()] - turns[0])
        raise AssertionError("the new end of the arrays always fits")

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add all children of the given nodes at once; pairs may repeat."""
        pairs = np.unique(np.stack([parents, turns]), axis=1)
        nodes, first, count = np.unique(pairs[0], return_index=True, return_counts=True)
        for node, at, n in zip(nodes[count > 1], first[count > 1], count[count > 1], strict=True):
            children = pairs[1, at : at + n]
            self.base[node] = base = self._fit(children)
            self.check[base + children] = node
        # An only child goes anywhere, so these fill the gaps.
        single, only = nodes[count == 1], pairs[1, first[count == 1]]
        self._grow(len(self.check) + len(single))
        places = np.flatnonzero(self.check == self.FREE)[: len(single)]
        self.base[single] = places - only
        self.check[places] = single

    def follow(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The nodes that the turns lead to; -1 where there is none."""
        places = self.base[nodes] + turns
        inside = (places >= 0) & (places < len(self.check))
        return np.where(inside & (self.check[np.where(inside, places, 0)] == nodes), places, -1)


def _shard_nodes(batch: pa.RecordBatch, sums: list[str]) -> pd.DataFrame:
    """One row for each node that the shard's stretches pass, with what its members add up to."""
    turns = batch.column("turns")
    length = pc.list_value_length(turns).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = turns.flatten()
    who_a, who_b, mark_a, mark_b, chars = (flat.field(c).to_numpy() for c in ("who_a", "who_b", "mark_a", "mark_b", "chars"))
    begin = np.cumsum(length) - length
    level = np.arange(len(flat)) - np.repeat(begin, length)
    # Dense numbers by first appearance, level by level, keep siblings close together.
    order = np.argsort(level, kind="stable")
    number = np.empty(len(flat), np.int64)
    number[order] = pd.DataFrame({"a": who_a[order], "b": who_b[order]}).groupby(["a", "b"], sort=False).ngroup()
    rows = batch.select(["depth", *PATH, "conv_id", *sums]).to_pandas()
    node = rows.groupby(["depth", *PATH], sort=False).ngroup().to_numpy(np.int64)
    trie = DoubleArrayTrie(int(node.max()) + 1)
    path = rows[PATH].to_numpy(np.int64, copy=True)
    depth = rows["depth"].to_numpy(np.int64, copy=True)
    conv = rows["conv_id"].to_numpy(np.int64)
    added = rows[sums].to_numpy(np.int64)

    def passed(who: np.ndarray, parent: np.ndarray, chars: np.ndarray | int) -> pd.DataFrame:
        visits = pd.DataFrame({"node": node[who], "depth": depth[who], "conv_id": conv[who], "n_convs": 1, "chars": chars})
        visits[PATH], visits[PARENT], visits[sums] = path[who], parent, added[who]
        how = {"conv_id": "min", "n_convs": "sum"} | dict.fromkeys(sums, "sum") | dict.fromkeys(["depth", "chars", *PATH, *PARENT], "first")
        return visits.groupby("node", sort=False).agg(how)

    # Other stretches start at a node that the one before has counted.
    opening = np.flatnonzero(depth == 0)
    found = [passed(opening, path[opening], 0)]
    live = np.flatnonzero(length > 0)
    for k in range(int(length.max(initial=0))):
        live = live[length[live] > k]
        at = begin[live] + k
        trie.add(node[live], number[at])
        node[live] = trie.follow(node[live], number[at])
        parent = path[live]
        path[live] = parent ^ np.stack([mark_a[at], mark_b[at]], axis=1)
        depth[live] += 1
        found.append(passed(live, parent, chars[at]))
    return pd.concat(found)


def _nodes(stretches: DataFrame, sums: list[str]) -> DataFrame:
    """All nodes, with ``n_convs`` and the given columns added up over their members."""
    names = ["depth", *PATH, *PARENT, "conv_id", "n_convs", "chars", *sums]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pandas(_shard_nodes(batch, sums)[names], preserve_index=False)

    near = ["depth", *PATH, "turns", "conv_id"]
    shards = stretches.select(*near, *sums).repartitionByRange(*near).sortWithinPartitions(*near)
    parts = shards.mapInArrow(run, ", ".join(f"{name} long" for name in names))
    return parts.groupBy("depth", *PATH).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("chars", *PARENT)],
        *[F.sum(c).alias(c) for c in sums],
    )


def _in_stretches(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Conversations as stretches of turns, each with the hash of the path that leads to it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    who = [F.xxhash64(F.lit(salt), role, text).alias(name) for salt, name in ((1, "who_a"), (2, "who_b"))]
    narrow = turns.where("conv_id is not null").select("conv_id", "turn", *who, F.length(text).cast("long").alias("chars"))
    numbered = dense_keys(narrow, ["conv_id", "turn", "who_a", "who_b"], "at")
    starts = numbered.groupBy("conv_id").agg(F.min("at").alias("start"))
    placed = numbered.join(starts, "conv_id").withColumn("place", F.col("at") - F.col("start"))
    # A path's hash is the exclusive or of one number for each turn and its place.
    marks = [F.xxhash64("place", "who_a", "who_b").alias("mark_a"), F.xxhash64(F.lit(3), "place", "who_b", "who_a").alias("mark_b")]
    # A stretch is named by the depth at which it starts.
    depth = (F.col("place") - F.col("place") % STRETCH).alias("depth")
    marked = placed.select("conv_id", depth, "place", "who_a", "who_b", *marks, "chars")
    turn = F.struct("place", "who_a", "who_b", "mark_a", "mark_b", "chars")
    cut = marked.groupBy("conv_id", "depth").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.bit_xor("mark_a").alias("all_a"), F.bit_xor("mark_b").alias("all_b")
    )
    before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    led = [F.coalesce(F.bit_xor(c).over(before), F.lit(0).cast("long")).alias(p) for c, p in zip(("all_a", "all_b"), PATH, strict=True)]
    cut = cut.select("conv_id", "depth", "turns", *led, "all_a", "all_b")
    # Conversations without turns are members of the root.
    silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(starts, "conv_id", "left_anti")
    zero = F.lit(0).cast("long")
    empty = F.array().cast(cut.schema["turns"].dataType)
    return stored(cut.union(silent.select("conv_id", zero, empty, *[zero] * 4)))


def _ends(stretches: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined by ranges first, and one task then hashes these pieces in order.
    """
    last = stretches.groupBy("conv_id").agg(*[F.bit_xor(c).alias(p) for c, p in zip(("all_a", "all_b"), PATH, strict=True)])
    joined = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = last.groupBy(*PATH, F.floor(F.col("conv_id") / _IDS_TOGETHER).alias("piece")).agg(joined.alias("ids"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c] for c in (*PATH, "ids")), strict=True):
                if (a, b) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=[*PATH, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*PATH, "ends_sha256"])

    ordered = pieces.repartition(*PATH).sortWithinPartitions(*PATH, "piece").select(*PATH, "ids")
    return ordered.mapInPandas(run, "path_a long, path_b long, ends_sha256 string")


def _saved_above(nodes: DataFrame) -> DataFrame:
    """Per node what the nodes of its owner above it save (``above``), summed stretch by stretch."""
    own = nodes.select(*PATH, "conv_id", "depth", "saves", F.floor(F.col("depth") / STRETCH).alias("part"))
    earlier = Window.orderBy("part").partitionBy("conv_id").rowsBetween(Window.unboundedPreceding, -1)
    parts = own.groupBy("conv_id", "part").agg(F.sum("saves").alias("saves")).select("conv_id", "part", F.sum("saves").over(earlier).alias("before"))
    inside = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    own = own.withColumn("inside", F.sum("saves").over(inside))
    both = own.join(parts.where("before is not null"), ["conv_id", "part"], "left")
    return both.select(*PATH, (F.coalesce("inside", F.lit(0)) + F.coalesce("before", F.lit(0))).alias("above"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` (``conv_id``) names conversations that count even without a turn.
    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes below, itself included),
    ``saved_tokens`` (characters below that are stored once instead of once a member) and
    ``ends_sha256`` (digest of the members that end here).
    """
    stretches = _in_stretches(turns, turns if conversations is None else conversations)
    nodes = stored(_nodes(stretches, []))
    children = nodes.where("depth > 0").groupBy(*[F.col(a).alias(b) for a, b in zip(PARENT, PATH, strict=True)])
    children = children.agg(F.count(F.lit(1)).alias("n_children"))
    nodes = pin(
        nodes.join(children, PATH, "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
        .withColumn("saves", (F.col("n_convs") - 1) * F.col("chars"))
    )
    owned = nodes.groupBy("conv_id").agg(F.count(F.when(F.col("n_children") == 0, 1)).alias("n_leaves"), F.sum("saves").alias("saved"))
    below = _nodes(stretches.join(owned, "conv_id"), ["n_leaves", "saved"]).select(*PATH, "n_leaves", "saved")
    parents = nodes.select(*[F.col(a).alias(b) for a, b in zip(PATH, PARENT, strict=True)], F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, PATH).join(_saved_above(nodes), PATH).join(_ends(stretches), PATH, "left").join(parents, PARENT, "left")
    return found.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("saved") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
