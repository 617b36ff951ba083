"""The prefix tree against one built from dictionaries."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from changehouse.llm import turn_tries

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _expected(conversations):
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.append(
            (
                min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                sum(len(p) == len(path) + 1 for p in below), len(leaves),
                sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


@pytest.mark.parametrize("stretch", [2, 3, 256])
def test_tree_equals_dictionaries(spark, monkeypatch, stretch):
    monkeypatch.setattr(turn_tries, "STRETCH", stretch)
    monkeypatch.setattr(turn_tries, "_IDS_TOGETHER", 7)
    rng = random.Random(stretch)
    conversations = {-3: [], 4: [], 5: [("user", "é")] * 12}
    for conv in range(10, 150):
        turns = list(rng.choice(list(conversations.values())))[: rng.randrange(9)]
        conversations[conv] = turns + [(rng.choice(["user", "", "assistant"]), rng.choice(["", "a", "bc", "ddd"])) for _ in range(rng.randrange(3))]
    rows = [
        (conv, None if at == 0 else at * 10, role or rng.choice([None, ""]), text or rng.choice([None, ""]), 0)
        for conv, turns in conversations.items()
        for at, (role, text) in enumerate(turns)
    ]
    rows.append((None, 1, "user", "of no conversation", 0))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    got = turn_tries.prefix_tree(turns, ids)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_expected(conversations), key=str)


def test_a_table_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_tries.prefix_tree(turns).count() == 0
    alone = turn_tries.prefix_tree(turns, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(7, 0, None, 1, 0, 1, 0)]


def test_double_arrays_hold_exactly_what_was_added():
    rng = np.random.default_rng(2)
    trie, known, frontier = turn_tries.DoubleArrayTrie(3), {}, np.arange(3)
    for _ in range(5):
        parents, turns = rng.choice(frontier, 80), rng.integers(0, 60, 80)
        trie.add(parents, turns)
        frontier = trie.follow(parents, turns)
        assert (frontier >= 0).all()
        known |= dict(zip(zip(parents.tolist(), turns.tolist(), strict=True), frontier.tolist(), strict=True))
        frontier = np.unique(frontier)
    assert len(set(known.values())) == len(known)
    nodes = np.array(sorted({*known.values(), 0, 1, 2}))
    for turn in range(60):
        found = trie.follow(nodes, np.full(len(nodes), turn))
        assert found.tolist() == [known.get((n, turn), -1) for n in nodes.tolist()]
