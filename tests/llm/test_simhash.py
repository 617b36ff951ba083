"""SimHash groups against a version that compares all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from changehouse.llm import simhash_dedup


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _labels(ids, prints):
    """Smallest id of each one's component, by merging labels over all pairs."""
    label = list(range(len(ids)))
    for i, one in enumerate(prints):
        for j in range(i):
            if (one ^ prints[j]).bit_count() <= 2 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    known = {}
    for i, x in enumerate(label):
        if ids[i] is not None:
            known[x] = min(ids[i], known.get(x, ids[i]))
    return [known.get(x) for x in label]


def test_documents_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [None, "", " \t\n", "One", "one", "a b", "É é", "x" * 5000]
    while len(texts) < 200:
        words = ((rng.choice(texts[-30:]) or "").split() or ["x"]) if rng.random() < 0.7 else [rng.choice("abcdefgh") * rng.randrange(1, 5) for _ in range(300)]
        words[rng.randrange(len(words))] = rng.choice("xyz")
        texts.append(" ".join(words))
    ids = [rng.randrange(500) for _ in texts]
    ids[50] = ids[3] = None
    rows = [(i, t, 0, 0) for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int, component_id int").repartition(3)
    prints = [_fingerprint(t) for t in texts]
    want = [(i, f"{p:016x}", c) for i, p, c in zip(ids, prints, _labels(ids, prints), strict=True)]
    got = [tuple(r) for r in simhash_dedup.near_copies(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len({c for _, _, c in want}) < len(texts) - 30
    assert simhash_dedup.near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [1, 8, 512])
def test_crowded_chains_lose_no_link(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash_dedup, "CROWD", crowd)
    rng = random.Random(crowd)
    prints = [rng.getrandbits(64) for _ in range(40)]
    while len(prints) < 400:
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(64)) ^ (rng.randrange(2) << rng.randrange(64)) ^ (rng.randrange(2) << rng.randrange(64)))
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    label = {p: p for p in signed}
    for a, b in simhash_dedup.links(rows).select(F.least("a", "b"), F.greatest("a", "b")).collect():
        old, new = label[b], label[a]
        label = {p: new if x == old else x for p, x in label.items()}
    groups = {}
    for p, x in label.items():
        groups.setdefault(x, set()).add(p)
    want = {}
    for p, x in zip(signed, _labels(signed, prints), strict=True):
        want.setdefault(x, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))
