"""Vector search, packing and token totals against plain versions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from changehouse.llm import packing, token_ledger, vector_search
from changehouse.session import new_run_dir, stored


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((600, 24)).astype(np.float32)
    data[7] = data[8]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 24), (902, [None] * 24), (903, [float("nan")] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest(vectors.where("vec_id % 20 = 0"), vectors, k=10).collect()
    exact = data.astype(float) @ data.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    want = {(q, int(v)) for q in range(0, 600, 20) for v in np.lexsort((np.arange(600), -exact[q]))[:10]}
    assert len(found) == 300 and len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(want)
    assert vector_search.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_every_block_of_queries_meets_every_block_of_vectors_once(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 60)
    monkeypatch.setattr(vector_search, "QUERIES", 4)
    data = np.random.default_rng(6).standard_normal((500, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    # Bounds this wide leave every vector to be scored.
    found = vector_search.nearest(vectors.where("vec_id % 20 = 0"), vectors, k=10, confidence=1e6)
    exact = data @ data.T
    np.fill_diagonal(exact, -np.inf)
    want = [(q, rank, int(v)) for q in range(0, 500, 20) for rank, v in enumerate(np.argsort(-exact[q])[:10], 1)]
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found.collect()) == want
    # Vectors are shuffled to their pair of blocks at once, not first to one task for each block of queries.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" not in plan and "ShuffledHashJoin [block" in plan


def test_a_block_keeps_the_best_exact_scores():
    rng = np.random.default_rng(4)
    vectors = np.round(rng.standard_normal((700, 24)), 1)
    vectors[300:340] = vectors[5]  # ties, among them rows that repeat an id
    ids = np.sort(rng.integers(0, 600, 700))
    queries, query_ids = np.vstack([vectors[5:6], np.round(rng.standard_normal((200, 24)), 1)]), np.arange(201)
    rotation = vector_search._rotation(24, 1)
    for n in (700, 3, 1):
        # Bounds this wide leave every vector to be scored.
        found = vector_search._search_block(ids[:n], vectors[:n], query_ids, queries, rotation, 10, 1e6)
        want = []
        for query_id, query in zip(query_ids, queries, strict=True):
            other = ids[:n] != query_id
            scores = (vectors[:n][other] * query).sum(axis=1)
            best = np.lexsort((ids[:n][other], -scores))[:10]
            want += zip([query_id] * len(best), ids[:n][other][best], scores[best], strict=True)
        assert list(found.itertuples(index=False, name=None)) == want


def test_packing_is_gapless_and_tight(spark):
    rng = np.random.default_rng(5)
    lengths = np.minimum(rng.lognormal(4, 1, 3000).astype(int) + 1, 512).tolist() + [1] * 2000 + [512] * 10
    rows = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    packed = packing.pack(stored(rows), ["doc_id"], capacity=512).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed["offset"] + packed["length"]
    assert len(packed) == len(lengths) and ends.max() <= 512
    assert (ends.groupby(packed["sequence_id"]).shift(fill_value=0) == packed["offset"]).all()
    assert packed["sequence_id"].nunique() <= -(-sum(lengths) // 512) + 2
    assert packing.pack(stored(rows.limit(0)), ["doc_id"], capacity=512).count() == 0


def test_token_totals_count_each_batch_once(spark):
    text = "before struct<source:string,lang:string,tokenizer:string,n_tokens:bigint>, after struct<source:string,lang:string,tokenizer:string,n_tokens:bigint>"
    a, b, c = ("web", "en", "v1", 10), ("web", None, "v1", 5), ("web", "en", "v2", 12)
    ledger = token_ledger.TokenLedger(spark, new_run_dir(spark, "ledger"))
    assert ledger.totals().count() == 0
    assert ledger.apply("1", spark.createDataFrame([(None, a), (None, a), (None, b)], text))
    assert ledger.apply("2", spark.createDataFrame([(a, c), (b, None), (None, None)], text))
    assert not ledger.apply("2", spark.createDataFrame([(a, c)], text))
    assert sorted(map(tuple, ledger.totals().select("tokenizer", "documents", "tokens").collect())) == [("v1", 1, 10), ("v2", 1, 12)]
    assert ledger.totals().where(F.col("lang").isNull()).count() == 0
