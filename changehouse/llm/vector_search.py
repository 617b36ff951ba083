"""Nearest vectors by largest inner product, found with randomly rotated one-bit codes.

Each vector is centred, rotated by a random orthogonal matrix and kept as one bit per
dimension plus three correction numbers.  From the bits an inner product with a query is
estimated together with a bound on the error.  Only vectors whose upper bound reaches the
k-th best lower bound are scored on their original components, in double precision.

Queries and vectors meet block by block: every block of queries is sent to every block of
codes, and each pair of blocks returns at most k rows per query.

Vectors that are null, zero or hold a null, NaN or infinite component take no part, nor do
vectors of a length other than the most common one.  Rows that repeat an id are
candidates of their own, but never for a query of the same id.  Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192
QUERIES = 2048
_BLOCK_SCHEMA = "block long, ids binary, vectors binary"


def _usable(vectors: DataFrame, id_col: str, vector: str) -> DataFrame:
    v = F.col(vector)
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & v.isNotNull() & sound
    )


def _blocks(rows: DataFrame, n: int, size: int) -> DataFrame:
    """Rows packed into about ``n / size`` blocks, dealt out by a hash of the whole row."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id", kind="stable")
        return pd.DataFrame(
            {"block": part["b"].iloc[:1], "ids": [part["id"].to_numpy(np.int64).tobytes()], "vectors": [np.stack(part["v"]).astype("<f8").tobytes()]}
        )

    count = -(-n // size)
    dealt = rows.withColumn("b", F.pmod(F.xxhash64("id", "v"), F.lit(max(count, 1))))
    return dealt.groupBy("b").applyInPandas(pack, _BLOCK_SCHEMA)


def _each(n: int) -> Column:
    """One row for each block number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def _rotation(dims: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


class OneBitCodes:
    """Codes of a block of vectors: packed signs after centring and rotation, and corrections."""

    def __init__(self, vectors: np.ndarray, rotation: np.ndarray, confidence: float):
        self.dims = vectors.shape[1]
        self.centre = vectors.mean(axis=0)
        self.rotation = rotation
        turned = (vectors - self.centre) @ rotation
        self.norm = np.linalg.norm(turned, axis=1)
        self.bits = np.packbits(turned > 0, axis=1)
        # How well the code's direction matches the vector's: their inner product.
        safe = np.where(self.norm > 0, self.norm, 1.0)
        self.match = np.maximum(np.abs(turned).sum(axis=1) / (safe * np.sqrt(self.dims)), 1e-6)
        spread = np.sqrt(np.maximum(1 - self.match**2, 0)) / self.match
        self.error = np.where(self.norm > 0, confidence * self.norm * spread / np.sqrt(max(self.dims - 1, 1)), 0.0)

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products and the bound on their error, one row per query."""
        turned = (queries @ self.rotation).astype(np.float32)
        bits = np.unpackbits(self.bits, axis=1, count=self.dims).astype(np.float32)
        # Signs are 2 * bit - 1, scaled to unit length.
        dots = (2 * (turned @ bits.T) - turned.sum(axis=1, keepdims=True)) / np.sqrt(self.dims)
        estimate = dots * (self.norm / self.match) + (queries @ self.centre)[:, None]
        return estimate, np.linalg.norm(queries, axis=1)[:, None] * self.error


def _within_reach(codes: OneBitCodes, ids, queries, query_ids, k) -> np.ndarray:
    """Which vectors of a block, one row per query, have an upper bound that reaches the k-th best lower one."""
    estimate, error = codes.estimate(queries)
    own = query_ids[:, None] == ids[None, :]
    lower = np.where(own, -np.inf, estimate - error)
    reach = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    return (estimate + error >= reach[:, None]) & ~own


def _search_block(ids, vectors, query_ids, queries, rotation, k, confidence) -> pd.DataFrame:
    """The k best vectors of one block for each query: bounds first, then exact scores.

    A matrix product scores what the bounds leave to some queries at once.  It rounds in
    another order than a row sum, so all it settles is which few vectors can be among the
    k best; these are scored again, in one fixed order.
    """
    codes = OneBitCodes(vectors, rotation, confidence)
    rounding = 8 * codes.dims * np.finfo(float).eps * np.linalg.norm(vectors, axis=1).max()
    found = []
    for start in range(0, len(queries), 128):
        part, part_ids = queries[start : start + 128], query_ids[start : start + 128]
        near = _within_reach(codes, ids, part, part_ids, k)
        some = np.flatnonzero(near.any(axis=0))
        if not len(some):
            continue
        near = near[:, some]
        rough = np.where(near, part @ vectors[some].T, -np.inf)
        last = min(k, len(some))
        limit = np.partition(rough, -last, axis=1)[:, -last] - rounding * np.linalg.norm(part, axis=1)
        # Not "at least the limit": without a limit, when a product overflows, all stay.
        row, column = np.nonzero(near & ~(rough < limit[:, None]))
        pick = some[column]
        # Row sums in one fixed order, so equal vectors score alike everywhere.
        scores = (vectors[pick] * part[row]).sum(axis=1)
        order = np.lexsort((ids[pick], -scores, row))
        best = order[np.arange(len(order)) - np.searchsorted(row, row) < k]
        found.append(pd.DataFrame({"query_id": part_ids[row[best]], "vec_id": ids[pick[best]], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector: str = "embedding",
    confidence: float = 3.0,
    seed: int = 11,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, but not its own id.

    Returns query_id, rank (from 1), vec_id and score.  A larger ``confidence`` widens the
    error bounds: more vectors are scored exactly, fewer near ones are missed.
    """
    spark = vectors.sparkSession
    data, asked = _usable(vectors, id_col, vector), _usable(queries, id_col, vector)
    sizes = data.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    schema = "query_id long, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = sizes["dims"]
    data, asked = data.where(F.size("v") == dims), asked.where(F.size("v") == dims)
    n_queries = asked.count()
    n_left, n_right = max(1, -(-sizes["count"] // BLOCK)), max(1, -(-n_queries // QUERIES))
    # Each pair of blocks is a task's worth of work, whatever its few bytes suggest.
    left = _blocks(data, sizes["count"], BLOCK).select("block", "ids", "vectors", _each(n_right).alias("q")).repartition(n_left * n_right, "block", "q")
    right = (
        _blocks(asked, n_queries, QUERIES)
        .select(_each(n_left).alias("block"), F.col("block").alias("q"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
        .repartition(n_left * n_right, "block", "q")
    )
    rotation = _rotation(dims, seed)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield _search_block(
                    np.frombuffer(row.ids, np.int64),
                    np.frombuffer(row.vectors, "<f8").reshape(-1, dims),
                    np.frombuffer(row.q_ids, np.int64),
                    np.frombuffer(row.q_vectors, "<f8").reshape(-1, dims),
                    rotation,
                    k,
                    confidence,
                )

    # A task holds one block of queries or a few, so it needs no sort to match them.
    pairs = left.join(right.hint("shuffle_hash"), ["block", "q"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.select("ids", "vectors", "q_ids", "q_vectors").mapInPandas(search, schema)
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
