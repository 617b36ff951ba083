"""Whitening of vectors: projections on principal components, each scaled to variance one.

Counts, sums and the covariance come from two passes over the vectors, in which every task
returns a few numbers for each pair of dimensions.  The covariance has one row for each
dimension, so it is taken apart on its own: the polar decomposition of the covariance less
a shift tells the components with more variance than the shift from the others, as an
orthogonal projection.  Each side is split again until single components are left.  They
are sent to all tasks, which whiten the vectors in a third pass.

Entries are first made whole numbers, ``floor(1024 * c) + 100000``, so that sums are exact.

Defined results: vectors that are null, empty, or hold a null, NaN or infinite entry take no
part, nor do vectors of a length other than the most common one (of several, the longest).
Rows that repeat count each time.  A component without variance explains nothing and has
null values, as has a deviation that does not fit a long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
_EPS = np.finfo(float).eps
_SEED = 1


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by weighted Halley steps on QR factors.

    The weights follow a lower bound of the singular values, so that about six steps are
    enough from the smallest bound that matters.
    """
    size = len(a)
    x = a / np.linalg.norm(a)
    low = _EPS
    eye = np.eye(size)
    while True:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        u = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(w) * x, eye]))
        after = v / w * x + (u - v / w) / np.sqrt(w) * q[:size] @ q[size:].T
        after = (after + after.T) / 2
        low = min(low * (u + v * square) / (1 + w * square), 1.0)
        if np.linalg.norm(after - x) <= 1e-12 * np.sqrt(size) and 1 - low < 1e-10:
            return after
        x = after


def _split(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift; None if all is one value."""
    size = len(a)
    middle = np.median(np.diag(a))
    spread = np.linalg.norm(a - middle * np.eye(size))
    if spread <= 8 * size * _EPS * np.linalg.norm(a):
        return None
    # A shift that meets an eigenvalue does not tell it apart, so the next one is tried.
    for step in (0.0, *(sign * 0.37 * k / size for k in range(1, 4 * size) for sign in (1, -1))):
        above = (polar_factor(a - (middle + step * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(above))
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-9:
            start = rng.standard_normal((size, size))
            for _ in range(2):
                start = np.linalg.qr(np.hstack([above @ start[:, :rank], start[:, rank:] - above @ start[:, rank:]]))[0]
            return start[:, :rank], start[:, rank:]
    return None


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    rng = np.random.default_rng(_SEED)
    found: list[np.ndarray] = []
    waiting = [np.eye(len(covariance))]
    while waiting and len(found) < count:
        basis = waiting.pop()
        part = basis.T @ covariance @ basis
        halves = _split((part + part.T) / 2, rng) if len(part) > 1 else None
        if halves:
            above, below = halves
            waiting += [basis @ below, basis @ above]
        else:
            found += list(basis.T)
    vectors = np.array(found[:count]).reshape(-1, len(covariance))
    values = np.einsum("ki,ij,kj->k", vectors, covariance, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[order].T


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector of whole numbers."""

    n: int
    sums: np.ndarray  # exact, one for each dimension
    values: np.ndarray  # variances of the components, falling
    vectors: np.ndarray  # components as columns
    total: float  # variance of all dimensions

    def centred(self, x: np.ndarray) -> np.ndarray:
        nearest = np.array([(2 * int(s) + self.n) // (2 * self.n) for s in self.sums], np.int64)
        rest = np.array([int(s) - self.n * int(m) for s, m in zip(self.sums, nearest, strict=True)], float) / self.n
        return (x - nearest) - rest

    def apply(self, x: np.ndarray) -> np.ndarray:
        flat = self.values <= len(self.sums) * _EPS * self.total
        with np.errstate(divide="ignore"):
            scale = np.where(flat, np.nan, 1 / np.sqrt(np.where(flat, 1, self.values)))
        return self.centred(x) @ self.vectors * scale

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Per vector the sum of (n * x - sums) ** 2, exactly."""
        largest = self.n * float(np.abs(x).max(initial=0)) + max(abs(int(s)) for s in self.sums)
        if largest < 2**62:
            far = self.n * x - self.sums.astype(np.int64)
            if float(np.abs(far).max(initial=0)) ** 2 * x.shape[1] < 2**62:
                return (far * far).sum(axis=1).tolist()
        exact = ((self.n * x.astype(object) - self.sums) ** 2).sum(axis=1)
        return [int(d) if d < 2**63 else None for d in exact]


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers."""
    entries = batch.column("v").flatten().to_numpy(zero_copy_only=False)
    return np.floor(entries * SCALE).astype(np.int64).reshape(batch.num_rows, -1) + OFFSET


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    v = F.col(vector).cast("array<double>")
    # Beyond this size an entry has no exact whole number; infinite ones are beyond it too.
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**40))
    return vectors.withColumn("v", v).where(F.col("v").isNotNull() & (F.size("v") > 0) & sound)


def _added_up(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of ``measure``, which turns many vectors into one array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_numbers(batch)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "part": total.ravel()})

    parts = rows.select("v").mapInArrow(run, f"at long, part {kind}")
    exact = F.col("part").cast("decimal(38,0)") if kind == "long" else F.col("part")
    return np.array([r.total for r in parts.groupBy("at").agg(F.sum(exact).alias("total")).orderBy("at").collect()])


def _products(columns: np.ndarray) -> np.ndarray:
    return columns.T @ columns


def fit_whitening(usable: DataFrame, components: int) -> Whitening | None:
    """The whitening of vectors of one length (column ``v``); None without any."""
    n = usable.count()
    if not n:
        return None
    sums = np.array([int(s) for s in _added_up(usable, lambda x: x.sum(axis=0), "long")], object)
    centre = Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    covariance = _added_up(usable, lambda x: _products(centre.centred(x))).reshape(len(sums), -1) / n
    values, vectors = principal_components((covariance + covariance.T) / 2, min(components, len(sums)))
    return Whitening(n, sums, values, vectors, float(np.trace(covariance)))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, up to ``components``, of the most variance.

    ``n``: vectors used; ``deviation``: how far the vector lies from the mean, as the sum of
    (n * x - sum of x) ** 2; ``whitened``: its value on the component; ``explained``: the
    component's share of all variance; ``identity_error``: the largest entry by which the
    covariance of all whitened values differs from the identity.
    """
    usable = _usable(vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vector")), "vector")
    lengths = usable.groupBy(F.size("v").alias("dims")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    usable = usable.where(F.size("v") == (lengths.dims if lengths else 0))
    fitted = fit_whitening(usable, components)
    if fitted is None:
        none = F.lit(None)
        return usable.select(
            F.col("id").alias(id_col),
            none.cast("int").alias("component"),
            *[none.cast("long").alias(c) for c in ("n", "deviation")],
            *[none.cast("double").alias(c) for c in ("whitened", "explained", "identity_error")],
        )
    live = np.flatnonzero(np.isfinite(fitted.apply(np.zeros((1, len(fitted.sums)), np.int64))[0]))
    error = None
    if len(live):
        spread = _added_up(usable, lambda x: _products(fitted.apply(x)[:, live])).reshape(len(live), -1) / fitted.n
        error = float(np.abs(spread - np.eye(len(live))).max())
    explained = [float(v / fitted.total) if k in live else 0.0 for k, v in enumerate(fitted.values)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _numbers(batch)
                found = fitted.apply(x)
                values = pa.ListArray.from_arrays(
                    np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), pa.array(found.ravel(), mask=np.isnan(found.ravel()))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(fitted.deviations(x), pa.int64()), values], names=["id", "deviation", "whitened"]
                )

    kind = usable.schema["id"].dataType.simpleString()
    done = usable.select("id", "v").mapInArrow(run, f"id {kind}, deviation long, whitened array<double>")
    shares = F.array(*[F.lit(e) for e in explained])
    return done.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col),
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
