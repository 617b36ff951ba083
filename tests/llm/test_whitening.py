"""Whitening against the textbook way: the whole covariance and a library's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from changehouse.llm import whitening


def _spectrum(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return q * values @ q.T, q


@pytest.mark.parametrize(
    "values", [[9, 7, 5, 3, 2, 1], [5, 5, 5, 5], [1e6, 1e6, 1, 1, 0, 0], [3, 1e-9, 1e-10], [0, 0, 0], [2], np.geomspace(1e5, 1e-5, 64)]
)
def test_components_are_eigenvectors(values):
    values = np.sort(np.array(values, float))[::-1]
    matrix, _ = _spectrum(values)
    found, vectors = whitening.principal_components(matrix, 8)
    k = min(8, len(values))
    assert np.allclose(found, values[:k], atol=1e-13 * max(values[0], 1) * len(values))
    assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-12 * max(values[0], 1)


def test_a_shift_on_an_eigenvalue_is_moved():
    found, _ = whitening.principal_components(np.diag([3.0, 2.0, 1.0]), 3)
    assert np.allclose(found, [3, 2, 1])


def _expected(data, count):
    x = np.floor(1024 * data.astype(float)) + 100_000
    n = len(x)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
    exact = [[int(e) for e in row] for row in x]
    sums = [sum(c) for c in zip(*exact, strict=True)]
    deviations = [sum((n * e - s) ** 2 for e, s in zip(row, sums, strict=True)) for row in exact]
    return centred @ vectors / np.sqrt(values), values / np.trace(centred.T @ centred / n), deviations


def test_vectors_equal_the_textbook_way(spark):
    rng = np.random.default_rng(4)
    data = (rng.standard_normal((400, 12)) * np.geomspace(1, 0.05, 12) + 3).astype(np.float32)
    data[5] = data[6]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    rows += [(900, None, 0), (901, [], 0), (902, [None] * 12, 0), (903, [float("nan")] * 12, 0), (904, [float("inf")] * 12, 0), (905, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").repartition(5)
    got = whitening.whiten(table).toPandas().sort_values(["vec_id", "component"])
    whitened, shares, deviations = _expected(data, 8)
    assert got["vec_id"].tolist() == np.repeat(np.arange(400), 8).tolist() and set(got["n"]) == {400}
    found = got["whitened"].to_numpy().reshape(400, 8)
    assert np.allclose(found * np.sign((found * whitened).sum(axis=0)), whitened, atol=1e-8)
    assert np.allclose(got["explained"].to_numpy().reshape(400, 8), shares, rtol=1e-8)
    assert got["deviation"].tolist()[::8] == deviations
    assert got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9


def test_tables_without_vectors_or_variance(spark):
    kind = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([(1, None)], kind)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], kind)).collect()
    assert [(r.component, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(1, 0, None, 0.0, None), (2, 0, None, 0.0, None)] * 2
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0])], kind)).where("component = 1").collect()
    assert sorted(round(r.whitened, 9) for r in line) == [-1, 1] and {r.explained for r in line} == {1.0}


def test_large_deviations_stay_exact():
    fitted = whitening.Whitening(2**40, np.array([2**40 * 5 + 3], object), np.zeros(0), np.zeros((1, 0)), 0.0)
    assert fitted.deviations(np.array([[5], [6]])) == [9, None]
