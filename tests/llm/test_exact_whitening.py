"""Whitened vectors against NumPy, and exact polynomials of small matrices."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import exact_whitening

ODD = [None, [], [None, *[1.0] * 11], [float("nan"), *[1.0] * 11], [float("-inf"), *[1.0] * 11], [1.0, 2.0]]


def table(spark, x):
    """Vectors and some that take no part, with a further column named like one of the result's."""
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(len(x) + i, v, 0) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(4)


@pytest.mark.parametrize("scale", [0.1, 1e7])
def test_components_equal_numpy(spark, scale):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(400, 12)) * np.linspace(1, 2, 12) * scale).astype(np.float32)
    x[50:60], x[60] = x[50], 0
    found = exact_whitening.whiten(table(spark, x), 5).toPandas()
    assert len(found) == 400 * 5 and (found.n == 400).all() and found.identity_error.max() < 1e-9
    whole = np.floor(x.astype(float) * 1024)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    expected = (whole - whole.mean(axis=0)) @ vectors / np.sqrt(values)
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(found[found.vec_id == 0].sort_values("component").explained, values / np.cov(whole.T, bias=True).trace(), rtol=1e-9)
    integers = whole.astype(int).astype(object)
    exact = ((integers * 400 - integers.sum(axis=0)) ** 2).sum(axis=1)
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist() == exact.tolist()


def test_roots_and_vectors_of_repeated_and_missing_values(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(-9, 9, (6, 4)).astype(object)
    m = np.zeros((8, 8), object)
    m[:6, :6], m[6, 6], m[7, 7] = a @ a.T, 30, 30
    polynomial = exact_whitening.characteristic_polynomial(spark, m)
    roots = exact_whitening.largest_roots(polynomial, 8)
    expected = np.linalg.eigvalsh(m.astype(float))[::-1]
    assert np.allclose(np.array(roots, float), expected, atol=1e-9) and roots[6:] == [0, 0] and roots.count(30) == 2
    vectors = exact_whitening.eigenvectors(m, roots[:6])
    assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-14)
    assert np.allclose(m.astype(float) @ vectors, vectors * np.array(roots[:6], float), atol=1e-10)


def test_vectors_without_variance(spark):
    found = exact_whitening.whiten(table(spark, np.ones((3, 12), np.float32)), 2).collect()
    assert [(r.component, r.whitened, r.deviation) for r in sorted(found)] == [(1, None, 0), (2, None, 0)] * 3
    line = np.outer(np.arange(9), np.ones(12)).astype(np.float32)
    found = exact_whitening.whiten(table(spark, line), 2).toPandas()
    assert found[found.component == 2].whitened.isna().all() and found[found.component == 1].explained.round(12).eq(1).all()
    assert exact_whitening.whiten(table(spark, line).limit(0), 2).count() == 0
