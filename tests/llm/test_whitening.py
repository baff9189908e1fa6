"""Whitening against numpy's eigenvectors, and its exact parts against whole-number arithmetic."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from worksight.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int, row string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "r") for i, v in enumerate(vectors)], SCHEMA)


def determinant(matrix: list[list[int]]) -> Fraction:
    m, value = [[Fraction(v) for v in row] for row in matrix], Fraction(1)
    for k in range(len(m)):
        pivot = next((i for i in range(k, len(m)) if m[i][k]), None)
        if pivot is None:
            return Fraction(0)
        if pivot != k:
            m[k], m[pivot], value = m[pivot], m[k], -value
        value *= m[k][k]
        for i in range(k + 1, len(m)):
            ratio = m[i][k] / m[k][k]
            m[i] = [a - ratio * b for a, b in zip(m[i], m[k])]
    return value


def test_polynomial_equals_determinants(spark):
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (4, 2), (7, 7)):
        half = rng.integers(-10**6, 10**6, (size, rank)).astype(object)
        matrix = half @ half.T
        polynomial = whitening.characteristic_polynomial(spark, matrix)
        for t in range(size + 1):
            shifted = (np.diag([t] * size).astype(object) - matrix).tolist()
            assert sum(c * t**k for k, c in enumerate(polynomial)) == determinant(shifted)


def test_close_and_equal_roots_are_told_apart():
    # (t - 10**9) (t - 10**9 - 1) (t - 5)**2 t
    polynomial = np.array([1], object)
    for root in (10**9, 10**9 + 1, 5, 5, 0):
        polynomial = np.convolve(polynomial, np.array([-root, 1], object))
    roots = whitening.largest_roots(polynomial.tolist(), 5)
    assert [float(r) for r in roots] == pytest.approx([10**9 + 1, 10**9, 5, 5, 0], rel=1e-15)


def test_equals_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))
    vectors = np.r_[vectors, vectors[:50], vectors[:1].repeat(100, axis=0)].astype(np.float32)
    rows = whitening.whitened_rows(table(spark, vectors.tolist()), "vec_id", "embedding").toPandas()
    assert len(rows) == 4 * len(vectors) and (rows.n == 300).all() and (rows.identity_error < 1e-9).all()
    x = np.floor(256 * vectors.astype(float))
    distinct = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - distinct.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    rows = rows.sort_values(["vec_id", "component"])
    got = rows.whitened.to_numpy().reshape(-1, 4)
    sign = np.sign((got * expected).sum(axis=0))
    assert np.abs(got * sign - expected).max() < 1e-9
    assert rows.explained[:4].tolist() == pytest.approx((values[::-1][:4] / values.sum()).tolist())
    off = 300 * x.astype(np.int64) - distinct.sum(axis=0).astype(np.int64)
    assert rows.deviation.tolist() == (off**2).sum(axis=1).repeat(4).tolist()


def test_unusable_short_and_constant_vectors(spark):
    vectors = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [3e38, 0.0],
               [0.5, 0.0, 0.0], [0.25], [0.0, 0.0, 0.0], []]
    rows = whitening.whitened_rows(table(spark, vectors), "vec_id", "embedding").collect()
    assert sorted({r.vec_id for r in rows}) == [5, 6, 7, 8]
    # Vectors vary along the first entry alone.
    assert all((r.whitened is None) == (r.component > 1) for r in rows)
    assert {r.explained for r in rows} == {1.0, 0.0} and {r.n for r in rows} == {3}
    alike = whitening.whitened_rows(table(spark, [[1.0, 2.0]] * 3), "vec_id", "embedding").collect()
    assert {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in alike} == {(1, 0, None, 0.0, None)}
    assert whitening.whitened_rows(table(spark, []), "vec_id", "embedding").collect() == []
