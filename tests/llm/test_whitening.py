"""Whitening against a dense eigenvalue solver, and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from loglens.llm import whitening


def brute_force(vectors):
    x = np.unique(np.floor(256 * np.array(vectors, dtype=float)).astype(int), axis=0)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    return x, values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("size,make", [
    (1, lambda r, n: r.standard_normal((n, n))), (2, lambda r, n: r.standard_normal((n, n))),
    (40, lambda r, n: r.standard_normal((n, n))),
    (12, lambda r, n: np.diag([3.0] * 6 + [1.0] * 6)),  # equal values
    (12, lambda r, n: np.eye(n) + 1e-9 * r.standard_normal((n, n))),  # nearly equal ones
    (12, lambda r, n: r.standard_normal((n, 3)) @ r.standard_normal((3, n))),  # rank 3
    (21, lambda r, n: np.linalg.cholesky(np.diag(np.abs(np.arange(n) - 10.0) + 2) + np.eye(n, k=1) + np.eye(n, k=-1)).T),
])
def test_singular_values_and_vectors(size, make):
    a = make(np.random.default_rng(size), size)
    diagonal, upper, _ = whitening.bidiagonal(a)
    squares = whitening.squared_singular_values(diagonal, upper)
    want = np.linalg.svd(a, compute_uv=False)
    assert np.allclose(np.sqrt(squares), want, rtol=1e-11, atol=1e-13 * want[0])
    k = int((want > 1e-8 * want[0]).sum())
    top, z = whitening.leading_right_vectors(diagonal, upper, k)
    assert np.allclose(top, squares[:k], rtol=1e-12)
    b = np.diag(diagonal) + np.diag(upper, 1)
    assert np.abs(z.T @ z - np.eye(k)).max() < 1e-9
    assert np.abs(b.T @ b @ z - z * top).max() < 1e-9 * squares[0]


def test_tiny_singular_values_stay_accurate():
    diagonal, upper = np.array([1.0, 1e-8, 1e-16]), np.array([1.0, 1e-8])
    from decimal import Decimal, getcontext
    getcontext().prec = 60
    squares = whitening.squared_singular_values(diagonal, upper)
    determinant = math.prod(Decimal(float(v)) for v in diagonal) ** 2
    assert math.isclose(math.prod(Decimal(float(s)) for s in squares), determinant, rel_tol=1e-13)


def test_whitened_vectors_match_a_dense_solver(spark):
    r = np.random.default_rng(5)
    vectors = (r.standard_normal((300, 6)) @ np.diag([3, 2, 1.4, 1, 0.6, 0.3]) + 5).tolist()
    odd = [None, [1.0, None] + [0.0] * 4, [math.nan] * 6, [math.inf] * 6, [1.0, 2.0], []]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:40] + odd)] + [(None, vectors[0], "y")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, component string").repartition(40)
    got = {(row.vec_id, row.component): row for row in whitening.whiten(table).collect()}
    x, values, directions = brute_force(vectors)
    assert len(got) == 341 * 4
    for (vec_id, component), row in got.items():
        mine = np.floor(256 * np.array(vectors[(vec_id or 0) % 300])).astype(int)
        value = (mine - x.mean(axis=0)) @ directions[:, component - 1] / np.sqrt(values[component - 1])
        assert math.isclose(abs(row.whitened), abs(value), rel_tol=1e-8, abs_tol=1e-10)
        assert row.n == len(x) and row.deviation == int(((len(x) * mine - x.sum(axis=0)) ** 2).sum())
        assert math.isclose(row.explained, values[component - 1] / values.sum(), rel_tol=1e-9)
        assert row.identity_error < 1e-9


def test_tables_without_directions_and_very_large_entries(spark):
    schema = "vec_id int, embedding array<float>"
    for rows in [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]]:
        result = whitening.whiten(spark.createDataFrame(rows, schema))
        assert result.count() == 0 and result.columns[0] == "vec_id"
    large = spark.createDataFrame([(1, [1e12, 0.0]), (2, [-1e12, 3.0]), (3, [0.0, 1.0])], schema)
    rows = whitening.whiten(large).collect()
    assert len(rows) == 6 and all(math.isfinite(r.whitened) for r in rows)
    assert {r.deviation for r in rows if r.vec_id == 1} == {None}  # beyond 64 bits
