"""Whitened components against numpy's eigenvectors of the covariance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from transitlens.llm import bidiagonal, whitening

VECTORS = "vec_id long, embedding array<double>, x string, whitened int"


def test_components_against_a_covariance(spark):
    """Made-up vectors: unusable ones, another length, repeated rows, and columns that the operator also makes."""
    random = np.random.default_rng(3)
    sound = [(random.normal(size=6) * [5, 3, 2, 1, 1, 0]).tolist() for _ in range(400)]
    sound += sound[:50]
    odd = [None, [], [None, 1.0, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] + [1.0] * 5, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(sound + odd)], VECTORS).repartition(5)
    rows = whitening.whitened_table(table).collect()
    grid = np.floor(np.array(sound) * 256).astype(int)
    distinct = np.unique(grid, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = (grid - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(rows) == 4 * len(sound)
    for r in rows:
        i, k = r["vec_id"], r["component"] - 1
        assert r["n"] == n and r["deviation"] == ((n * grid[i] - sums) ** 2).sum()
        assert math.isclose(abs(r["whitened"]), abs(expected[i, k]), abs_tol=1e-9)
        assert math.isclose(r["explained"], values[::-1][k] / values.sum(), rel_tol=1e-9) and r["identity_error"] < 1e-9


def test_tables_without_directions(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert whitening.whitened_table(empty).isEmpty()
    same = spark.createDataFrame([(i, [1.0, 2.0], "x", 1) for i in range(3)], VECTORS)
    assert whitening.whitened_table(same).isEmpty()
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], "x", 1) for i in range(3)], VECTORS)
    assert [r["component"] for r in whitening.whitened_table(line).collect()] == [1, 1, 1]
    far = spark.createDataFrame([(i, [i * 1e12, 0.0], "x", 1) for i in range(3)], VECTORS)
    assert {r["vec_id"]: r["deviation"] for r in whitening.whitened_table(far).collect()} == {0: None, 1: 0, 2: None}


@pytest.mark.parametrize("kind", ["full", "flat", "repeated", "graded", "broken"])
def test_singular_pairs(kind):
    random = np.random.default_rng(5)
    turns = [np.linalg.qr(random.normal(size=(24, 24)))[0] for _ in range(2)]
    sizes = {"full": np.arange(1, 25), "flat": np.r_[np.zeros(20), 1:5], "repeated": np.repeat([1, 2, 3], 8), "graded": 2.0 ** np.arange(24), "broken": np.ones(24)}
    matrix = np.diag(sizes[kind]) if kind == "broken" else turns[0] * sizes[kind] @ turns[1]
    squares, vectors = bidiagonal.right_singular_pairs(matrix, 6)
    assert np.allclose(squares, np.sort(np.linalg.svd(matrix, compute_uv=False) ** 2)[::-1][:len(squares)], rtol=1e-12)
    assert len(squares) == min(6, np.count_nonzero(sizes[kind]))
    assert np.allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-10)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * squares, atol=1e-10 * squares[0])


def test_small_singular_values_keep_their_digits():
    diagonal, above = 10.0 ** -np.arange(12), 10.0 ** -np.arange(1, 12)
    found = bidiagonal.squared_singular_values(diagonal, above)
    # The product of all values is the determinant, which is exact here.
    assert math.isclose(np.log(found).sum(), 2 * np.log(diagonal).sum(), rel_tol=1e-14) and found[-1] < 1e-20
