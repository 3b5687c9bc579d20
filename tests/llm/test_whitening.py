"""Whitened vectors against numpy's eigenvectors; vectors are made up for the tests."""

import numpy as np
import pytest

from fundbars.llm import bidiagonal, whitening


@pytest.mark.parametrize("name", ["plain", "graded", "low rank", "equal values", "diagonal", "few rows", "pairs of columns"])
def test_singular_vectors_reach_full_precision(name):
    rng = np.random.default_rng(0)
    rows = {
        "plain": rng.normal(size=(300, 20)), "graded": rng.normal(size=(99, 12)) * 10.0 ** -np.arange(12), "low rank": rng.normal(size=(99, 3)) @ rng.normal(size=(3, 12)),
        "equal values": np.linalg.qr(rng.normal(size=(99, 8)))[0], "diagonal": np.diag([3.0, 3, 3, 1, 1, 0, 0]), "few rows": rng.normal(size=(5, 12)),
        "pairs of columns": np.repeat(rng.normal(size=(99, 6)), 2, axis=1),
    }[name]
    r = np.zeros((rows.shape[1],) * 2)
    part = np.linalg.qr(rows, mode="r")
    r[: len(part)] = part
    values, vectors = bidiagonal.right_singular_vectors(r, 8)
    right = np.zeros(len(r))
    right[: min(rows.shape)] = np.linalg.svd(rows, compute_uv=False) ** 2
    k = vectors.shape[1]
    assert k == min(8, np.linalg.matrix_rank(rows) if name != "graded" else 8)
    assert np.abs(values - right).max() < 1e-13 * right[0]
    assert np.abs(rows.T @ (rows @ vectors) - vectors * values[:k]).max() < 1e-12 * right[0] and np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-11
    assert bidiagonal.right_singular_vectors(np.zeros((3, 3)), 2)[1].shape == (3, 0)


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))).astype("f4")
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900 + i, x[0].tolist()) for i in range(50)] + [(999, [0.0] * 6)]
    odd = [(1, None), (2, [None] + [1.0] * 5), (3, [float("nan")] * 6), (4, [float("inf")] * 6), (5, [1e30] * 6), (6, []), (7, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, embedding array<float>, n string").repartition(5)
    found = whitening.whiten_vectors(table, components=4).collect()
    grid = {i: np.floor(np.array(v, float) * 64).astype(int) for i, v in rows}
    fitted = np.unique(np.array(list(grid.values())), axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * len(rows) and {r.component for r in found} == {1, 2, 3, 4}
    for r in found:
        k = -r.component
        expected = (grid[r.vec_id] - sums / n) @ vectors[:, k] / np.sqrt(values[k])
        assert abs(abs(r.whitened) - abs(expected)) < 1e-9 and abs(r.explained - values[k] / values.sum()) < 1e-12
        assert (r.n, r.deviation) == (n, ((n * grid[r.vec_id] - sums) ** 2).sum()) and r.identity_error < 1e-10
    assert whitening.whiten_vectors(table.limit(0)).count() == 0
