"""Whitening against dense linear algebra and exact fractions."""

from __future__ import annotations

import numpy as np
import pytest

from attrition.llm.whitening import fit_whitening, identity_error, leading_components, whiten


def symmetric(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("matrix", [
    symmetric([9.0, 5, 3, 1, 0.5, 0.1]), symmetric([4.0] * 3 + [1.0] * 5), symmetric([2, 2 - 1e-9, 2 - 2e-9, 1, 0, 0]),
    np.eye(5) * 3, np.diag([1.0, 7, 3, 7]), np.zeros((4, 4)), np.array([[2.0]]), np.ones((6, 6)),
    symmetric(np.geomspace(1e6, 1e-6, 40)), symmetric(np.linspace(0, 1, 64)), np.diag([1e-300, 3e-300, 0])])
def test_components_of_a_matrix(matrix):
    k = min(4, len(matrix))
    values, found = leading_components(matrix, k)
    size = np.abs(matrix).max() or 1.0
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], rtol=0, atol=1e-14 * size * len(matrix))
    assert np.allclose(found.T @ found, np.eye(k), atol=1e-14 * len(matrix))
    assert np.abs(matrix @ found - found * values).max() <= 1e-14 * size * len(matrix)


def test_rows(spark):
    draw = np.random.default_rng(4)
    x = np.floor(draw.standard_normal((300, 7)) @ draw.standard_normal((7, 7)) * 90 + 1000).astype(int)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1, x[1].tolist()), (None, x[2].tolist()), (900, [5, 5])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(4)
    fitted = fit_whitening(vectors)
    fit = np.vstack([x, [[5, 5, 0, 0, 0, 0, 0]]])
    assert fitted.n == 301 and fitted.sums == fit.sum(0).tolist()
    values, vectors_of = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (fit - fit.mean(0)) @ vectors_of[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = whiten(vectors, fitted).collect()
    assert len(found) == len(rows)
    got = {r.vec_id: r for r in found if r.vec_id is not None}
    signs = np.sign(np.array(got[0].whitened) * want[0])
    for place, vec_id in enumerate([*range(300), 900]):
        assert np.allclose(np.array(got[vec_id].whitened) * signs, want[place], atol=1e-10)
        assert int(got[vec_id].deviation) == sum((301 * int(v) - s) ** 2 for v, s in zip(fit[place], fitted.sums))
    assert identity_error(vectors, fitted) < 1e-12


@pytest.mark.parametrize("rows, components", [
    ([], 0), ([(1, [3, 3])], 0), ([(1, [3, 3]), (2, [3, 3])], 0), ([(1, [3, 3]), (2, [4, 4])], 1), ([(1, [])], 0)])
def test_few_rows(spark, rows, components):
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    fitted = fit_whitening(vectors)
    found = whiten(vectors, fitted).collect()
    assert len(found) == len(rows) and all(len(r.whitened) == components for r in found)
    assert identity_error(vectors, fitted) < 1e-12
