"""Whitening against a plain eigendecomposition, on made-up vectors."""

import numpy as np
import pytest

from vodflow.llm.whitening import fit_whitening, leading_eigenpairs, minres, on_grid, whitened

VECTORS = "vec_id long, embedding array<double>, n int, `x.y` int"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, 1, 2) for k, v in enumerate(vectors)], VECTORS).repartition(3)


def test_eigenpairs_match_a_plain_decomposition():
    rng = np.random.default_rng(1)
    for size, spread in ((1, 1.0), (3, 5.0), (40, 0.01), (150, 0.001), (150, 0.0)):
        basis = np.linalg.qr(rng.standard_normal((size, size)))[0]
        values = np.sort(1 + spread * rng.random(size))[::-1] if spread else np.r_[np.full(3, 2.0), np.zeros(size - 3)]
        matrix = basis * values @ basis.T
        got, vectors = leading_eigenpairs(lambda w: matrix @ w, size, 4)
        assert np.allclose(got, values[:4], rtol=1e-13, atol=1e-13)
        assert np.abs(matrix @ vectors - vectors * got).max() < 1e-13 * values[0] * 10
        assert np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-13)


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(2)
    half = rng.standard_normal((12, 12))
    matrix, right = half + half.T, rng.standard_normal((12, 3))
    assert np.allclose(matrix @ minres(lambda v: matrix @ v, right, 14), right, atol=1e-6)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 6)) * [3, 2, 1.5, 1, .5, .2]).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], vectors[0], vectors[0]]
    grid = on_grid(table(spark, vectors + odd))
    assert grid.count() == 302
    model = fit_whitening(grid)
    x = np.floor(np.array(vectors) * 256).astype(int)
    centred = x - x.mean(axis=0)
    values, axes = (a[..., ::-1] for a in np.linalg.eigh(centred.T @ centred / len(x)))
    assert (model.count, model.sums) == (300, x.sum(axis=0).tolist())
    assert np.allclose(model.variances, values[:4], rtol=1e-12)
    assert model.identity_error < 1e-12 and abs(model.total_variance / values.sum() - 1) < 1e-12
    rows = {(r.id, r.component): r for r in whitened(grid, model).collect()}
    assert len(rows) == 302 * 4
    want = centred @ (axes[:, :4] / np.sqrt(values[:4]))
    for k in range(300):
        for c in range(4):
            r = rows[k, c + 1]
            sign = np.sign(model.components[:, c] @ axes[:, c])
            assert r.whitened == pytest.approx(sign * want[k, c], abs=1e-9)
            assert r.deviation == int(((300 * x[k] - x.sum(axis=0)) ** 2).sum())
            assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-9)


def test_vectors_without_variance_and_huge_entries(spark):
    assert fit_whitening(on_grid(table(spark, [None, []]))) is None
    same = fit_whitening(on_grid(table(spark, [[1.0, 2.0]] * 4)))
    assert same.count == 1 and len(same.variances) == 0
    wide = on_grid(table(spark, [[2.0 ** 40, 0.0], [0.0, 1.0], [-2.0 ** 40, 5.0]]))
    assert {r.deviation for r in whitened(wide, fit_whitening(wide)).collect()} == {None, (3 * 256 - 1536) ** 2}
