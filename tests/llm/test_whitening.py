"""Whitening against a dense eigendecomposition, on small made-up vectors."""

import numpy as np
import pytest

from cargolens.llm.whitening import fit_whitening, largest_eigenpairs, usable, whiten


def test_pairs_of_a_wide_matrix_equal_a_dense_solver():
    rows = np.random.default_rng(3).standard_normal((900, 300)) * np.linspace(2, 1, 300)
    matrix = rows.T @ rows / 900
    values, vectors = largest_eigenpairs(lambda block: matrix @ block, 300, 16)
    expected, own = np.linalg.eigh(matrix)
    assert np.allclose(values, expected[::-1][:16], rtol=1e-12)
    assert np.allclose(np.abs((own[:, ::-1][:, :16] * vectors).sum(0)), 1, atol=1e-12)


@pytest.fixture(scope="module")
def table(spark):
    """Vectors far from the origin, copies, and rows that cannot be used."""
    rng = np.random.default_rng(5)
    good = 1e6 + np.floor(rng.standard_normal((200, 8)) * np.arange(1, 9) * 10)
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(np.vstack([good, np.repeat(good[:1], 100, axis=0)]))]
    odd = [None, [], [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    rows += [(1000 + i, v, 0.5) for i, v in enumerate(odd)]
    return good, spark.createDataFrame(rows, "vec_id long, embedding array<double>, at double").repartition(5)


def test_whitened_vectors_have_unit_covariance(table):
    good, df = table
    fit = fit_whitening(df, components=5)
    assert fit.n == 200 and fit.identity_error < 1e-12
    covariance = np.cov(good.T, bias=True)
    assert np.allclose(fit.eigenvalues, np.linalg.eigvalsh(covariance)[::-1][:5], rtol=1e-12) and np.isclose(fit.total_variance, np.trace(covariance))
    out = {r.vec_id: r.whitened for r in whiten(df, fit).collect()}
    found = np.array([out[i] for i in range(200)])
    assert np.abs(found.T @ found / 200 - np.eye(5)).max() < 1e-12 and np.abs(found.mean(0)).max() < 1e-12
    assert out[250] == out[0] and all(out[1000 + i] is None for i in range(6))


def test_constant_and_empty_tables_have_no_component(spark, table):
    _, df = table
    assert whiten(df.limit(0), fit_whitening(df.limit(0))).count() == 0
    same = df.where("vec_id >= 200 and vec_id < 300")
    assert {tuple(r.whitened) for r in whiten(same, fit_whitening(same)).collect()} == {()}
    assert df.where(usable(df.embedding)).count() == 302
