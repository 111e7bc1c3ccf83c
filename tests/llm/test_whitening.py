"""Whitening against numpy's eigenvalues and exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from rivulet.llm.whitening import leading_eigenpairs, positive_count, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def test_inertia_counts_positive_eigenvalues():
    draw = np.random.default_rng(0)
    for size in (1, 2, 5, 12):
        for _ in range(40):
            half = draw.integers(-3, 4, size=(size, size)).astype(float)
            matrix = half + half.T
            values = np.linalg.eigvalsh(matrix)
            if np.abs(values).min() > 1e-9:
                assert positive_count(matrix) == (values > 0).sum()
    assert positive_count(np.array([[0.0, 1.0], [1.0, 0.0]])) == 1
    assert positive_count(np.zeros((3, 3))) == 0


@pytest.mark.parametrize("values", [[9, 5, 4, 1], [3, 3, 3, 1], [2, 2 - 1e-9, 1, 0], [1e9, 1, 1e-2, 1e-9], [0, 0, 0, 0], [5, 0, 0, 0]])
def test_leading_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4)))[0]
    matrix = turn @ np.diag(values).astype(float) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 3)
    want = [v for v in values[:3] if v > 3e-12 * max(values)]
    assert np.allclose(found, want, rtol=0, atol=1e-12 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * max(values))


def test_matches_plain_whitening(spark):
    draw = np.random.default_rng(4)
    kept = [(i, [float(np.float32(c)) for c in 5 + draw.normal(size=10) * np.arange(1, 11)]) for i in range(300)]
    kept += [(None, kept[0][1]), (7, kept[7][1])]
    odd = [(900, None), (901, [1.0] * 9 + [None]), (902, [float("nan")] * 10), (903, [float("-inf")] * 10)]
    rows = [(i, v, "x", None) for i, v in kept + odd]
    found = whiten_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()
    x = np.floor(1024 * np.array([v for _, v in kept])).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / len(x)
    values, vectors = np.linalg.eigh(covariance)
    assert len(found) == 8 * len(kept) and (found.n == len(kept)).all()
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    deviation = {i: sum(int(c) ** 2 for c in len(x) * row - x.sum(axis=0)) for (i, _), row in zip(kept, x)}
    assert {r.vec_id: r.deviation for r in found.dropna().itertuples()} == {i: d for i, d in deviation.items() if i is not None}
    for component in range(1, 9):
        mine = found[(found.component == component) & found.vec_id.notna()].drop_duplicates("vec_id").sort_values("vec_id")
        want = centred[:300] @ vectors[:, -component] / np.sqrt(values[-component])
        got = mine.whitened.to_numpy()
        assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-9)
        assert np.allclose(mine.explained, values[-component] / values.sum(), rtol=1e-9)


def test_tables_without_variance_and_large_components(spark):
    for rows in ([], [(1, None, None, None)], [(1, [1.0, 2.0], None, None)] * 3, [(1, [], None, None)]):
        assert whiten_vectors(spark.createDataFrame(rows, SCHEMA)).collect() == []
    large = [(1, [3e38, 1.0], None, None), (2, [1.0], None, None), (3, [2.0, 7.0], None, None)]
    found = whiten_vectors(spark.createDataFrame(large, SCHEMA)).where("component = 1").collect()
    assert len(found) == 3 and all(np.isfinite(r.whitened) and r.deviation is None for r in found)
