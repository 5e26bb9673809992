"""Whitening against numpy's own decompositions, on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from tablewright.llm import singular_values, whitening

rng = np.random.default_rng(4)


@pytest.mark.parametrize(
    "matrix",
    [
        rng.normal(size=(20, 20)) * np.logspace(0, -9, 20),
        np.eye(6),
        np.zeros((3, 3)),
        np.ones((5, 5)),
        np.diag([3.0, 3, 3, 1, 0]),
        np.array([[2.0]]),
        np.kron(np.eye(4), rng.normal(size=(4, 4))),
    ],
)
def test_values_and_directions(matrix):
    a, b, right = singular_values.bidiagonalise(matrix)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.allclose(right @ right.T, np.eye(len(a)), atol=1e-13)
    assert np.allclose(singular_values.squared_singular_values(a, b), want, rtol=1e-10, atol=1e-14 * want[0] + 1e-300)
    values, directions = singular_values.leading_directions(matrix, 4, 1e-20)
    assert len(values) == min(4, (want > 1e-20).sum())
    assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * values, atol=1e-12 * (want[0] + 1))


def test_whitened_embeddings_equal_a_plain_version(spark, tmp_path):
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).astype("f4").tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:50] + [vectors[0]] * 40)]
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(np.array(vectors, "f8") * 256)
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * 390 and {r.n for r in got} == {len(fit)} and all(r.identity_error < 1e-10 for r in got)
    for r in got:
        own, e, v = x[r.vec_id] if r.vec_id < 300 else x[(r.vec_id - 300) * (r.vec_id < 350)], values[-r.component], directions[:, -r.component]
        assert r.deviation == int(((len(fit) * own - fit.sum(0)) ** 2).sum())
        assert abs(r.whitened) == pytest.approx(abs((own - fit.mean(0)) @ v) / np.sqrt(e), rel=1e-8, abs=1e-8)
        assert r.explained == pytest.approx(e / values.sum())


def test_tables_without_variance(spark, tmp_path):
    for name, rows in (("none", []), ("null", [(1, None)]), ("one", [(1, [0.5, 2.0]), (2, [0.5, 2.0])])):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert whitening.whitened_embeddings(spark, str(tmp_path / name)).count() == 0
