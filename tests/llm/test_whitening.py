"""Whitening against a full eigendecomposition and exact whole-number sums."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from tagflow.llm.whitening import (eigenvalues_above, fit_whitening, fixed_point,
                                   leading_eigenpairs, whiten, whitened_embeddings)


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 9), st.integers(0, 10 ** 6), st.booleans())
def test_counts_of_eigenvalues(size, seed, no_diagonal):
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(size, size))
    matrix += matrix.T
    if no_diagonal:
        np.fill_diagonal(matrix, 0)
    for shift in (0.0, 0.37, -1.1):
        values = np.linalg.eigvalsh(matrix)
        if np.abs(values - shift).min() > 1e-9:
            assert eigenvalues_above(matrix, shift) == (values > shift).sum()


@pytest.mark.parametrize("values", [
    [5, 4.999999, 4.99, 1, .5, .1], [3, 3, 3, 1, 1, 0], [1, 1, 1, 1, 1, 1], [7, 0, 0, 0, 0, 0],
    [1e-9, 1e-10, 0, 0, 0, 0], [0] * 6])
def test_leading_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(6, 6)))[0]
    matrix = (turn * values) @ turn.T
    got, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 4)
    want = [v for v in values[:4] if v > 0]
    assert np.allclose(got, want, rtol=1e-9, atol=1e-14) and vectors.shape == (6, len(want))
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * got, atol=1e-13 + 1e-13 * max(values))


def test_embeddings(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(1, 3, 12)).astype(np.float32)
    vectors[5:9] = vectors[4]
    odd = [(900, None, 1), (901, [None] + [1.0] * 11, 1), (902, [float("nan")] * 12, 1),
           (903, [float("-inf")] * 12, 1)]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, whitened int")
    frame.repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 300 * 8 and set(got["n"]) == {300}
    x = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ turn[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = got["whitened"].to_numpy().reshape(300, 8)
    assert np.allclose(np.abs(found), np.abs(white), atol=1e-9)
    assert np.allclose(found.T @ found / 300, np.eye(8), atol=1e-9)
    assert np.allclose(got["explained"][:8], values[::-1][:8] / values.sum(), rtol=1e-9)
    exact = [sum(int(300 * a - s) ** 2 for a, s in zip(v, x.sum(axis=0))) for v in x]
    assert got["deviation"].to_numpy().reshape(300, 8)[:, 3].tolist() == exact
    assert got["identity_error"].max() < 1e-9 and got["identity_error"].nunique() == 1


def test_short_huge_and_equal_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0]), (3, []), (4, [1e300, -2.0]), (5, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "id long, v array<double>").select(
        "id", fixed_point("v", 10, 7).alias("v"))
    model = fit_whitening(frame, "v", fill=7)
    x = [[17, 27], [17, 7], [7, 7], [2 ** 52 + 7, -13], [17, 27]]
    sums = [sum(c) for c in zip(*x)]
    got = {r.id: r for r in whiten(frame, model, "id", "v").collect()}
    assert [int(got[i + 1].deviation) for i in range(5)] == [
        sum((5 * a - s) ** 2 for a, s in zip(v, sums)) for v in x]
    same = frame.filter("id in (1, 5)")
    assert [(r.deviation, r.whitened) for r in whiten(same, fit_whitening(same, "v"), "id", "v")
            .collect()] == [(0, [])] * 2
    assert fit_whitening(frame.limit(0), "v") is None
