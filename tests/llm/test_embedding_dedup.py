"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tagflow.llm import embedding_dedup


def made_up_vectors(n, width):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(12, width))
    rows = centres[rng.integers(0, 12, n)] + rng.normal(scale=0.12, size=(n, width))
    rows[:20] = rows[0]
    rows[20:30] = rows[20] * np.arange(1, 11)[:, None]
    return rows.astype(np.float32)


@pytest.mark.parametrize("cell_rows", [40, 10_000])
def test_all_links_are_found(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 32)
    vectors = made_up_vectors(500, 8)
    rows = [(i + 5, [float(x) for x in v], i % 3) for i, v in enumerate(vectors)]
    odd = [(1, None, 1), (2, [0.0] * 8, 1), (3, [float("nan")] + [1.0] * 7, 1),
           (4, [None] + [1.0] * 7, 1), (900, rows[7][1], None), (901, [float("inf")] * 8, 1),
           (902, [1.0, 2.0], 1), (903, [2.0, 4.0], 1), (904, [], 1), (905, [1e30] * 8, 9)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(
        frame, cell_rows=cell_rows).collect()}
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.arange(500) % 3
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(500, dtype=bool)
    root = np.arange(500)
    for _ in range(500):
        root = np.minimum(root, np.where(linked, root, 500).min(axis=1))
    assert [got[i + 5].n_links for i in range(500)] == linked.sum(axis=1).tolist()
    assert [got[i + 5].component_id - 5 for i in range(500)] == root.tolist()
    assert {i: (r.n_links, r.component_id) for i, r in got.items() if i < 5 or i > 899} == {
        1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (0, 4), 900: (0, 900), 901: (0, 901), 902: (1, 902),
        903: (1, 902), 904: (0, 904), 905: (0, 905)}
    assert len(got) == 510 and all(r.kept == (i == r.component_id) for i, r in got.items())


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicate_vectors(frame).count() == 0
