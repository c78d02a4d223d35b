"""Whitened embeddings against numpy's own decomposition and exact integer sums."""

from __future__ import annotations

import numpy as np
import pytest

from dinewise.llm.whitening import grid_vectors, leading_components, packed, unpacked, whitened

import pyarrow as pa

SCHEMA = "vec_id long, embedding array<double>"


def _vectors(count=400, size=24):
    draw = np.random.default_rng(5)
    return draw.standard_normal((count, size)) @ np.diag(np.linspace(3, 0.3, size)) @ draw.standard_normal((size, size))


def test_components_of_a_table(spark):
    vectors = _vectors()
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(i, vectors[0].tolist()) for i in (1000, 1001, 1001)]
    odd = [(2000, None), (2001, [None, *vectors[1][1:].tolist()]), (2002, [float("nan")] * 24), (2003, [float("inf")] * 24),
           (2004, [1.0, 2.0]), (2005, []), (2006, [1e300] * 24)]
    table = spark.createDataFrame(rows + odd + [(None, vectors[2].tolist())], SCHEMA).selectExpr("*", "1 AS n", "'x' AS component")
    got = whitened(table.repartition(5)).collect()

    grid = [[int(x) for x in row] for row in np.floor(64 * vectors) + 1_000_000]
    distinct = np.unique(np.array(grid), axis=0)
    n, totals = len(distinct), [sum(column) for column in zip(*distinct.tolist(), strict=True)]
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 16 * (len(rows) + 1) and {r.vec_id for r in got} == {None, *(i for i, _ in rows)}
    found = {(r.vec_id, r.component): r for r in got}
    for component in range(1, 17):
        expected = (np.array(grid) - distinct.mean(axis=0)) @ directions[:, -component] / np.sqrt(values[-component])
        own = np.array([found[i, component].whitened for i in range(len(vectors))])
        assert np.allclose(own, expected * np.sign(own @ expected), atol=1e-8)
    for r in got:
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        if r.vec_id is not None and r.vec_id < 400:
            assert int(r.deviation) == sum((n * x - s) ** 2 for x, s in zip(grid[r.vec_id], totals, strict=True))


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 2.0]], [None, []]])
def test_tables_without_variance(spark, vectors):
    assert whitened(spark.createDataFrame(list(enumerate(vectors)), SCHEMA)).count() == 0


def test_few_directions_and_very_large_entries(spark):
    rows = [(i, [float(i), 2.0 * i, 1e13 * (i % 2)]) for i in range(50)]
    got = whitened(spark.createDataFrame(rows, SCHEMA)).where("vec_id = 7").collect()
    points = [[int(np.floor(64 * x)) for x in row] for _, row in rows]
    totals = [sum(column) for column in zip(*points, strict=True)]
    assert {int(r.deviation) for r in got} == {sum((50 * x - s) ** 2 for x, s in zip(points[7], totals, strict=True))}
    line = whitened(spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(50)], SCHEMA))
    assert {r.component for r in line.collect()} == {1}


def test_close_eigenvalues_give_orthogonal_components():
    draw = np.random.default_rng(8)
    basis, _ = np.linalg.qr(draw.standard_normal((40, 40)))
    for values in (np.ones(40), np.repeat([3.0, 3.0 - 1e-12, 1, 0.5], 10), np.linspace(5, 1, 40)):
        matrix = basis @ np.diag(values) @ basis.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = leading_components(matrix, 16)
        assert np.allclose(found, np.sort(values)[::-1][:16], atol=1e-12)
        assert np.abs(vectors.T @ vectors - np.eye(16)).max() < 1e-12
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12


def test_packed_grid_vectors():
    points = pa.array([[0.0, 1.5], [-1.99, 2.0], [900.0, -1e9], [3e12, 0.0]])
    _, grid = grid_vectors(points, 2)
    again = unpacked(pa.array(packed(grid)), 2)
    assert sorted(again.tolist()) == sorted(grid.tolist())
    assert [len(x) for x in packed(grid)] == [2, 4, 16, 16]
