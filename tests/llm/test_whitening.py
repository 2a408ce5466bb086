"""Whitened embeddings against a full eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marketlake.llm.whitening import leading_components, squared_distances, whitened

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def test_coordinates_equal_a_full_decomposition(spark):
    draw = np.random.default_rng(8)
    vectors = draw.standard_normal((300, 12)) * np.linspace(1, 3, 12)
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(vectors)]
    rows += [rows[5], (5, rows[6][1], 0, ""), (None, rows[7][1], 0, ""), (900, None, 0, ""), (901, [], 0, ""), (902, [None] * 12, 0, ""),
             (903, [math.nan] * 12, 0, ""), (904, [math.inf] + [0.0] * 11, 0, "")]
    found = whitened(spark.createDataFrame(rows, SCHEMA).repartition(4), 5).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows[:303]], np.float32).astype(float)).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    assert len(found) == 5 * n and set(found["n"]) == {n}
    values, axes = np.linalg.eigh(np.cov((x - total / n).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - total / n) @ axes / np.sqrt(values)
    assert sorted(map(int, found[found["component"] == 1]["deviation"])) == sorted(((n * x - total) ** 2).sum(1).tolist())
    for c in range(5):
        rows_of = found[found["component"] == c + 1]
        got = rows_of[rows_of["vec_id"] == 20]["whitened"].item()
        sign = np.sign(got * expected[20, c])
        assert np.allclose(sorted(rows_of["whitened"]), sorted(sign * expected[:, c]), atol=1e-9)
        assert np.allclose(rows_of["explained"], values[c] / values.sum(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    one = spark.createDataFrame([(1, [0.5, 2.0], 0, "")], SCHEMA)
    assert whitened(one).count() == whitened(one.union(one)).count() == whitened(one.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], 0, "") for i in range(9)], SCHEMA)
    assert {r["component"] for r in whitened(line).collect()} == {1}
    with pytest.raises(ValueError, match="one length"):
        whitened(one.union(spark.createDataFrame([(2, [1.0], 0, "")], SCHEMA)))


@pytest.mark.parametrize("size, wanted, rank", [(300, 10, 300), (150, 32, 150), (40, 32, 12), (6, 32, 6)])
def test_components_reach_double_precision(size, wanted, rank):
    draw = np.random.default_rng(size)
    half = draw.standard_normal((size, rank)) / np.arange(1, rank + 1) ** 0.3
    matrix = half @ half.T
    values, axes = leading_components(lambda b: matrix @ b, size, wanted)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:wanted], rtol=0, atol=1e-12 * values[0])
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ axes - axes * values).max() < 1e-11 * values[0]


def test_distances_are_exact_beyond_64_bits():
    x = np.array([[2**30, -5], [3, 7]])
    n, total = 10**12, np.array([10**15, 11])
    assert squared_distances(x, n, total) == [sum((n * int(a) - int(t)) ** 2 for a, t in zip(row, total)) for row in x]
