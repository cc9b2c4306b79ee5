"""Whitening against a plain eigen decomposition of all distinct vectors."""

from __future__ import annotations

import numpy as np
import pytest

from rxcycle.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, x string"


def table(spark, vectors: list):
    return spark.createDataFrame([(i, v, 7, "clash") for i, v in enumerate(vectors)], SCHEMA)


def check(rows, vectors: dict[int, list], count: int) -> None:
    x = {i: np.floor(np.array(v, dtype=np.float32).astype(float) * 256).astype(int) for i, v in vectors.items()}
    distinct = np.array(sorted({tuple(v) for v in x.values()}))
    values, turn = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, turn = values[::-1], turn[:, ::-1]
    assert len(rows) == len(x) * count
    for k in range(count):
        part = {r.vec_id: r for r in rows if r.component == k + 1}
        assert set(part) == set(x)
        want = np.array([(x[i] - distinct.mean(axis=0)) @ turn[:, k] / np.sqrt(values[k]) for i in part])
        found = np.array([r.whitened for r in part.values()])
        assert min(abs(want - found).max(), abs(want + found).max()) < 1e-9
        for i, r in part.items():
            assert r.n == len(distinct) and r.identity_error < 1e-9
            assert r.deviation == ((len(distinct) * x[i] - distinct.sum(axis=0)) ** 2).sum()
            assert r.explained == pytest.approx(values[k] / values.sum())


def test_equals_eigen_decomposition(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((120, 6)) * [9, 5, 3, 2, 1, 0.5] + 40).tolist()
    vectors = [*good, good[0], good[0], None, [], [1.0], [None] * 6, [float("nan")] + [1.0] * 5,
               [float("inf")] * 6, [1e30] * 6, [0.0] * 6]
    kept = {i: v for i, v in enumerate(vectors) if i < 122 or i == len(vectors) - 1}
    check(whiten(table(spark, vectors)).collect(), kept, 4)


def test_directions_without_variance_have_no_component(spark):
    rng = np.random.default_rng(5)
    two = rng.standard_normal((50, 2)) * [4, 1]
    flat = np.hstack([two, two[:, :1], np.full((50, 1), 3.0)]).tolist()
    check(whiten(table(spark, flat)).collect(), dict(enumerate(flat)), 2)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(table(spark, vectors)).collect() == []


def test_large_values_keep_their_precision(spark):
    rows = [([10**14 + a, -10**14 + b],) for a in range(5) for b in range(0, 9, 4)]
    fit = fit_whitening(spark.createDataFrame(rows, "x array<long>"))
    assert fit.sums == [sum(r[0][k] for r in rows) for k in (0, 1)]
    assert fit.values == pytest.approx([32 / 3, 2])
    assert fit.deviations(np.array([[10**14 + 2, -10**14 + 4], [2 * 10**14, 0]])) == [0, None]
