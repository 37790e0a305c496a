"""Whitening against dense linear algebra. All vectors are made up for the tests."""

from __future__ import annotations

from fractions import Fraction
from math import inf, nan

import numpy as np
import pytest

from cuvee.llm import whitening as wh


def exact_polynomial(matrix) -> list[int]:
    """By the Faddeev-LeVerrier recursion in fractions."""
    a = np.array([[Fraction(x) for x in row] for row in matrix], object)
    m, out = np.zeros_like(a) + Fraction(0), [Fraction(1)]
    eye = np.array([[Fraction(int(i == j)) for j in range(len(a))] for i in range(len(a))], object)
    for k in range(1, len(a) + 1):
        m = a.dot(m) + out[-1] * eye
        out.append(-sum((a.dot(m))[i, i] for i in range(len(a))) / k)
    return [int(c) for c in out]


@pytest.mark.parametrize("rank", [1, 3, 7])
def test_polynomial_is_exact(spark, rank):
    x = np.random.default_rng(rank).integers(-(10**6), 10**6, (rank, 7)).astype(object)
    matrix = x.T.dot(x).tolist()
    assert wh.characteristic_polynomial(spark, matrix) == exact_polynomial(matrix)


def test_repeated_roots_and_their_components():
    # Eigenvalues 9, 9, 4, 4, 1 and 0, turned by a matrix with whole entries.
    turn = np.array([[1, 1, 1, 1, 0, 0], [1, -1, 1, -1, 0, 0], [1, 1, -1, -1, 0, 0], [1, -1, -1, 1, 0, 0], [0, 0, 0, 0, 2, 0], [0, 0, 0, 0, 0, 2]])
    matrix = (turn.T @ np.diag([9, 4, 9, 1, 4, 0]) @ turn).tolist()
    roots = wh.largest_roots(exact_polynomial(matrix), 6)
    assert np.allclose([float(r) for r in roots], [36, 36, 16, 16, 4], rtol=1e-15)
    axes = wh.components(matrix, roots)
    assert np.allclose(axes.T @ axes, np.eye(5), atol=1e-15)
    assert np.allclose(np.array(matrix) @ axes, axes * [36, 36, 16, 16, 4], atol=1e-13)


def test_rows_match_dense_algebra(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10)) / 4
    vectors = [(i, v, 1) for i, v in enumerate(x.tolist())] + [(7, x[7].tolist(), 2), (None, x[8].tolist(), 3), (900, x[9, :4].tolist(), 4)]
    odd = [(901, None, 0), (902, [None] + [0.0] * 9, 0), (903, [nan] * 10, 0), (904, [inf] * 10, 0), (905, [1e300] * 10, 0)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, component int")
    got = wh.whiten(df, count=4).toPandas()
    whole = np.floor(1024 * np.array([v + [0.0] * (10 - len(v)) for _, v, _ in vectors]))
    centred = whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(whole))
    assert len(got) == 4 * len(vectors) and set(got["n"]) == {len(vectors)} and got["identity_error"].max() < 1e-12
    ids = np.array([-1 if i is None else i for i, _, _ in vectors])
    deviations = {int(i): {int(((len(whole) * r - whole.sum(axis=0)) ** 2).sum()) for r in whole[ids == i]} for i in ids}
    for c, rows in got.groupby("component"):
        want = centred @ axes[:, -c] / values[-c] ** 0.5
        rows = rows.assign(vec_id=rows["vec_id"].fillna(-1).astype(int)).sort_values("vec_id", kind="stable")
        have, want = rows["whitened"].to_numpy(), want[np.argsort(ids, kind="stable")]
        assert np.allclose(have * np.sign(have @ want), want, atol=1e-9)
        assert np.allclose(rows["explained"], values[-c] / values.sum())
        assert all(int(d) in deviations[i] for i, d in zip(rows["vec_id"], rows["deviation"]))


def test_no_variance_gives_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert wh.whiten(df).collect() == [] and wh.whiten(df.limit(0)).collect() == []
    line = wh.whiten(df.union(spark.createDataFrame([(3, [2.0, 2.0])], df.schema)))
    assert [(r["vec_id"], abs(round(r["whitened"], 6)), r["explained"]) for r in line.orderBy("vec_id").collect()] == [(1, 0.707107, 1.0), (2, 0.707107, 1.0), (3, 1.414214, 1.0)]
