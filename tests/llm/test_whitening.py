"""Whitening against the plain eigenvectors of the covariance; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from ridelake.llm import whitening

SCHEMA = "vec_id bigint, embedding array<double>, v string, whitened string, size int"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "taken", "taken", 1) for k, v in enumerate(vectors)], SCHEMA)


def test_components_equal_those_of_the_covariance(spark):
    """The dimensions differ in scale by a factor of a million, and some rows repeat."""
    r = np.random.default_rng(1)
    rows = r.normal(size=(400, 6)) @ np.diag([1000, 100, 10, 1, 0.1, 0.001]) @ r.normal(size=(6, 6)) + 5000
    rows = np.concatenate([rows, rows[:40], [rows[0]] * 100])
    odd = [None, [], [None] * 6, [1.0, 2.0], [float("nan")] * 6, [float("inf"), *[0.0] * 5]]
    docs = table(spark, [*rows.tolist(), *odd])
    found = whitening.fit(docs)
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    assert found.n == len(rows) and np.allclose(found.variances[:5], values[::-1][:5], rtol=1e-6)
    assert np.allclose(np.abs(np.sum(found.components[:4] * vectors.T[::-1][:4], axis=1)), 1)
    white = np.array([x.whitened for x in whitening.whiten(docs, found).orderBy("vec_id").collect()])
    assert len(white) == len(rows) and np.abs(np.cov(white.T, bias=True) - np.eye(6)).max() < 1e-6
    assert whitening.identity_error(docs, found) < 1e-6


def test_dimensions_without_variance_give_no_component(spark):
    r = np.random.default_rng(2).normal(size=(50, 2))
    docs = table(spark, [[a, b, a + b, 7.0] for a, b in r.tolist()])
    assert len(whitening.fit(docs).variances) == 2
    same = table(spark, [[1.0, 2.0]] * 5)
    found = whitening.fit(same)
    assert len(found.variances) == 0 and [x.whitened for x in whitening.whiten(same, found).collect()] == [[]] * 5
    assert whitening.fit(docs.limit(0)) is None


def test_deviations_are_exact(spark):
    rows = np.random.default_rng(3).integers(0, 2**20, size=(30, 4))
    docs = table(spark, rows.astype(float).tolist())
    got = docs.select("vec_id", whitening.squared_deviation(whitening.fit(docs))("embedding").alias("d")).collect()
    want = [sum((30 * int(x) - int(s)) ** 2 for x, s in zip(row, rows.sum(axis=0), strict=True)) for row in rows]
    assert [r.d for r in sorted(got)] == want
