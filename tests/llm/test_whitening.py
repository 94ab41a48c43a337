"""Whitening against a plain eigendecomposition and exact sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from portico.llm import queries, whitening
from tests.conftest import data_root


def scaled(rows):
    return np.array([[math.floor(1024 * c) + 100000 for c in v] for v in rows], object)


def test_matches_plain_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(400, 6)) * [3, 2, 1, .5, .25, .1] + 7).astype(np.float32).tolist()
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [float("nan")] * 6), (904, [math.inf] * 6), (905, [1.0])]
    table = [(i, v, "w") for i, v in [*enumerate(rows), *odd]]
    docs = spark.createDataFrame(table, "vec_id long, embedding array<float>, whitened string").repartition(5)
    model = whitening.fit_whitening(docs, components=4)
    x = scaled(rows)
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.astype(float).T, bias=True))
    assert model.n == n
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-10)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    assert np.allclose(np.abs((model.components * vectors.T[::-1][:4]).sum(1)), 1, atol=1e-12)
    out = whitening.whiten(docs, model)
    got = {r.vec_id: r for r in out.collect()}
    assert sorted(got) == list(range(n))
    expected = (x - sums / n).astype(float) @ model.components.T / np.sqrt(model.variances)
    for i in range(n):
        assert int(got[i].deviation) == ((n * x[i] - sums) ** 2).sum()
        assert np.allclose(got[i].whitened, expected[i], atol=1e-9)
    assert whitening.identity_error(out, model) < 1e-9


@pytest.mark.parametrize("rows", [
    [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]],  # both variances equal
    [[2.0, 4.0, 1.0], [1.0, 2.0, 1.0], [0.0, 0.0, 1.0]],  # one direction only
    [[3e30, 1.0], [-2e30, 5.0], [1e30, -4.0]],  # beyond 64-bit integers
    [[5.0], [7.0]]])
def test_degenerate_tables(spark, rows):
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(docs)
    rank = np.linalg.matrix_rank(np.array(rows) - np.mean(rows, 0)) if max(map(max, rows)) < 1e6 else 2
    assert len(model.components) == rank
    assert np.allclose(model.components @ model.components.T, np.eye(rank), atol=1e-12)
    out = whitening.whiten(docs, model)
    assert out.count() == len(rows)
    assert whitening.identity_error(out, model) < 1e-6


def test_no_variance_and_no_rows(spark):
    for rows in ([], [(1, [2.0, 3.0]), (2, [2.0, 3.0])], [(1, None)]):
        docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        model = whitening.fit_whitening(docs)
        assert len(model.components) == 0
        assert whitening.whiten(docs, model).count() == (len(rows) if len(rows) == 2 else 0)
        assert whitening.identity_error(whitening.whiten(docs, model), model) == 0


def test_polynomial_and_roots(spark):
    rng = np.random.default_rng(5)
    half = rng.integers(-9, 9, (7, 5)).astype(object)
    matrix = half.dot(half.T)  # rank 5, so 0 is a double root
    found = whitening.characteristic_polynomial(spark, matrix)
    assert np.allclose(np.array(found[::-1], float), np.poly(matrix.astype(float)), rtol=1e-6, atol=1e-3 * max(map(abs, found)))
    roots = whitening.largest_roots(found, 9)
    assert roots == [math.ceil(v) for v in np.linalg.eigvalsh(matrix.astype(float))[::-1][:5]]


def test_query_lists_every_vector_and_component(spark):
    out = queries.whitened_embeddings(spark, f"{data_root()}/sf0.001").toPandas()
    assert out.groupby("vec_id").component.apply(list).map(lambda c: sorted(c) == list(range(1, 9))).all()
    assert out.identity_error.nunique() == 1 and out.identity_error[0] < 1e-4
    assert out.groupby("component").explained.first().is_monotonic_decreasing
