"""Whitening against a plain eigendecomposition, on small vectors built here."""

from __future__ import annotations

import numpy as np
import pytest

from beatstar.llm import whitening

SCHEMA = "vec_id long, embedding array<long>, whitened string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    mixed = np.floor(rng.normal(size=(400, 6)) @ np.diag([90, 40, 20, 9, 4, 2]) @ rng.normal(size=(6, 6))).astype(int) + 1_000_000
    twin = np.concatenate([mixed, mixed[:, :1] * 2, np.full((400, 1), 7)], axis=1)  # a dependent and a constant dimension
    return np.concatenate([twin, twin[:50]])


def test_components_equal_an_eigendecomposition(spark, rows):
    odd = [None, [], [1, None, *[1] * 6], [5, 6]]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in enumerate([*rows.tolist(), *odd])], SCHEMA).repartition(5)
    model = whitening.fit(vectors)
    centred = rows - rows.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    assert model.n == len(rows) and model.components.shape == (8, 6)
    np.testing.assert_allclose(model.variances, values[:1:-1], rtol=1e-9)
    np.testing.assert_allclose(np.abs((model.components * directions[:, :1:-1]).sum(axis=0)), 1, atol=1e-9)
    assert abs(model.total_variance / values.sum() - 1) < 1e-12
    assert whitening.identity_error(vectors, model) < 1e-9

    found = whitening.transform(vectors, model).withColumn("deviation", whitening.squared_deviation(model)).collect()
    assert sorted(r.vec_id for r in found) == list(range(len(rows)))
    exact = ((len(rows) * rows.astype(object) - rows.sum(axis=0)) ** 2).sum(axis=1)
    assert all(r.deviation == exact[r.vec_id] for r in found)
    np.testing.assert_allclose(np.cov(np.array([r.whitened for r in found]).T, bias=True), np.eye(6), atol=1e-9)


def test_vectors_of_fractions_and_the_number_of_components(spark):
    values = np.random.default_rng(9).normal(size=(200, 5)) * [1e4, 1, 1e-3, 1, 1]
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate([*values.tolist(), [float("nan")] * 5, [float("inf")] * 5])], "vec_id long, embedding array<double>")
    model = whitening.fit(vectors, most=2)
    assert model.n == 200 and model.components.shape == (5, 2)
    full = whitening.fit(vectors)
    # The smallest variance is 1e14 times smaller than the largest.
    assert abs(full.variances[-1] / np.linalg.svd(values - values.mean(axis=0))[1][-1] ** 2 * 200 - 1) < 1e-6


def test_tables_without_variance(spark):
    for rows in ([], [(1, None, "")], [(None, [3, 4], ""), (None, [3, 4], "")]):
        vectors = spark.createDataFrame(rows, SCHEMA)
        model = whitening.fit(vectors)
        assert model.components.shape[1] == 0 and whitening.identity_error(vectors, model) == 0
        assert whitening.transform(vectors, model).count() == (2 if len(rows) == 2 else 0)
