"""Whitened vectors against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from quantlane.llm.whitening import leading_eigenvectors, whiten


def covariance(spectrum, seed=0):
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(spectrum),) * 2))
    return rotation * spectrum @ rotation.T


@pytest.mark.parametrize("spectrum", [
    np.linspace(1, 2, 80), 10.0 ** -np.arange(80), np.append(np.arange(1, 9), np.zeros(72)), np.arange(1.0, 6),
    np.append(np.full(5, 3.0), np.linspace(0.1, 2, 200))], ids=["flat", "steep", "few", "small", "ties"])
def test_leading_eigenvectors_match_a_direct_method(spectrum):
    matrix = covariance(spectrum)
    calls = []

    def apply(block):
        calls.append(block.shape)
        return matrix @ block

    values, vectors, products = leading_eigenvectors(apply, len(matrix), 5)
    assert np.allclose(values, np.sort(spectrum)[::-1][:5], rtol=1e-10, atol=1e-12 * spectrum.max())
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-12)
    assert np.abs(products - vectors * values).max() <= 1e-12 * spectrum.max()
    assert len(calls) < 80


def direct(vectors, components):
    x = np.floor(1024 * vectors).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, found = np.linalg.eigh(centred.T @ centred / n)
    values, found = values[::-1][:components], found[:, ::-1][:, :components]
    return ((n * x - total) ** 2).sum(axis=1), centred @ found / np.sqrt(values), values


def test_whitened_vectors_match_a_direct_method(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 40)) * np.linspace(0.5, 2, 40)
    vectors[20:60] = vectors[20]
    odd = [(1, None), (2, []), (3, [None] * 40), (4, [float("nan")] * 40), (5, [float("-inf")] * 40), (6, [1.0, 2.0])]
    rows = [(i if i != 7 else None, v) for i, v in enumerate(vectors.tolist())] + odd
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id int, embedding array<double>, n int").repartition(3)
    found = whiten(table, components=6).toPandas()
    assert len(found) == 6 * 300 and (found["n"] == 300).all() and found["identity_error"].max() < 1e-10
    deviation, whitened, values = direct(vectors, 6)
    found["vec_id"] = found["vec_id"].fillna(7)
    found = found.sort_values(["vec_id", "component"])
    got = found["whitened"].to_numpy().reshape(300, 6)
    signs = np.sign((got * whitened).sum(axis=0))
    assert np.abs(got * signs - whitened).max() < 1e-9
    assert found["deviation"].tolist() == np.repeat(deviation, 6).tolist()
    assert np.allclose(found["explained"][:6].sort_values(ascending=False) / found["explained"].max(), values / values[0])


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 5, schema)).count() == 0


def test_two_vectors_have_one_component(spark):
    found = whiten(spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<float>"))
    assert sorted((r["vec_id"], r["component"], round(r["whitened"], 9), r["deviation"]) for r in found.collect()) == [
        (1, 1, -1.0, 1024**2), (2, 1, 1.0, 1024**2)]
