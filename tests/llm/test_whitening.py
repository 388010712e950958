"""Whitened components against a full eigendecomposition in memory."""

from __future__ import annotations

import numpy as np
import pytest

from voltlake.llm.tables import find_package
from voltlake.llm.whitening import leading_eigenpairs, minres, whiten

SCHEMA = "vec_id bigint, vector array<bigint>, n string"


def covariance(width: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
    return turn @ np.diag(np.geomspace(1, 1e-4, width)) @ turn.T


@pytest.mark.parametrize("width,count", [(1, 1), (5, 9), (64, 32), (300, 8)])
def test_leading_eigenpairs(width, count):
    matrix = covariance(width, width)
    values, vectors = leading_eigenpairs(lambda block: matrix @ block, width, count)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=1e-10, atol=0)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_minres_solves_every_column():
    matrix, wanted = covariance(8, 2) - 0.3 * np.eye(8), np.random.default_rng(4).standard_normal((8, 3))
    wanted[:, 1] = 0
    assert np.allclose(matrix @ minres(lambda block: matrix @ block, wanted, 8), wanted, atol=1e-8)


def test_whitened_values(spark):
    find_package(spark)
    rng = np.random.default_rng(7)
    x = np.floor(rng.standard_normal((700, 6)) @ rng.standard_normal((6, 6)) * 50).astype(int) + 1_000_000
    x[5] = x[6]
    rows = [(i, v, "x") for i, v in enumerate(x.tolist())] + [(900, None, ""), (901, [1, None, 3, 4, 5, 6], ""), (902, [], ""), (903, [7], "")]
    got = whiten(spark.createDataFrame(rows, SCHEMA), 4).toPandas()
    assert len(got) == 700 * 4 and set(got.n) == {700}
    got = got.sort_values(["vec_id", "component"])
    apart = 700 * x - x.sum(axis=0)
    assert got.deviation[got.component == 1].tolist() == (apart ** 2).sum(axis=1).tolist()
    values, vectors = np.linalg.eigh(apart.T @ (apart / 700) / 700 / 700)
    want = (apart / 700) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    have = got.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(have * np.sign(have[0]), want * np.sign(want[0]), atol=1e-9)
    assert np.allclose(got.explained[:4], values[::-1][:4] / values.sum(), rtol=1e-9) and got.identity_error.max() < 1e-10


@pytest.mark.parametrize("rows", [[], [(1, [3, 4], "")], [(1, [3, 4], ""), (2, [3, 4], "")]])
def test_nothing_to_whiten(spark, rows):
    find_package(spark)
    assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_dimensions_without_variance_give_no_component(spark):
    find_package(spark)
    rows = [(i, [i, 2 * i, 5], "") for i in range(20)]
    assert {r["component"] for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {1}
