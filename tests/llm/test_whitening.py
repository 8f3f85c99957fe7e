"""Whitened components against a full eigendecomposition."""

from __future__ import annotations

import numpy as np

from feedlake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def _check(spark, vectors, width_of_result):
    random = np.random.default_rng(1)
    odd = [(900, None, "x"), (901, [1.0, None, 2.0], "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, None), (904, [], "x"), (905, [1.0, 2.0], "x")]
    table = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd
    order = random.permutation(len(table))
    got = whitening.whitened(spark.createDataFrame([table[i] for i in order], SCHEMA).repartition(5)).toPandas()
    x = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:width_of_result], axes[:, ::-1][:, :width_of_result]
    found = got.pivot(index="vec_id", columns="component", values="whitened").loc[range(n)].to_numpy()
    wanted = ((x - sums / n) @ axes) / np.sqrt(values)
    assert found.shape == wanted.shape
    assert np.allclose(found * np.sign((found * wanted).sum(axis=0)), wanted, atol=1e-8)
    deviation = got.groupby("vec_id")["deviation"].first().loc[range(n)]
    assert deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9


def test_components_equal_an_eigendecomposition(spark):
    random = np.random.default_rng(3)
    _check(spark, random.standard_normal((400, 6)) * [3, 2, 2, 1, 0.5, 0.1], 6)


def test_rows_that_vary_along_few_directions(spark):
    random = np.random.default_rng(4)
    flat = np.repeat(random.integers(-4, 5, (50, 2)).astype(float), 3, axis=1)
    _check(spark, np.concatenate([flat, flat]), 2)


def test_equal_deviations_along_several_directions():
    matrix = np.diag([5.0, 5.0, 5.0, 2.0, 2.0, 1.0])
    axes, values = whitening.bidiagonalise(lambda v: matrix.T @ (matrix @ v), 6, float((matrix**2).sum()), 4)
    assert np.allclose(values, [5, 5, 5, 2]) and np.allclose(axes @ axes.T, np.eye(4))


def test_nothing_to_whiten(spark):
    assert whitening.whitened(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, SCHEMA)).count() == 0


def test_deviations_beyond_64_bits():
    x = np.array([[0, 0], [1 << 40, 5]])
    assert whitening.deviations(x, 2, x.sum(axis=0)) == [None, None]
    assert whitening.deviations(np.array([[1, 2], [3, 5]]), 2, np.array([4, 7])) == [13, 13]
