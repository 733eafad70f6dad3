"""Eigenvectors and whitened vectors against numpy's own, and vectors with odd values."""

import numpy as np
import pytest

from reelscope.llm import whitening
from reelscope.llm.spectral import leading_components


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_leading_components_are_eigenvectors(size):
    rng = np.random.default_rng(size)
    turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
    for values in (rng.random(size), np.logspace(-12, 3, size), np.round(3 * rng.random(size)), np.zeros(size), np.linspace(-1, 1, size)):
        a = (turn * values) @ turn.T
        a = (a + a.T) / 2
        for count in (size, 3):
            found, vectors = leading_components(a, count)
            scale = max(abs(values).max(), 1e-300)
            assert np.abs(found - np.sort(values)[::-1][:count]).max() < 1e-13 * scale
            assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * scale
            assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def saved(spark, folder, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, x string")
    table.write.parquet(str(folder / "embeddings.parquet"))
    return str(folder)


def test_whitened_vectors_equal_numpy(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = (rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12))).astype(np.float32)
    vectors[300:] = vectors[0]  # copies count once in the fit
    odd = [None, [], [1.0], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows = [(i, v.tolist(), 0, "y") for i, v in enumerate(vectors)] + [(900 + i, v, 0, "y") for i, v in enumerate(odd)]
    got = whitening.whitened_embeddings(spark, saved(spark, tmp_path, rows)).toPandas()
    x = np.floor(256 * vectors.astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 1600 and set(got.n) == {len(fit)} and got.identity_error.max() < 1e-9
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    wanted = ((x - fit.mean(axis=0)) @ axes / np.sqrt(values))[:, :4]
    assert np.abs(table - wanted * np.sign(table[:1] * wanted[:1])).max() < 1e-9
    first = got[got.component == 1].sort_values("vec_id")
    assert first.deviation.tolist() == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(got.groupby("component").explained.first(), values[:4] / values.sum(), rtol=1e-12)


def test_vectors_without_variance_or_without_rows(spark, tmp_path):
    line = [(i, [float(i % 3), 1.0, -0.0], 0, "y") for i in range(30)]
    got = whitening.whitened_embeddings(spark, saved(spark, tmp_path / "line", line)).collect()
    assert len(got) == 30 and {r.component for r in got} == {1} and {r.n for r in got} == {3}
    for name, rows in {"same": [(i, [1.0, 2.0], 0, "y") for i in range(9)], "none": []}.items():
        assert whitening.whitened_embeddings(spark, saved(spark, tmp_path / name, rows)).count() == 0
