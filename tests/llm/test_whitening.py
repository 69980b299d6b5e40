"""Whitening against numpy's own eigenvalues."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedloom.llm.whitening import count_above, leading_eigenpairs, whitened_components


def covariance(seed: int, variances: list[float]) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(variances), len(variances))))[0]
    return turn @ np.diag(variances) @ turn.T


@pytest.mark.parametrize("seed", range(20))
def test_counts_equal_the_number_of_eigenvalues(seed):
    rng = np.random.default_rng(seed)
    a = rng.standard_normal((12, 12)) if seed % 2 else rng.integers(-1, 2, (12, 12)).astype(float)
    a = a + a.T
    np.fill_diagonal(a, 0 if seed % 3 else a.diagonal())
    values = np.linalg.eigvalsh(a)
    for shift in [*rng.uniform(-6, 6, 20), *(values[1:] + values[:-1]) / 2]:
        if abs(values - shift).min() > 1e-9:
            assert count_above(a, shift) == (values > shift).sum()


@pytest.mark.parametrize("variances", [[5.0, 4, 3, 2, 1, 0.5], [3.0, 3, 3, 1, 1, 0], [1.0] * 6, [2.0, 1.999999, 1e-3, 1e-3, 1e-9, 0], [7.0], [0.0, 0], [1e9, 1, 1e-2]])
def test_leading_eigenpairs(variances):
    matrix = covariance(4, variances)
    values, vectors = leading_eigenpairs(matrix, 4)
    expected = sorted((v for v in variances if v > 1e-12 * max(variances)), reverse=True)[:4]
    assert np.allclose(values, expected, rtol=1e-9, atol=1e-13 * max(variances))
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-9)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * max(variances))


@pytest.mark.parametrize("whole", [True, False])
def test_whitened_components(spark, whole):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((300, 10)) @ rng.standard_normal((10, 10)) * 100 + 100_000
    x = np.floor(x).astype(np.int64) if whole else x
    kind = "long" if whole else "double"
    odd = [(900, None), (901, []), (902, [None, *x[0].tolist()[1:]]), (903, x[0].tolist()[:4])]
    odd += [] if whole else [(904, [math.nan, *x[0].tolist()[1:]]), (905, [-math.inf, *x[0].tolist()[1:]])]
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(None, x[1].tolist()), (7, x[7].tolist())]
    x = np.vstack([x, x[1], x[7]])
    found = whitened_components(spark.createDataFrame(rows + odd, f"key long, whitened array<{kind}>").repartition(5), "key", "whitened").collect()
    assert len(found) == 8 * len(x)

    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1]
    for c in range(1, 9):
        own = {r["key"]: r for r in found if r["component"] == c and r["key"] is not None}
        got = np.array([own[i]["whitened"] for i in range(300)])
        assert min(abs(got - expected[:300, c - 1]).max(), abs(got + expected[:300, c - 1]).max()) < 1e-8
        assert own[3]["explained"] == pytest.approx(values[-c] / values.sum(), rel=1e-9)
    deviations = {r["key"]: r["deviation"] for r in found}
    for i in range(300):
        exact = sum((len(x) * a - s) ** 2 for a, s in zip(x[i].tolist(), x.sum(axis=0).tolist(), strict=True))
        assert deviations[i] == exact if whole else deviations[i] == pytest.approx(exact, rel=1e-6)
    assert {r["n"] for r in found} == {len(x)} and 0 <= found[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whitened_components(spark.createDataFrame(rows, "vec_id long, v array<long>"), "vec_id", "v").collect() == []


def test_deviation_beyond_a_long_is_null(spark):
    rows = spark.createDataFrame([(1, [0, 1]), (2, [4 * 10**9, 7])], "vec_id long, v array<long>")
    found = whitened_components(rows, "vec_id", "v").collect()
    assert found and {r["deviation"] for r in found} == {None}
