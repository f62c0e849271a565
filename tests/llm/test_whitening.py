"""Whitened components against a plain eigendecomposition."""

import numpy as np
import pytest

from bookdiff.llm.whitening import Spectrum, leading_eigenpairs, whiten


def symmetric(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(9, 1, 40),
        np.geomspace(1e6, 1e-6, 30),
        np.repeat([5.0, 3.0, 1.0], 8),  # equal eigenvalues
        np.concatenate([[2 + 1e-9, 2, 2 - 1e-9], np.ones(20)]),
        np.concatenate([[4.0], np.zeros(12)]),
        np.array([3.0]),
        np.zeros(3),
    ],
)
def test_leading_eigenpairs_agree_with_a_full_decomposition(values):
    matrix = symmetric(values)
    number = min(12, len(values))
    found, axes = leading_eigenpairs(matrix, number)
    scale = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1][:number]).max() <= 1e-13 * scale
    assert np.abs(axes.T @ axes - np.eye(number)).max() < 1e-12
    assert np.abs(matrix @ axes - axes * found).max() <= 1e-12 * scale


def test_counts_of_eigenvalues_above_a_shift():
    values = np.array([-3.0, -1, 0.5, 0.5, 2, 7])
    shifts = np.array([-4, -2, 0, 0.7, 3, 8.0])
    assert Spectrum(symmetric(values)).above(shifts).tolist() == [(values > s).sum() for s in shifts]


def test_whitened_vectors_against_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((500, 10)) @ rng.standard_normal((10, 10)) + 3
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0] * 9 + [None], "x"), (903, [1.0] * 9 + [float("nan")], "x"),
           (904, [float("inf")] * 10, "x"), (905, [1.0, 2.0], "x"), (None, [0.5] * 10, "x"), (1, vectors[1].tolist(), "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component string")
    found = whiten(table, components=4).toPandas()

    x = np.floor(np.array([*vectors, [0.5] * 10, vectors[1]]) * 64).astype(np.int64) + 1_000_000
    n = len(x)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 4 * n and set(found["n"]) == {n} and found["vec_id"].isna().sum() == 4
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    for k in range(4):
        part = found[(found["component"] == k + 1) & found["vec_id"].notna()].sort_values("vec_id", kind="stable")
        order = np.argsort([*range(500), 1], kind="stable")
        wanted = np.delete(expected[:, k], 500)[order]
        ours = part["whitened"].to_numpy()
        assert np.abs(ours * np.sign(ours @ wanted) - wanted).max() < 1e-9
        assert np.allclose(part["explained"], values[::-1][k] / values.sum(), rtol=1e-9)
        exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0))) for row in np.delete(x, 500, 0)[order]]
        assert [int(d) for d in part["deviation"]] == exact


def test_vectors_without_variance_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(r.vec_id, r.component, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [
        (i, c, 0, None, 0.0, 0.0) for i in (1, 2) for c in (1, 2)
    ]
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
