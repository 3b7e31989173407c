"""Whitening against an eigendecomposition, on small vectors made for the tests."""

import numpy as np

from zonecraft.llm import whitening as w


def rows_of(spark, vectors, kind="bigint"):
    data = [(k, v, k % 3) for k, v in enumerate(vectors)]
    return spark.createDataFrame(data, f"vec_id long, embedding array<{kind}>, values int").repartition(5)


def test_components_are_eigenvectors_and_the_result_is_white(spark):
    rng = np.random.default_rng(1)
    x = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 300).astype(int) + 100_000
    odd = [None, [1, None] + [0] * 10, [], [5, 5]]
    rows = w.component_scores(rows_of(spark, x.tolist() + odd), 5).collect()
    assert len(rows) == 400 * 5
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    found = np.zeros((400, 5))
    for r in rows:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 400 and r["identity_error"] < 1e-9
        assert abs(r["explained"] - values[r["component"] - 1] / values.sum()) < 1e-12
        assert r["deviation"] == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], x.sum(0)))
    expected = (x - x.mean(0)) @ vectors[:, :5] / np.sqrt(values[:5])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert np.allclose(np.abs((found * expected).mean(0)), 1)


def test_fewer_directions_than_components(spark):
    line = [[k, 2 * k, 7] for k in range(10)]
    rows = w.component_scores(rows_of(spark, line)).collect()
    assert {r["component"] for r in rows} == {1} and abs(rows[0]["explained"] - 1) < 1e-12
    assert w.component_scores(rows_of(spark, [[3, 4]] * 6)).count() == 0
    assert w.component_scores(rows_of(spark, [None])).count() == 0
    assert w.component_scores(rows_of(spark, [])).count() == 0


def test_fractions_and_non_finite_entries(spark):
    vectors = [[0.5, 1.5], [2.5, -1.0], [0.0, 3.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = w.component_scores(rows_of(spark, vectors, "double")).collect()
    assert {r["vec_id"] for r in rows} == {0, 1, 2}
    assert {r["deviation"] for r in rows} == {None}


def test_sums_beyond_64_bits():
    fit = w.Whitening(10**9, [0, 10**14], np.eye(2), np.ones(2), 2.0)
    assert w._deviation(np.array([[0, 100_000], [10**6, 100_000]]), fit) == [0, None]


def test_triangular_factor_of_a_nearly_singular_scatter():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(50, 6)) * [1, 1e-1, 1e-2, 1e-3, 1e-4, 1e-5]
    scatter = x.T @ x
    factor = w.pivoted_cholesky(scatter)
    assert np.allclose(factor @ factor.T, scatter, rtol=1e-12)
    turned = w.orthogonal_columns(factor)
    assert np.allclose((turned**2).sum(0), np.linalg.svd(x)[1] ** 2, rtol=1e-6)
