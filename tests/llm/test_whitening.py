import numpy as np
import pytest

from shopstar.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_leading_components(size):
    rng = np.random.default_rng(size)
    half = rng.standard_normal((size, size))
    matrix = half @ half.T
    values, vectors = whitening.leading_components(matrix, min(4, size))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10) and np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 1, 0], [3, 3 - 1e-13, 2, 2, 2], [0, 0, 0, 0, 0], [1, 1, 1, 1, 1]])
def test_components_of_close_eigenvalues_are_orthogonal(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((5, 5)))[0]
    matrix = turn * spectrum @ turn.T
    values, vectors = whitening.leading_components(matrix, 4)
    assert np.allclose(values, spectrum[:4], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12) and np.allclose(matrix @ vectors, vectors * values, atol=1e-10)


def test_same_as_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((500, 6)) * [3, 2, 1.5, 1, 0.5, 0.1] + 5
    data[100:200] = data[100]  # copies count once
    odd = [None, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6, [1.0], []]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(1000 + i, v, "x") for i, v in enumerate(odd)] + [(0, data[0].tolist(), "x")]
    out = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(3)).collect()

    x = np.floor(data * 256).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(out) == 4 * 501 and {r.n for r in out} == {n} and {r.vec_id for r in out} == set(range(500))
    assert max(r.identity_error for r in out) < 1e-9
    for k in range(4):
        got = {r.vec_id: r for r in out if r.component == k + 1}
        expected = (x - sums / n) @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        found = np.array([got[i].whitened for i in range(500)])
        assert np.allclose(found, expected * np.sign(expected[0] * found[0]), atol=1e-8)
        assert np.isclose(got[3].explained, values[-1 - k] / values.sum())
        assert got[3].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[3], sums))


def test_large_entries(spark):
    rows = [(1, [1e30, 0.0]), (2, [1e6, 1.0]), (3, [-1e6, 2.0])]
    out = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id for r in out} == {1, 2, 3} and {r.deviation for r in out if r.vec_id == 1} == {None}


def test_nothing_to_learn(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(rows).collect() == [] and whitening.whiten(rows.limit(0)).collect() == []
