import numpy as np
import pytest

from staffwise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, steps string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in enumerate(vectors)], SCHEMA)


def test_coordinates_equal_those_of_a_full_decomposition(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 48)) * np.linspace(3, 1, 48)
    rows = [v.tolist() for v in x.astype(np.float32)]
    # Copies, and rows without a usable vector.
    rows += rows[:50] * 3 + [None, [], [None] * 48, [float("nan")] * 48, [float("inf")] * 48, [1.0, 2.0]]
    got = {(r.vec_id, r.component): r for r in whitening.whitened(table(spark, rows)).collect()}
    assert len(got) == 4 * 750
    steps = np.floor(256 * np.array(rows[:750], np.float32).astype(float)).astype(np.int64)
    fit = np.unique(steps, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    n, sums = len(fit), fit.sum(0)
    for k in range(4):
        want = (steps - fit.mean(0)) @ vectors[:, k] / np.sqrt(values[k])
        have = np.array([got[i, k + 1].whitened for i in range(750)])
        assert np.abs(have * np.sign(have @ want) - want).max() < 1e-8
        assert got[0, k + 1].explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
    for i in range(0, 750, 50):
        assert got[i, 1].deviation == int(((n * steps[i] - sums) ** 2).sum())
        assert got[i, 1].n == n
        assert got[i, 1].identity_error < 1e-9


@pytest.mark.parametrize("values", [
    np.linspace(2, 1, 60), np.append([1e6, 10], np.ones(58)), np.append(np.ones(10), np.zeros(50)), 0.9 ** np.arange(60) * 1e3,
])
def test_certified_pairs_of_very_different_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(60, 60)))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.leading_pairs(lambda q: matrix @ q, 60, matrix.trace(), 4)
    assert found == pytest.approx(np.sort(values)[::-1][:4], rel=1e-9)
    assert np.linalg.norm(matrix @ vectors - vectors * found) < 1e-9 * found[0]


def test_few_dimensions_equal_vectors_and_empty_tables(spark):
    flat = [[float(i), 2.0] for i in range(9)]
    got = whitening.whitened(table(spark, flat)).collect()
    # Only the first direction varies.
    assert sorted(r.vec_id for r in got) == list(range(9))
    assert {r.component for r in got} == {1}
    assert whitening.whitened(table(spark, [[1.0, 2.0]] * 5)).collect() == []
    assert whitening.whitened(table(spark, [None])).collect() == []
    assert whitening.whitened(spark.createDataFrame([], SCHEMA)).collect() == []


def test_deviations_beyond_a_long_are_null():
    x = np.array([[1 << 40, 3], [0, 0]])
    assert whitening.deviations(x, 2, x.sum(0)) == [None, None]
    assert whitening.deviations(np.array([[1, 3], [0, 0]]), 2, np.array([1, 3])) == [10, 10]
