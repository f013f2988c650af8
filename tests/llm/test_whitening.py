"""Whitening against a direct eigendecomposition, on vectors made up for the tests."""

import numpy as np
import pytest

from martlet.llm import whitening


def frame(spark, vectors):
    """Vectors with columns that clash with the operator's own."""
    return spark.createDataFrame([(i, v, "old", -1, "old") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, x string, n long, whitened string")


def made_up(rows, columns, seed=0):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(rows, columns)) * np.geomspace(1, 30, columns) + 5).tolist()


def test_components_equal_a_direct_decomposition_and_repeats_count_once(spark):
    vectors = made_up(60, 5)
    rows = whitening.quantize(frame(spark, vectors + vectors[:20] * 3))
    model = whitening.fit_whitening(rows, components=3)
    x = np.floor(64 * np.array(vectors)) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == 60 and model.values == pytest.approx(values[:-4:-1], rel=1e-10)
    assert model.trace == pytest.approx(values.sum()) and model.identity_error < 1e-9
    got = {r.vec_id: r for r in whitening.whiten(rows, model).collect()}
    assert len(got) == 120 and got[60].whitened == got[0].whitened
    expected = (x - x.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[:-4:-1])
    assert np.abs(np.array([got[i].whitened for i in range(60)])) == pytest.approx(np.abs(expected), abs=1e-9)
    sums = [int(s) for s in x.sum(0)]
    assert int(got[7].deviation) == sum((60 * int(v) - s) ** 2 for v, s in zip(x[7], sums))


def test_dependent_and_constant_dimensions_give_fewer_components(spark):
    flat = [[a, 2 * a, 3.0, b] for a, b in np.random.default_rng(1).integers(-9, 9, (40, 2)).astype(float).tolist()]
    model = whitening.fit_whitening(whitening.quantize(frame(spark, flat)))
    assert len(model.values) == 2 and model.identity_error < 1e-6


def test_unusable_vectors_are_left_out(spark):
    odd = [None, [], [1.0, None], [1.0, float("nan")], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    rows = whitening.quantize(frame(spark, odd + made_up(9, 2)))
    assert {r.vec_id for r in rows.collect()} == set(range(5, 15))
    model = whitening.fit_whitening(rows)
    assert model.n == 9 and {r.vec_id for r in whitening.whiten(rows, model).collect()} == set(range(6, 15))


def test_no_vectors_and_equal_vectors(spark):
    assert whitening.fit_whitening(whitening.quantize(frame(spark, [None]))) is None
    same = whitening.quantize(frame(spark, [[1.0, 2.0]] * 4))
    model = whitening.fit_whitening(same)
    assert len(model.values) == 0 and [r.whitened for r in whitening.whiten(same, model).collect()] == [[]] * 4
