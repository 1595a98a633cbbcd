import numpy as np
import pytest

from kilowatt.llm.whitening import leading_eigenpairs, whiten

NAN, INF = float("nan"), float("inf")


def table(spark, vectors):
    rows = [(None if v is None else i, v, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")


def test_eigenpairs_reach_double_precision():
    """A matrix of many more dimensions than the search space, with close leading eigenvalues."""
    draw = np.random.default_rng(1)
    turn = np.linalg.qr(draw.normal(size=(300, 300)))[0]
    values = np.sort(np.append(draw.uniform(0, 5, 295), [9.0, 8.99, 8.5, 8.0, 7.9]))[::-1]
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenpairs(lambda block: matrix @ block, 300, 4)
    assert np.allclose(found, values[:4], rtol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-14)


def test_whitened_vectors_equal_a_dense_computation(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(400, 24)) * np.linspace(3, 1, 24)).astype(np.float32).astype(float)
    odd = [None, [], [NAN] * 24, [INF] + [0.0] * 23, [None] + [0.0] * 23]
    got = whiten(table(spark, vectors.tolist() + [vectors[0].tolist()] * 200 + odd)).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 4 * 600
    x = np.floor(vectors * 256).astype(int)
    total, mean = x.sum(axis=0), x.mean(axis=0)
    values, axes = np.linalg.eigh((x - mean).T @ (x - mean) / 400)
    expected = ((x - mean) @ axes / np.sqrt(values))[:, :-5:-1]
    expected = np.vstack([expected, np.repeat(expected[:1], 200, axis=0)])
    whitened = got.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9)
    assert set(got.n) == {400} and got.identity_error.max() < 1e-12
    assert np.allclose(got.explained[:4], values[:-5:-1] / values.sum())
    assert (got.deviation.to_numpy()[:1600:4] == ((400 * x - total) ** 2).sum(axis=1)).all()


@pytest.mark.parametrize("vectors, components", [([[1.0, 2.0, 3.0, 4.0, 5.0]] * 3, 4), ([[1.0, 1.0], [2.0, 2.0]], 2)])
def test_directions_without_spread_are_null(spark, vectors, components):
    got = whiten(table(spark, vectors)).collect()
    assert len(got) == len(vectors) * components
    spread = len(set(map(tuple, vectors))) - 1
    assert all((r.whitened is None) == (r.component > spread) for r in got)


def test_vectors_far_from_the_rest_and_empty_tables(spark):
    got = whiten(table(spark, [[1e18, 0.0], [-1e18, 1.0], [0.0, 2.0]])).collect()
    assert len(got) == 6 and {r.deviation for r in got if r.vec_id < 2} == {None}
    assert whiten(table(spark, [])).count() == 0 == whiten(table(spark, [None, []])).count()
