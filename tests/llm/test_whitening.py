import numpy as np
import pytest

from tidepool.llm.whitening import on_grid, whiten

SCHEMA = "vec_id long, embedding array<float>, vector string, x int, weight int"


@pytest.fixture
def vectors(spark):
    def make(*rows):
        return spark.createDataFrame([(i, v, "other", 1, 2) for i, v in rows], SCHEMA)

    return make


def brute(x):
    """Whitened rows (signs open), deviations and explained shares of integer vectors."""
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)
    return centred @ components[:, order] / np.sqrt(values[order]), ((n * x - sums) ** 2).sum(axis=1), values[order] / values.sum()


def test_whitening_equals_a_plain_computation_with_copies_as_weights(vectors):
    draws = np.random.default_rng(3).normal(size=(60, 4)) * [1, 2, 3, 4]
    # A third of all rows are one vector.
    rows = [(i, [float(c) for c in draws[i]]) for i in range(60)] + [(100 + i, [0.5, 1.0, -1.5, 2.0]) for i in range(30)]
    grid = on_grid(vectors(*rows))
    x = np.array([r.x for r in grid.orderBy("vec_id").collect()])
    assert x[0].tolist() == [int(np.floor(np.float64(np.float32(c)) * 64)) + 1_000_000 for c in draws[0]]
    wanted, deviation, shares = brute(x)
    found = whiten(grid).orderBy("vec_id", "component").collect()
    assert len(found) == 90 * 4
    values = np.array([r.whitened for r in found]).reshape(90, 4)
    np.testing.assert_allclose(np.abs(values), np.abs(wanted), atol=1e-9)
    np.testing.assert_allclose(values.T @ values / 90, np.eye(4), atol=1e-9)
    assert [int(r.deviation) for r in found[::4]] == deviation.tolist()
    np.testing.assert_allclose([r.explained for r in found[:4]], shares)
    assert {r.n for r in found} == {90}
    assert max(r.identity_error for r in found) < 1e-9


def test_distinct_vectors_can_count_once(vectors):
    once = [(1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [3.0, 5.0])]
    copies = once + [(10 + i, [3.0, 5.0]) for i in range(20)]
    a = {(r.vec_id, r.component): abs(r.whitened) for r in whiten(on_grid(vectors(*once))).collect()}
    b = {(r.vec_id, r.component): abs(r.whitened) for r in whiten(on_grid(vectors(*copies)), weight_copies=False).collect()}
    assert len(b) == 46
    assert all(b[key] == pytest.approx(value) for key, value in a.items())


def test_odd_vectors(vectors):
    nan, inf = float("nan"), float("inf")
    odd = [(1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf]), (6, [1.0, 2.0, 3.0])]
    good = [(None, [1.0, 0.0]), (8, [0.0, 2.0]), (8, [0.0, 2.0]), (9, [4.0, 4.0])]
    found = whiten(on_grid(vectors(*odd, *good))).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(0, 1), (0, 2), (8, 1), (8, 1), (8, 2), (8, 2), (9, 1), (9, 2)]


def test_no_variance_no_components(vectors):
    assert whiten(on_grid(vectors((1, [1.0, 2.0]), (2, [1.0, 2.0])))).count() == 0
    assert whiten(on_grid(vectors())).count() == 0


def test_deviations_beyond_a_long_are_exact(spark):
    far = 1 << 40
    grid = spark.createDataFrame([(1, [0, far]), (2, [far, 0]), (3, [0, 0])], "vec_id long, x array<long>")
    found = {r.vec_id: int(r.deviation) for r in whiten(grid).collect()}
    assert found == {1: far**2 + (2 * far) ** 2, 2: (2 * far) ** 2 + far**2, 3: 2 * far**2}
