"""Whitened vectors against numpy's eigenvalues and exact whole-number sums."""

import numpy as np
import pytest

from tallyworks.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, whitened string"


@pytest.mark.parametrize("values", [[5.0, 3.0, 1.0, 0.5], [2.0, 2.0, 2.0, 1.0, 1.0], [1.0], [4.0, 4.0 - 1e-9, 1e-3, 0.0], [7.0] * 6])
def test_eigenvectors_of_close_and_equal_values(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(values) @ turn.T
    found, axes = whitening.principal_components((matrix + matrix.T) / 2, 4)
    want = [v for v in sorted(values, reverse=True) if v > 1e-11][:4]
    assert np.allclose(found, want, rtol=0, atol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(len(want)), atol=1e-10) and np.allclose(matrix @ axes, axes * found, atol=1e-9)


def test_rows_match_numpy(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((500, 12)) * np.linspace(0.05, 1, 12) + 0.3).astype(np.float32)
    odd = [None, [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [float("inf")] + [0.0] * 11, [], [1.0, 2.0], [1e30] * 12]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(1000 + k, v, None) for k, v in enumerate(odd)] + [(None, vectors[0].tolist(), None)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    x = np.floor(1024 * np.vstack([vectors, vectors[:1]]).astype(np.float64)).astype(np.int64) + 100_000
    n = len(x)
    assert len(got) == 8 * n and {r.n for r in got} == {n} and {r.vec_id for r in got} == {*range(500), None}
    exact = {k: int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[k], x.sum(axis=0)))) for k in range(500)}
    assert all(r.deviation == exact[r.vec_id or 0] for r in got)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for c in range(1, 9):
        want = centred @ axes[:, -c] / np.sqrt(values[-c])
        found = np.array([r.whitened for r in sorted((r for r in got if r.component == c and r.vec_id is not None), key=lambda r: r.vec_id)])
        assert np.allclose(found * np.sign(found @ want[:500]), want[:500], atol=1e-8)
        assert {round(r.explained, 10) for r in got if r.component == c} == {round(values[-c] / values.sum(), 10)}
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9


def test_tables_without_variance_or_rows(spark):
    for rows in ([], [(1, None, None)], [(1, [1.0, 2.0], None)] * 3):
        got = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
        assert got.count() == 0 and got.columns[0] == "vec_id"
    flat = whitening.whiten(spark.createDataFrame([(k, [float(k), 0.0, 5.0], None) for k in range(9)], SCHEMA)).collect()
    assert {r.component for r in flat} == {1} and len(flat) == 9
