"""Whitened vectors against numpy on all rows at once."""

import numpy as np
import pytest

from tripwire.llm import whitening

VECTORS = "vec_id long, embedding array<float>, deviation string"


def _expected(x, weights):
    n, total = int(weights.sum()), weights @ x
    centred = x - total / n
    values, directions = np.linalg.eigh((centred * weights[:, None]).T @ centred / n)
    return n, total, centred @ directions[:, ::-1] / np.sqrt(values[::-1]), (values / values.sum())[::-1]


@pytest.mark.parametrize("by_copies", [False, True])
def test_equals_numpy(spark, monkeypatch, by_copies):
    monkeypatch.setattr(whitening, "TOGETHER", 20)
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(120, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32)
    # Made-up copies: one vector stands on a third of all rows.
    every = np.vstack([x, np.repeat(x[:1], 60, 0)])
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (903, [float("nan")] * 6, "x"), (None, every[5].tolist(), "x")]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(every)] + odd
    got = whitening.whitened(spark.createDataFrame(rows, VECTORS).repartition(5), by_copies=by_copies).toPandas()
    assert len(got) == 4 * 181 and got.vec_id.isna().sum() == 4
    whole, counts = np.unique(np.floor(np.vstack([every, every[5:6]]).astype(float) * 256).astype(np.int64), axis=0, return_counts=True)
    n, total, white, explained = _expected(whole, counts if by_copies else np.ones_like(counts))
    assert set(got.n) == {n} and got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9
    place = {tuple(v): i for i, v in enumerate(whole.tolist())}
    for k, own in got.dropna(subset="vec_id").groupby("component"):
        at = [place[tuple(np.floor(every[int(i)].astype(float) * 256).astype(int))] for i in own.vec_id]
        sign = np.sign(own.whitened.iloc[0] * white[at[0], k - 1])
        assert np.allclose(own.whitened, sign * white[at, k - 1], atol=1e-9) and np.allclose(own.explained, explained[k - 1])
        assert own.deviation.tolist() == [sum((n * int(c) - int(t)) ** 2 for c, t in zip(whole[i], total)) for i in at]


def test_no_variance_mixed_lengths_and_no_rows(spark):
    assert whitening.whitened(spark.createDataFrame([], VECTORS)).isEmpty()
    assert whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], VECTORS)).isEmpty()
    mixed = [(1, [1.0, 0.0], "x"), (2, [0.0, 0.0], "x"), (3, [1.0], "x"), (4, [3.0], "x"), (5, [7.0], "x")]
    got = {(r.vec_id, r.component): r.n for r in whitening.whitened(spark.createDataFrame(mixed, VECTORS)).collect()}
    assert got == {(1, 1): 2, (2, 1): 2, (3, 1): 3, (4, 1): 3, (5, 1): 3}


def test_squares_beyond_64_bits():
    x = np.array([[3, -4], [0, 1]])
    assert whitening._squares(2, x, np.array([1, 1])) == [25 + 81, 1 + 1]
    assert whitening._squares(2 ** 31, x, np.array([0, 0])) == [None, 2 ** 62]
