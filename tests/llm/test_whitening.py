"""Whitening against numpy's eigenvectors."""

import numpy as np
import pytest

from txnguard.llm import whitening


@pytest.mark.parametrize("values", [[9, 5, 5, 5, 1, 0, 0], [4, 4, 4, 4], [3, 1e-3, 1e-9], [2], [0, 0]])
def test_leading_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, vectors = whitening.leading_eigenvectors((matrix + matrix.T) / 2, 4)
    assert np.allclose(found, [v for v in sorted(values, reverse=True)[:4] if v > 0], atol=1e-14 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)


def test_whitened_rows(spark):
    vectors = np.random.default_rng(2).normal(size=(60, 5)) * [5, 3, 2, 1, 0.5]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(60, vectors[0].tolist(), None), (None, vectors[1].tolist(), "x")]
    bad = [(70, None, "x"), (71, [1.0, None, 1.0, 1.0, 1.0], "x"), (72, [1.0, float("nan"), 1.0, 1.0, 1.0], "x"), (73, [float("inf")] * 5, "x")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, whitened string")
    found = whitening.whiten(table).toPandas()
    whole = np.floor(256 * vectors)
    values, turn = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert len(found) == 4 * 62 and (found["n"] == 60).all() and (found["identity_error"] < 1e-9).all()
    for k in range(1, 5):
        own = found[(found["component"] == k) & (found["vec_id"] < 60)].sort_values("vec_id")
        plain = (whole - whole.mean(axis=0)) @ turn[:, -k] / np.sqrt(values[-k])
        assert np.allclose(np.abs(own["whitened"]), np.abs(plain)) and abs(own["whitened"].to_numpy() @ plain) > 59.99
        assert np.allclose(own["explained"], values[-k] / values.sum())
        exact = ((60 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
        assert own["deviation"].astype(int).tolist() == exact.astype(int).tolist()


def test_nothing_varies(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(table).count() == whitening.whiten(table.limit(0)).count() == 0
