"""Whitened embeddings against eigenvectors that numpy finds from the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from tableflow.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string"


def expected(vectors: np.ndarray, wanted: int):
    """Mean distances, scaled projections (up to sign) and variances."""
    x = np.floor(vectors * 64).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = (fitted * n - sums) / n
    values, units = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:wanted]
    order = order[values[order] > 1e-9]
    white = (x * n - sums) / n @ units[:, order] / np.sqrt(values[order])
    return ((x * n - sums) ** 2).sum(axis=1), white, values[order]


def whitened(spark, vectors, wanted=16):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate(vectors)]
    whole = whitening.whole_vectors(spark.createDataFrame(rows, SCHEMA))
    found = whitening.fit(whole, wanted=wanted)
    out = whitening.whiten(whole, found).collect()
    return found, {(r.vec_id, r.component): (int(r.deviation), r.whitened) for r in out}


def test_agrees_with_the_covariance_matrix(spark):
    pick = np.random.default_rng(3)
    vectors = pick.standard_normal((400, 12)) * np.linspace(1, 9, 12) @ pick.standard_normal((12, 12))
    vectors = np.vstack([vectors, np.tile(vectors[0], (150, 1))])
    found, rows = whitened(spark, vectors, 5)
    apart, white, values = expected(vectors, 5)
    assert found.n == 400
    assert np.allclose(found.variances, values, rtol=1e-12)
    assert found.identity_error < 1e-10
    got = np.array([[rows[i, c][1] for c in range(1, 6)] for i in range(len(vectors))])
    assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-9)
    assert [rows[i, 1][0] for i in range(len(vectors))] == apart.tolist()


def test_unusable_vectors_take_no_part(spark):
    good = [[0, 0], [1, 0], [0, 2], [3, 3]]
    bad = [None, [], [1, None], [1, float("nan")], [float("inf"), 0], [1, 2, 3]]
    found, rows = whitened(spark, good + bad)
    assert found.n == 4
    assert set(rows) == {(i, c) for i in range(4) for c in (1, 2)}


def test_equal_variances_in_every_direction(spark):
    units = np.vstack([np.eye(6), -np.eye(6)]) * 2
    found, _ = whitened(spark, units)
    assert np.allclose(found.variances, 2 * 128**2 / 12)
    assert np.allclose(found.vectors @ found.vectors.T, np.eye(6), atol=1e-12)


def test_fewer_components_than_dimensions(spark):
    line = np.outer(np.arange(10), [1, 2, 0, 0])
    found, rows = whitened(spark, line)
    assert len(found.variances) == 1
    assert found.identity_error < 1e-10
    assert len(rows) == 10


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[1, 2], [1, 2]]])
def test_nothing_to_fit(spark, vectors):
    assert whitened(spark, vectors) == (None, {})


def test_huge_entries_are_cut_and_deviations_stay_exact(spark):
    vectors = np.array([[1e300, 0], [-1e300, 1], [0, 2]])
    found, rows = whitened(spark, vectors)
    x = np.array([[2**30, 0], [-(2**30), 64], [0, 128]], dtype=object) + 1_000_000
    apart = ((x * 3 - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [rows[i, 1][0] for i in range(3)] == apart.tolist()
    assert found.identity_error < 1e-4
