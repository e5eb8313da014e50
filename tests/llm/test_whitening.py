"""Whitening against the same sums in numpy on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sensorlab.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, size int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(4)


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_components_match_numpy(spark, weigh_copies):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(200, 5)) * [3, 2, 1, 0.5, 0.2]).astype(np.float32).tolist()
    vectors += vectors[:30] * 3 + [None, [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], []]
    rows = whitening.whiten(table(spark, vectors), components=3, weigh_copies=weigh_copies).collect()
    good = np.array(vectors[:290])
    stepped = np.floor(good * 256).astype(np.int64)
    fit = stepped if weigh_copies else np.unique(stepped, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = (stepped - total / n) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(rows) == 3 * len(good)
    got = np.zeros((len(good), 3))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == ((n * stepped[r["vec_id"]] - total) ** 2).sum()
        assert math.isclose(r["explained"], values[::-1][r["component"] - 1] / values.sum(), rel_tol=1e-9)
    signs = np.sign((got * want).sum(axis=0))
    assert np.allclose(got, want * signs, atol=1e-9)


def test_vectors_without_variance_or_of_other_lengths(spark):
    rows = whitening.whiten(table(spark, [[1.0, 2.0]] * 3 + [[0.5], [1.5], [-2.0]])).collect()
    assert len(rows) == 3 * 2 + 3
    assert all(r["whitened"] is None and r["identity_error"] is None for r in rows if r["vec_id"] < 3)
    single = [r["whitened"] for r in rows if r["vec_id"] >= 3]
    assert abs(sum(single)) < 1e-12 and math.isclose(sum(x * x for x in single), 3)


def test_huge_entries_have_no_deviation(spark):
    rows = whitening.whiten(table(spark, [[1e15, 0.0], [0.0, 1.0], [3.0, 2.0]])).collect()
    assert len(rows) == 6 and all(r["deviation"] is None for r in rows)


def test_takes_empty_tables(spark):
    assert whitening.whiten(table(spark, [[1.0]]).where("false")).count() == 0
    assert whitening.whiten(table(spark, [None, []])).count() == 0
