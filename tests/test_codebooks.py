"""Codebook training, refinement, storage and near-best assignment."""

import numpy as np
import pytest

from waveshape.operators import frames, training
from waveshape.operators import codebook as cb


def units_df(spark, vectors):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "id long, unit array<double>")


def test_refine_with_one_centre_gives_mean(spark):
    rng = np.random.default_rng(1)
    vecs = rng.normal(size=(50, 32))
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
    start = spark.createDataFrame([(0, [0.1] * 32, 32)], "cluster int, center array<double>, width int")
    got = training.refine(units_df(spark, vecs), start, max_iter=3).first()
    assert np.allclose(got["center"], vecs.mean(axis=0))


def test_refine_keeps_unused_duplicate(spark):
    rng = np.random.default_rng(2)
    vecs = rng.normal(size=(40, 32))
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
    c = vecs[0].tolist()
    start = spark.createDataFrame([(0, c, 32), (1, c, 32), (2, vecs[1].tolist(), 32)],
                                  "cluster int, center array<double>, width int")
    got = {r["cluster"]: r["center"] for r in training.refine(units_df(spark, vecs), start).collect()}
    assert np.allclose(got[1], c)


def test_fit_invariants_and_planted_shapes(spark):
    rng = np.random.default_rng(3)
    planted = rng.normal(size=(3, 32))
    planted /= np.linalg.norm(planted, axis=1, keepdims=True)
    vecs = np.repeat(planted, 20, axis=0) + rng.normal(scale=1e-3, size=(60, 32))
    vecs /= np.linalg.norm(vecs, axis=1, keepdims=True)
    _, book = training.fit_kmeans(units_df(spark, vecs), k=3, max_iter=20, seed=1)
    centers = np.array([r["center"] for r in book.collect()])
    assert len(centers) <= 3 and (np.linalg.norm(centers, axis=1) <= 1 + 1e-9).all()
    for p in planted:
        assert np.min(np.linalg.norm(centers - p, axis=1)) < 0.01


def test_nearest_rows_equal_measuring_every_centre():
    random = np.random.default_rng(2)
    units, centers = random.normal(size=(500, 32)), random.normal(size=(40, 32))
    centers[9] = centers[30] = centers[4]
    units[:50] = centers[4] + random.normal(size=(50, 32)) * 1e-9
    units[50:60] = (centers[1] + centers[2]) / 2
    distances = np.zeros((500, 40))
    for i in range(32):
        distances += (units[:, i, None] - centers[:, i]) ** 2
    clusters, found = cb.nearest_rows(units, centers, np.arange(40) * 3)
    assert (clusters == distances.argmin(axis=1) * 3).all()
    assert (found == distances.min(axis=1)).all()


def test_refinement_brings_one_row_per_centre_out_of_each_task(spark):
    random = np.random.default_rng(4)
    shapes, centers = random.normal(size=(300, 4)), random.normal(size=(5, 4))
    got = {r["place"]: r for r in training._center_sums(units_df(spark, [[float(x) for x in s] for s in shapes]).select("unit"), centers).collect()}
    place, _ = cb.nearest_rows(shapes, centers, np.arange(5))
    assert {p: r["n"] for p, r in got.items()} == {p: n for p, n in enumerate(np.bincount(place, minlength=5)) if n}
    assert all(np.allclose([r[f"s{i}"] for i in range(4)], shapes[place == p].sum(axis=0)) for p, r in got.items())
