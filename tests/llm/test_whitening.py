import numpy as np
import pytest

from waveshape.llm import queries
from waveshape.llm.whitening import identity_error, learn_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, block int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 2) for i, v in enumerate(vectors)], SCHEMA)


def brute_force(x, components):
    x = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(x.T @ x / len(x))
    order = np.argsort(-values)[:components]
    return values[order], vectors[:, order].T, x


@pytest.mark.parametrize("components", [1, 5, 12])
def test_equals_eigenvectors_of_the_covariance(spark, components):
    random = np.random.default_rng(3)
    x = np.float32(random.standard_normal((400, 12)) * np.arange(1, 13) ** 1.5 + 5000).astype(float)
    rows = table(spark, x.tolist()).repartition(7)
    model = learn_whitening(rows, "embedding", components)
    values, vectors, centred = brute_force(x, components)
    assert model.count == 400
    assert model.variances == pytest.approx(values, rel=1e-9)
    assert np.abs((model.components * vectors).sum(axis=1)) == pytest.approx(np.ones(components), abs=1e-12)
    out = whiten(rows, "embedding", model)
    assert out.columns == [*rows.columns, "whitened"]
    for row in out.collect():
        want = np.abs(centred[row.vec_id] @ vectors.T / np.sqrt(values))
        assert np.abs(row.whitened) == pytest.approx(want, abs=1e-8)
    assert identity_error(out, "whitened") < 1e-9


def test_equal_variances_and_flat_directions(spark):
    corners = [[a, b, c, 7.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]
    model = learn_whitening(table(spark, corners), "embedding", 4)
    assert model.variances == pytest.approx([1, 1, 1])
    assert model.components @ model.components.T == pytest.approx(np.eye(3), abs=1e-12)


def test_odd_vectors(spark):
    good = [[1.0, 2.0], [3.0, -1.0], [0.5, 0.5], [3.0, -1.0], [2.0]]
    odd = [None, [1.0, None], [float("nan"), 0.0], [float("inf"), 1.0]]
    rows = table(spark, good + odd)
    model = learn_whitening(rows, "embedding")
    assert model.count == 5
    got = {r.vec_id: r.whitened for r in whiten(rows, "embedding", model).collect()}
    assert got[1] == got[3] and all(got[i] is None for i in range(5, 9))
    values, vectors, centred = brute_force(np.array([*good[:4], [2.0, 0.0]]), 2)
    assert np.abs(got[4]) == pytest.approx(np.abs(centred[4] @ vectors.T / np.sqrt(values)))
    assert learn_whitening(table(spark, odd), "embedding") is None
    assert len(learn_whitening(table(spark, [[1.0, 2.0]] * 3), "embedding").variances) == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whitened_embeddings(spark, data_root, folder):
    got = queries.whitened_embeddings(spark, f"{data_root}/{folder}")
    rows = [r for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
            if r.embedding is not None and np.isfinite(np.array(r.embedding, float)).all()]
    x = np.floor(64 * np.array([r.embedding for r in rows], float)).astype(np.int64) + 1_000_000
    values, _, _ = brute_force(x.astype(float), 32)
    away = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    got = got.collect()
    assert len(got) == 32 * len(rows)
    assert sorted({(r.vec_id, r.deviation) for r in got}) == sorted({(r.vec_id, int(d)) for r, d in zip(rows, away)})
    total = np.var(x, axis=0).sum()
    for r in got:
        assert r.n == len(rows) and r.identity_error < 1e-4
        assert r.explained == pytest.approx(values[r.component - 1] / total, rel=1e-8)


def test_no_rows(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
