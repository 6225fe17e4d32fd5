import os

import numpy as np

from waveshape.llm import embedding_links
from waveshape.llm.embedding_links import link_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, cell string"


def brute_force(rows, cosine=0.95):
    def unit(v):
        v = np.array([np.nan if x is None else x for x in v or []], np.float64)
        return v / np.linalg.norm(v) if len(v) and np.isfinite(v).all() and v.any() else None

    points = [(i, unit(v)) for i, v in rows]
    links = {i: {j for j, y in points if j != i and x is not None and y is not None and len(x) == len(y) and x @ y >= cosine} for i, x in points}
    group = {}
    for i in sorted(links):
        if i not in group:
            todo = [i]
            while todo:
                k = todo.pop()
                if group.setdefault(k, i) == i:
                    todo += [j for j in links[k] if j not in group]
    return {i: (len(links[i]), group[i]) for i in links}


def check(spark, rows):
    got = link_embeddings(spark.createDataFrame([(i, v, None, "x") for i, v in rows], SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute_force(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def vectors(seed=0):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(12, 16))
    near = [centres[k % 12] + random.normal(size=16) * random.choice([0, 0.1, 0.2, 0.3]) for k in range(400)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0], [2.0], [-1.0]]
    return [(1000 - k, v if v is None else [x if x is None else float(np.float32(x)) for x in v]) for k, v in enumerate([*near, *odd])]


def test_equals_comparing_every_pair(spark):
    check(spark, vectors())


def test_many_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "CELL_SIZE", 30)
    monkeypatch.setattr(embedding_links, "OWN_BLOCK", 20)
    monkeypatch.setattr(embedding_links, "OTHER_BLOCK", 35)
    check(spark, vectors(1))


def test_vectors_of_the_corpus(spark, small):
    check(spark, [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()])


def test_null_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(None, [1.0], 1, ""), (4, [1.0], 1, ""), (2, [1.0], 1, "")], SCHEMA)
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in link_embeddings(rows).collect())
    assert got == [(0, 0, None, True), (2, 1, 2, True), (4, 1, 2, False)]
    assert link_embeddings(rows.limit(0)).collect() == []


def test_vectors_without_partners_are_not_copied_to_other_cells(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(embedding_links, "CELL_SIZE", 50)
    monkeypatch.setattr("waveshape.llm.storage.fresh_dir", lambda spark, purpose: str(tmp_path / f"{purpose}-{len(os.listdir(tmp_path))}"))
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v], None, "") for i, v in enumerate(random.normal(size=(2000, 64)).astype(np.float32))]
    assert {r.n_links for r in link_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()} == {0}
    kept = sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(tmp_path) for name in names)
    assert kept < 4 * len(rows) * 64 * 4
