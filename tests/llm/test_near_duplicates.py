import re

import numpy as np
import pytest
from llm.rows import documents, odd_texts, words
from pyspark.sql import functions as F

from waveshape.llm.components import components
from waveshape.llm.near_duplicates import near_duplicates, signatures


def shingles(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def brute_force(rows, width, percent=80):
    """Smallest id reachable, by comparing every pair."""
    sets = [(i, shingles(t, width)) for i, t in rows]
    group = {i: i for i, _ in rows}
    links = [(a, b) for n, (a, x) in enumerate(sets) for b, y in sets[:n] if x and y and 100 * len(x & y) >= percent * len(x | y)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group, {i: len(s) for i, s in sets}


def copies(seed, count, changes, length=120):
    base = words(seed, length, 10_000)
    out = []
    for k in range(count):
        text = list(base)
        for place in range(0, length, max(1, length // max(1, k % (changes + 1)))) if k % (changes + 1) else ():
            text[place] = f"new{k}-{place}"
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("width", [2, 5])
def test_equals_comparing_every_pair(spark, width):
    texts = odd_texts() + copies(1, 60, 8) + copies(2, 25, 3, 40) + [" ".join(words(k, 50)) for k in range(20)]
    rows = list(enumerate(texts, 100))
    group, sizes = brute_force(rows, width)
    got = near_duplicates(documents(spark, texts, 100), width=width).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == group
    assert {r.doc_id: r.n_shingles for r in got} == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert len(set(group.values())) < len(rows) - 30


def test_tables_of_the_corpus(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    group, _ = brute_force([(r.doc_id, r.text) for r in docs.collect()], 2)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, width=2).collect()} == group


def test_groups_that_only_a_chain_of_blocks_joins(spark, monkeypatch):
    monkeypatch.setattr("waveshape.llm.near_duplicates.BLOCK", 3)
    texts = copies(3, 50, 9)
    group, _ = brute_force(list(enumerate(texts)), 2)
    assert {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts), width=2).collect()} == group


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = documents(spark, ["a b c d e f"] * 3 + ["x y z"]).withColumn("doc_id", F.expr("nullif(doc_id, 1)"))
    got = sorted(near_duplicates(rows.union(rows)).collect(), key=str)
    assert len(got) == 8
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)] * 2
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 2: 0, 3: 3, None: None}
    assert near_duplicates(rows.limit(0)).collect() == []


def test_share_of_equal_coordinates_estimates_the_overlap():
    values = np.random.default_rng(3).integers(0, 1 << 63, 3000).astype(np.uint64) * np.uint64(2)
    one, other = signatures([values[:2400], values[600:]], 400)
    assert abs((one == other).mean() - 0.6) < 0.1


def test_components_of_chains_rings_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 105), (105, 103), (103, 100), (7, 7), (None, 3)] + [(200, 200 + k) for k in range(1, 30)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(1, 41)}, 105: 100, 103: 100, **{200 + k: 200 for k in range(1, 30)}}
