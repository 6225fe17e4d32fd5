import re

from llm.rows import documents, odd_texts, words
from pyspark.sql import functions as F

from waveshape.llm import decontaminate
from waveshape.llm.decontaminate import find_items


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size=13):
    windows = {}
    for item, text in items:
        found = split(text)
        length = min(size, len(found))
        for at in range(len(found) - length + 1) if length else ():
            windows.setdefault(tuple(found[at : at + length]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        found, hit, owners = split(text), set(), set()
        for length in lengths:
            for at in range(len(found) - length + 1):
                if own := windows.get(tuple(found[at : at + length])):
                    hit.update(range(at, at + length))
                    owners |= own
        out[doc] = (len(found), len(hit), sorted(str(o) for o in owners if o is not None))
    return out


def check(spark, docs, items):
    got = find_items(docs, items).collect()
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    return want


def made(spark):
    passages = [words(k, 13 + 7 * k, 50) for k in range(6)]
    texts = odd_texts()[:-2]
    for k in range(60):
        part = passages[k % 6]
        texts.append(" ".join(words(100 + k, 20) + part[k % 5 : 12 + k % 9] + ["—", "Q"] + part + words(200 + k, k)))
    items = [(k, " ".join(p).upper()) for k, p in enumerate(passages)]
    items += [(10, "w1"), (11, "W2, w3"), (12, ""), (13, None), (None, "w4 w5 w6 w7"), (2, "w8 w9"), (100, " ".join(["w1"] * 40))]
    return documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")


def test_equals_looking_at_every_place(spark):
    want = check(spark, *made(spark))
    assert sum(n > 0 for _, n, _ in want.values()) > 50


def test_benchmark_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 500)
    check(spark, *made(spark))


def test_tables_of_the_corpus(spark, small):
    want = check(spark, *(spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "benchmark")))
    assert any(n for _, n, _ in want.values())


def test_no_rows(spark):
    docs, items = made(spark)
    assert find_items(docs.limit(0), items).collect() == []
    assert find_items(docs, items.where(F.lit(False))).agg(F.sum("n_hit")).first()[0] == 0
