import math
import re
from collections import Counter

import pytest
from llm.rows import documents, odd_texts, words
from pyspark.sql import functions as F

from waveshape.llm import language_scores
from waveshape.llm.language_scores import failure_weight, score_texts


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</s>"]


def brute_force(rows, order):
    """Scores from a dictionary of n-grams, one word at a time."""
    counts, total = Counter(), 0
    for _, text, training in rows:
        if training:
            tokens = ["</s>", *split(text)]
            total += len(tokens) - 1
            counts.update(tuple(tokens[i - n + 1 : i + 1]) for i in range(1, len(tokens)) for n in range(1, order + 1) if i - n + 1 >= 0)
    distinct = sum(len(g) == 1 for g in counts)
    out = {}
    for doc, text, _ in rows:
        tokens, base, score = ["</s>", *split(text)], 0.0, 0.0
        for i in range(1, len(tokens)):
            chance = (counts[(tokens[i],)] + 0.1) / (total + 0.1 * (distinct + 1))
            base += math.log10(chance)
            for n in range(2, order + 1):
                if i - n + 1 >= 0:
                    gram = tuple(tokens[i - n + 1 : i + 1])
                    seen = counts[gram[:-1]]
                    leave = float(failure_weight(seen))
                    chance = (1 - leave) * counts[gram] / max(1, seen) + leave * chance
            score += math.log10(chance)
        out[doc] = (len(tokens) - 1, sum(counts[(t,)] > 0 for t in tokens[1:]), total, base, score)
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_reading_word_by_word(spark, monkeypatch, order):
    monkeypatch.setattr(language_scores, "GROUP_BYTES", 3000)
    texts = odd_texts()[:-2] + [" ".join(words(k % 30, 60, 80)) for k in range(90)]
    rows = documents(spark, texts)
    got = score_texts(rows, F.col("doc_id") % 4 != 0, order=order).collect()
    want = brute_force([(k, t, k % 4 != 0) for k, t in enumerate(texts)], order)
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert (r.base_score, r.score) == pytest.approx(want[r.doc_id][3:], rel=1e-9)


def test_context_helps_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    total = score_texts(docs, ~held_out).join(docs.where(held_out), "doc_id").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1] * 0.97


def test_familiar_pairs_in_a_new_order_score_lower(spark):
    texts = ["red fox runs", "old fox sleeps"] * 20 + ["red fox sleeps"]
    got = {r.doc_id: r for r in score_texts(documents(spark, texts), F.col("doc_id") < 40).collect()}
    assert got[40].base_score == pytest.approx(got[0].base_score)
    assert got[40].score < got[0].score - 0.3


def test_nothing_to_learn_from_and_no_rows(spark):
    rows = documents(spark, ["a b", None])
    got = score_texts(rows, F.lit(None).cast("boolean")).collect()
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in got} == {(3, 0, 0), (1, 0, 0)}
    assert score_texts(rows.limit(0), F.lit(True)).collect() == []
