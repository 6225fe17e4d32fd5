import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from llm.rows import documents, odd_texts, words
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from waveshape.llm import queries, quality


def brute_force(text):
    text = text or ""
    data = text.encode()
    split = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    lines = [x.lower() for x in text.split("\n") if x]
    kinds = [sum(test(b) for b in data) for test in (
        lambda b: 65 <= b < 91, lambda b: 97 <= b < 123, lambda b: 48 <= b < 58, lambda b: 33 <= b < 127 and not chr(b).isalnum(), lambda b: b > 127)]
    pairs = list(zip(split, split[1:]))
    most = lambda items: max(Counter(items).values(), default=0)
    share = [n / len(data) for n in Counter(data).values()]
    n, m = max(1, len(split)), max(1, len(lines))
    return [
        math.log1p(len(data)), math.log1p(len(split)), math.log1p(len(lines)), sum(kinds) / n, math.log1p(len(split) / m),
        *(k / max(1, sum(kinds)) for k in kinds),
        len(set(split)) / n, most(split) / n, sum(a == b for a, b in pairs) / n, len(set(pairs)) / max(1, len(split) - 1),
        len(set(lines)) / m, most(lines) / m, -sum(p * math.log2(p) for p in share),
    ]


def test_statistics_equal_counting_by_hand():
    texts = odd_texts()[:5] + odd_texts()[8:12] + ["a b a b\na b a b\n\nC c", "ÉCOLE école", " ".join(words(3, 900, 20)), "x\n" * 50]
    got = quality.text_statistics(pa.array(texts, pa.string()))
    assert got.shape == (len(texts), len(quality.STATISTICS))
    for row, text in zip(got, texts):
        assert row == pytest.approx(brute_force(text))


def test_flat_trees_score_like_the_fitted_model(spark):
    random = np.random.default_rng(2)
    x = random.random((600, 4))
    rows = spark.createDataFrame([(r.tolist(), float(r[0] + r[1] * r[2] > 0.8)) for r in x], "statistics array<double>, label double")
    model = GBTClassifier(maxIter=7, maxDepth=3, seed=4).fit(rows.select(array_to_vector("statistics").alias("features"), "label"))
    want = model.transform(rows.select(array_to_vector("statistics").alias("features"))).select(vector_to_array("probability")[1].alias("p"))
    got = quality.flatten(model, spark).scores(x)
    assert got == pytest.approx([r.p for r in want.collect()])


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = queries.document_quality(spark, folder)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_odd_rows(spark, data_root):
    scored = queries.document_quality(spark, f"{data_root}/odd")
    assert scored.count() == spark.read.parquet(f"{data_root}/odd/documents.parquet").count()
    assert scored.where("score is null or not score between 0 and 1").count() == 0
    measured = quality.with_statistics(documents(spark, odd_texts()))
    for share, label in ((0.5, None), (15 / 16, 1), (1 / 16, 0)):
        trees = quality.learn_quality(measured.withColumn("quality", F.lit(label).cast("int")))
        assert {round(r.score, 9) for r in quality.score_quality(measured, trees).collect()} == {round(share, 9)}
    assert quality.score_quality(measured.limit(0), trees).collect() == []
