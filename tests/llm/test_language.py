import random

from llm.rows import documents, odd_texts
from pyspark.sql import functions as F

from waveshape.llm.language import identify_languages, learn_languages


def test_accuracy_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    got = identify_languages(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").where("lang_pred != 'und'").collect()
    assert len(got) > 250
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_texts(spark):
    made = [("the cat and the dog " * 3, "en"), ("le chat et le chien " * 3, "fr"), (None, "fr"), ("a", None)]
    model = learn_languages(spark.createDataFrame([(k, *r) for k, r in enumerate(made)], "doc_id long, text string, lang string"))
    texts = odd_texts()
    rows = documents(spark, texts)
    got = {r.doc_id: r for r in identify_languages(rows.union(rows), model).collect()}
    for k, text in enumerate(texts):
        lettered = any(c.isalpha() for c in text or "")
        assert (got[k].lang_pred in ("en", "fr")) == lettered
        assert got[k].score == 0 or lettered
    assert identify_languages(rows.limit(0), model).collect() == []


def test_a_text_scores_the_same_beside_others(spark):
    made = [(k, t, lang) for k, (t, lang) in enumerate([("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 5)]
    model = learn_languages(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    alone = identify_languages(documents(spark, ["le chien and"]), model).first().score
    beside = identify_languages(documents(spark, ["x" * 999, "le chien and", "dog"]), model).where("doc_id = 1").first().score
    assert abs(alone - beside) < 1e-6


def test_very_long_texts_keep_their_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null and text is not null")
    model = learn_languages(docs)
    pick, joined = random.Random(3), {}
    for r in docs.select("lang", "text").collect():
        joined.setdefault(r.lang, []).append(r.text)
    made = {lang: "".join(pick.choice(texts) + str(i) for i in range(900)) for lang, texts in joined.items()}
    assert min(map(len, made.values())) > 1_000_000
    got = identify_languages(spark.createDataFrame(list(made.items()), "doc_id string, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {lang: lang for lang in made}


def test_nothing_to_learn_from(spark):
    rows = documents(spark, ["the cat", None, "12"])
    for labelled in (rows, rows.limit(0)):
        got = identify_languages(rows, learn_languages(labelled)).collect()
        assert {(r.lang_pred, r.score) for r in got} == {("und", 0.0)}
