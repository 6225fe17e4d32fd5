import corpus_pipeline
from llm.rows import odd_texts, words


def test_each_stage_keeps_the_columns_and_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    items = [r.text for r in spark.read.parquet(f"{small}/benchmark.parquet").limit(3).collect()]
    clean = [" ".join(words(70 + k, 80, 5000)) for k in range(5)]
    added = [(10_000 + k, t, None, None, None) for k, t in enumerate([*clean, clean[0] + " more", *items, *odd_texts()])]
    docs = docs.union(spark.createDataFrame(added, docs.schema))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small)
        if name != "encoding":
            assert result.columns == docs.columns
        docs = spark.createDataFrame(result.collect(), result.schema)
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    for ids in kept.values():
        assert {10_000 + k for k in range(5)} <= ids
    assert 10_005 in kept["language"] - kept["near_duplicates"]
    assert {10_006, 10_007, 10_008} <= kept["near_duplicates"] - kept["decontamination"]
    assert 10_009 not in kept["language"]
    assert kept["encoding"] == kept["decontamination"]


def test_runs_over_the_corpus(spark, small):
    rows = corpus_pipeline.run(spark, small).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert 100 < len(rows) < len(texts)
    assert all(r.text == texts[r.doc_id] for r in rows)


def test_runs_over_empty_tables(spark, small, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
