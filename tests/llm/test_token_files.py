import os
import random

import numpy as np
import pyarrow as pa
from llm.rows import documents, odd_texts
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waveshape.llm import token_files
from waveshape.llm.queries import tokenizer_file
from waveshape.session import fresh_dir

SIGNS = list("ab1 .,'!\t\n\u00a0\u3000éß\x85\x1c語—")


def reference(texts):
    tokenizer = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_units_give_the_ids_of_whole_texts():
    pick = random.Random(4)
    texts = ["".join(pick.choice(SIGNS) for _ in range(pick.randrange(40))) for _ in range(3000)] + ["<|endoftext|> a", *odd_texts()]
    encoder = token_files.UnitEncoder(tokenizer_file("byte_bpe_50k.json").decode())
    for _ in range(2):  # the second time from memory
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == reference(texts)


def test_round_trip_in_order_over_several_files(spark, small, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 50_000)
    docs = spark.read.parquet(f"{small}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    docs = docs.union(documents(spark, odd_texts(), 10_000).select("doc_id", "text"))
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    dictionary = token_files.train_dictionary(docs, definition)
    path = fresh_dir(spark, "test")
    token_files.write_token_files(docs, path, definition, dictionary)
    got = sorted(token_files.read_token_files(spark, path, "ids array<long>", lambda ids: (ids.tolist(),)).collect())
    rows = sorted(docs.collect())
    want = [ids + [0] for ids in reference([r.text for r in rows])]
    assert [r.doc_id for r in got] == [r.id for r in rows]
    assert [r.ids for r in got] == want
    assert [r.n_tokens for r in got] == [len(ids) for ids in want]
    assert [r.start for r in got] == np.cumsum([0] + [len(ids) for ids in want])[:-1].tolist()

    files = sorted(f for f in os.listdir(path.removeprefix("file:")) if f.startswith("part-"))
    contents = [open(os.path.join(path.removeprefix("file:"), f), "rb").read() for f in files]
    assert len(contents) > 1
    found = [ids.tolist() for c in contents if (ids := token_files.read_document(c, dictionary, rows[7].id)) is not None]
    assert found == [want[7]]


def test_dictionary_learns_from_whole_texts(spark):
    text = " ".join(["early"] * 9000 + ["middle"] * 9000 + ["late"] * 9000)
    docs = documents(spark, [text]).select(F.col("doc_id").alias("id"), "text")
    dictionary = token_files.train_dictionary(docs, tokenizer_file("byte_bpe_50k.json").decode())
    for ids in reference([" early early", " middle middle", " late late"]):
        assert np.array(ids, "<u4").tobytes() in dictionary


def test_slices_lie_all_over_a_document():
    for n in (0, 1, 4096, 4097, 5000, 1_000_003):
        got = token_files.spread_slices(np.arange(n, dtype=np.uint32))
        assert len(got) == min(n, 4096) and (np.diff(got.astype(np.int64)) > 0).all()
        assert n <= 4096 or np.array_equal(np.unique(got.astype(np.int64) * 16 // n), np.arange(16))


def test_no_rows(spark):
    docs = documents(spark, []).select(F.col("doc_id").alias("id"), "text")
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    dictionary = token_files.train_dictionary(docs, definition)
    path = fresh_dir(spark, "test")
    token_files.write_token_files(docs, path, definition, dictionary)
    assert token_files.read_token_files(spark, path, "ids_crc32 long", token_files.crc32_of_ids).collect() == []


def test_many_files_of_one_task_keep_their_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 1)
    docs = documents(spark, ["a b c"[: k % 6] for k in range(1050)] + [None]).select(F.when(F.col("text").isNotNull(), F.col("doc_id")).alias("id"), "text")
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    path = fresh_dir(spark, "test")
    token_files.write_token_files(docs.coalesce(1), path, definition, b"")
    assert sum(f.startswith("part-") for f in os.listdir(path.removeprefix("file:"))) == 1050
    got = sorted(token_files.read_token_files(spark, path, "ids_crc32 long", token_files.crc32_of_ids).collect())
    assert [r.doc_id for r in got] == list(range(1050))
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()


def test_remembered_units_stay_in_bounds(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", 1000)
    encoder = token_files.UnitEncoder(tokenizer_file("byte_bpe_50k.json").decode())
    for k in range(20):
        text = " ".join(f"w{k}x{i}" for i in range(40))
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == reference([text])[0]
        assert encoder.keys.nbytes < 2000
