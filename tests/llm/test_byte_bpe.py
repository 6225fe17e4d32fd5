import random

import numpy as np
from llm.rows import documents, odd_texts, words

from waveshape.llm import byte_bpe
from waveshape.llm.queries import tokenizer_file


def check(spark, texts):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding = byte_bpe.codec(ranks)
    rows = documents(spark, texts)
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(rows, ranks), ranks).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        assert np.frombuffer(got[k].ids, "<u4").tolist() == encoding.encode_ordinary(text or "")
        assert bytes(got[k].decoded) == (text or "").encode()


def test_same_ids_as_encoding_whole_texts(spark):
    check(spark, odd_texts() + [" ".join(words(1, 60_000)), "é" * 70_000])


def test_chunks_that_meet_late_or_never(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CHUNK", 50)
    monkeypatch.setattr(byte_bpe, "OVERLAP", 12)
    pick = random.Random(6)
    signs = ["a", "b", "1", " ", "  ", "\n", ".", "'s", "'", "é", "\u00a0", "語", "word", "x" * 30, " " * 20]
    check(spark, ["".join(pick.choice(signs) for _ in range(pick.randrange(150))) for _ in range(400)] + ["y" * 500, " " * 500])


def test_no_rows_and_repeated_rows(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = documents(spark, ["a b " * 20_000])
    assert byte_bpe.encode(rows.union(rows), ranks).count() == 2
    assert byte_bpe.encode(rows.limit(0), ranks).collect() == []
