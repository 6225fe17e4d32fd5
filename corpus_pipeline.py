"""From raw documents to token ids: language, near duplicates, benchmark passages, encoding.

Each stage is a function of ``(spark, docs, folder)``.  It gets what the stage
before it kept, and all but the last return the columns of ``documents``.

The stages set the session's ``spark.sql.execution.arrow.maxBytesPerBatch``:
whole texts are wide rows, and a task holds several copies of a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveshape.llm import byte_bpe, decontaminate, language, near_duplicates
from waveshape.llm.queries import contaminated, tokenizer_file
from waveshape.llm.storage import corpus_table, stored


#: Bytes of a batch of rows on its way to Python.
BATCH_BYTES = 2 << 20


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents with the ids of ``rejected``; few as a rule, so they are stored first and their size is known."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no language: those that are null or have no letter."""
    _small_batches(spark)
    found = language.identify_languages(docs, language.learn_languages(docs))
    return _without(docs, found.where(F.col("lang_pred") == language.UNDETERMINED))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _small_batches(spark)
    return _without(docs, near_duplicates.near_duplicates(docs).where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that largely repeat benchmark items."""
    _small_batches(spark)
    found = decontaminate.find_items(docs, corpus_table(spark, folder, "benchmark"))
    return _without(docs, found.where(contaminated(found)))


def encode_and_decode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    _small_batches(spark)
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = stored(byte_bpe.encode(docs, ranks), "ids")  # encoding and decoding in one task would hold two Python workers
    decoded = byte_bpe.decode(encoded, ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode_and_decode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is written and read again."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
