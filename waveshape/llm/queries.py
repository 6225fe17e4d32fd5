"""Queries over the corpus tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waveshape.llm import (
    byte_bpe,
    decontaminate,
    embedding_links,
    language,
    language_scores,
    main_text,
    near_duplicates,
    quality,
    token_files,
    url_rules,
    warc,
    whitening,
)
from waveshape.llm.block_list import BLOCKED_HOSTS, BLOCKED_PATHS
from waveshape.llm.storage import corpus_table, stored
from waveshape.session import fresh_dir

#: Sites and sections with a fixed verdict; the longest that fits decides.
SITE_RULES = (
    url_rules.UrlRule("allow", "org", "/"),
    url_rules.UrlRule("block", "example.org", "/es/"),
    url_rules.UrlRule("block", "example.org", "/en/1"),
    url_rules.UrlRule("allow", "com", "/fr/"),
    url_rules.UrlRule("block", "com", "/de/"),
)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _remainder(column: str, divisor: int) -> Column:
    """CRC-32 of a value's text, modulo ``divisor``: a split that depends on the id alone."""
    return F.coalesce(F.crc32(F.col(column).cast("string")), F.lit(0)) % divisor


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word pairs overlap by 80 %."""
    return near_duplicates.near_duplicates(corpus_table(spark, folder, "documents"), width=2)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as seekable web archives and read back from them."""
    work = fresh_dir(spark, "archives")
    warc.write_monolithic(corpus_table(spark, folder, "pages"), f"{work}/monolithic")
    warc.normalise(spark, f"{work}/monolithic", f"{work}/seekable")
    whole = F.col("record_type") == "response"
    return warc.read_archives(spark, f"{work}/seekable").select(
        "page_id",
        F.when(whole, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(whole, warc.payload_digest(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from two thirds of them."""
    documents = corpus_table(spark, folder, "documents")
    held_out = _remainder("doc_id", 3) == 1
    model = language.learn_languages(documents.where(~held_out))
    return language.identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as files of token ids and read back from them."""
    documents = corpus_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    dictionary = token_files.train_dictionary(documents, definition)
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(documents, path, definition, dictionary)
    return token_files.read_token_files(spark, path, "ids_crc32 long", token_files.crc32_of_ids)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = corpus_table(spark, folder, "pages")
    return main_text.extract_main_text(pages, main_text.learn_weights(pages))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return url_rules.judge_urls(corpus_table(spark, folder, "pages"), SITE_RULES, BLOCKED_HOSTS + BLOCKED_PATHS)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.95."""
    return embedding_links.link_embeddings(corpus_table(spark, folder, "embeddings"))


def contaminated(found: DataFrame) -> Column:
    """A document is contaminated if a twentieth of its words lie in benchmark passages."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat 13 successive words of benchmark items."""
    found = decontaminate.find_items(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), contaminated(found).alias("contaminated"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(corpus_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model of nine tenths of them."""
    documents = corpus_table(spark, folder, "documents")
    held_out = _remainder("doc_id", 10) == 0
    scored = language_scores.score_texts(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, folder: str, least: float = 0.7) -> DataFrame:
    """A quality score for each document, learnt from three quarters of the labelled ones."""
    measured = stored(quality.with_statistics(corpus_table(spark, folder, "documents")), "statistics")
    held_out = _remainder("doc_id", 4) == 2
    labelled = measured.where(~held_out).join(corpus_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    scored = quality.score_quality(measured, quality.learn_quality(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """A row per embedding and component: the embedding on a grid of 1/64, whitened."""
    rows = corpus_table(spark, folder, "embeddings").where(whitening.usable("embedding"))
    on_grid = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")).cast("long") + 1_000_000)
    rows = rows.select("vec_id", on_grid.alias("x"))
    model = whitening.learn_whitening(rows, "x", components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    sums = rows.agg(*(F.coalesce(F.sum(F.get("x", F.lit(i))), F.lit(0)) for i in range(len(model.centre)))).first()
    away = F.zip_with("x", F.array(*(F.lit(s).cast("long") for s in sums)), lambda x, s: model.count * F.coalesce(x, F.lit(0)) - s)
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: total + d * d)
    whitened = stored(whitening.whiten(rows.withColumn("deviation", deviation), "x", model).drop("x"), "whitened")
    error = whitening.identity_error(whitened, "whitened")
    shares = F.array(*(F.lit(float(v / model.total)) for v in model.variances))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("k")).alias("explained"), F.lit(error).alias("identity_error"),
    )
