"""Streaming jobs over topic records.

* :func:`subscribe` — one stream of distinct records of several topics.
* :func:`forward` — copy records to an output folder or topic, exactly once
  to folders thanks to the checkpoint.
* :func:`count_batches` — records delivered per micro-batch.
* :func:`running_totals` — a running count of records, null values and keys.
* :func:`reconstruct` — the reconstruction service: parse each record's
  frame, redraw it from the codebook and publish one JSON result per frame,
  with rejected records kept with their reason.

Batch outputs written from ``foreachBatch`` go to a folder for each batch
(:mod:`waveshape.sources.batches`), so nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveshape import WIDTH
from waveshape.functions import shape
from waveshape.operators import codebook as cb
from waveshape.operators import records as rec
from waveshape.operators.frames import with_shape
from waveshape.sources import batches, topics
from waveshape.sources.batches import batch_folder
from waveshape.streaming import runner
from waveshape.streaming.offsets import distinct_offsets

#: Key of results whose readers expect one key for all.
RESULT_KEY = "key"


def subscribe(stream: DataFrame, topic_names: str | list[str] = rec.DEFAULT_TOPICS,
              transport: str = "kafka") -> DataFrame:
    """Distinct records of the named topics.

    A Kafka source delivers each offset once (replays after a failure are
    undone by the checkpoint), so nothing is de-duplicated.  A file topic
    may hold overlapping dumps, so its records are de-duplicated on their
    identity.  A watermark can't bound that state, because a file topic is read
    file by file and not in record-time order, but it takes one bit per offset.
    """
    rows = rec.subscribed(stream, topic_names)
    if transport == "kafka":
        return rows
    return distinct_offsets(rows)


def forward(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Copy records with a value to a folder, naming their source record."""
    rows = stream.filter(F.col("value").isNotNull()).select(
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        "key",
        "value",
    )
    return runner.start(rows.writeStream.format("parquet").option("path", out), checkpoint, trigger)


def count_batches(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Write ``batch_id, n_records`` for every micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.agg(F.count(F.lit(1)).alias("n_records"))
         .write.mode("overwrite").parquet(batch_folder(out, batch_id)))

    return runner.start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def running_totals(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Keep ``n_records, n_null_values, n_null_keys`` over the stream; each batch writes the totals."""
    totals = rec.total_counts(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out, batch_id))

    return runner.start(totals.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger)


def latest_batch(spark, out: str) -> DataFrame:
    """Rows of the highest ``batch_id`` in a folder written per batch."""
    return batches.read_latest(spark, out)


def result_json() -> F.Column:
    body = F.struct(
        F.col("cluster").alias("xValue"),
        shape.first_half("padded").alias("columnA"),
        shape.first_half("recon").alias("columnB"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def reconstruct(stream: DataFrame, codebook: DataFrame, out: str, rejects_out: str, checkpoint: str,
                target: topics.Topic | None = None, topic_name: str | None = None,
                trigger: dict | None = None, width: int = WIDTH, key: str | None = None, fail_on_reject: bool = False):
    """The reconstruction service over a stream of distinct records.

    Each micro-batch is classified once (persisted), accepted frames are
    scored against the codebook broadcast when the job starts, results go
    to ``target``/``topic_name`` (or the folder ``out``), and rejected records
    go to ``rejects_out`` with their reason.

    Results are keyed by ``key``, or by the input key if that is None, and keep
    the input's headers.  In a file topic they also keep their source's partition and
    offset, so it should take the results of one topic.  With ``fail_on_reject``
    the query fails at the first record that isn't a frame.
    """
    book = cb.matrix_or_table(codebook, width)
    centers = codebook.select("cluster", "center")

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = rec.classify_records(batch, width).persist()
        rejected = classified.filter(F.col("reason").isNotNull())
        try:
            if fail_on_reject and (bad := rejected.select("topic", "partition", "offset", "reason").first()) is not None:
                raise ValueError(f"{bad.reason} record at offset {bad.offset} of {bad.topic}, partition {bad.partition}")
            accepted = with_shape(classified.filter(F.col("reason").isNull()), "samples", width)
            scored = cb.with_reconstruction(cb.attach_centers(cb.assign_nearest(accepted, book, width=width), centers), width)
            if key is not None:
                scored = scored.withColumn("key", F.lit(key).cast("binary"))
            headers = [c for c in ("headers",) if c in scored.columns]
            results = scored.select("topic", "partition", "offset", "key", result_json().alias("value"), *headers)
            if target is None:
                batches.write(results.drop("headers"), out, batch_id)
            elif target.transport == "kafka":
                topics.write_batch(results.select("key", "value", *headers), target, topic_name)
            else:
                topics.as_records(results, topic_name).write.mode("overwrite").parquet(batch_folder(target.location, batch_id))
            batches.write(rejected.select("topic", "partition", "offset", "key", F.col("value").alias("raw"), "reason", *headers),
                          rejects_out, batch_id)
        finally:
            classified.unpersist()

    return runner.start(stream.writeStream.foreachBatch(write), checkpoint, trigger)


def read_results(spark: SparkSession, source: topics.Topic, topic_name: str) -> DataFrame:
    """The results in a topic up to its end when reading begins, with the frame line that each came from."""
    message = F.from_json(F.col("value").cast("string"), "xValue INT, columnA ARRAY<DOUBLE>, columnB ARRAY<DOUBLE>")
    return topics.read_bounded(spark, source, topic_name).select(
        topics.header("file_name").alias("file_name"), topics.header("line_no").cast("long").alias("line_no"),
        rec.utf8_text("key").alias("key"), message.alias("message"),
    ).select("file_name", "line_no", "key", "message.*")
