"""Streaming jobs run to completion over the tables of ``folder``.

Each function streams a table (or a file topic derived from it), processes
everything available, stops, and returns the job's result table read back
from its output folder.  Outputs and checkpoints go to fresh folders under
the session's work root.  Jobs that must survive a restart
are run twice on the same checkpoint; the second run must add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveshape import DEFAULT_CODEBOOK
from waveshape.operators import codebook as cb
from waveshape.operators import records as rec
from waveshape.session import fresh_dir
from waveshape.sources import batches, topics
from waveshape.sources.tables import read_table, stream_table
from waveshape.streaming import runner, sample_jobs, topic_jobs


# Files of a derived file topic; an explicit count keeps adaptive execution
# from merging them, so a stream reading one file per trigger sees several batches.
FILE_TOPIC_FILES = 16


def file_topic_from_dump(spark: SparkSession, folder: str, segments_per_partition: int = 1) -> topics.Topic:
    """Lay the ``topic_records`` dump out as a file topic: files per (topic, partition), in offset order."""
    path = fresh_dir(spark, "file-topic")
    dump = read_table(spark, folder, "topic_records")
    spread = F.pmod(F.xxhash64("offset"), F.lit(segments_per_partition)) if segments_per_partition > 1 else F.lit(0)
    (dump.withColumn("__segment", spread)
     .repartition(FILE_TOPIC_FILES, "topic", "partition", "__segment")
     .sortWithinPartitions("topic", "partition", "offset")
     .drop("__segment")
     .write.parquet(path))
    return topics.Topic.folder(path)


def topic_subscribe(spark: SparkSession, folder: str, topic_names: str = rec.DEFAULT_TOPICS) -> DataFrame:
    """Distinct records of the named topics, as a stream from the earliest offsets delivers them."""
    source = file_topic_from_dump(spark, folder)
    out, ckpt = fresh_dir(spark, "subscribed"), fresh_dir(spark, "ckpt")
    stream = topic_jobs.subscribe(topics.read_stream(spark, source, topic_names), topic_names, source.transport)
    writer = stream.select("topic", "partition", "offset", "key", "value", "timestamp") \
        .writeStream.format("parquet").option("path", out)
    runner.run_to_end(writer, ckpt)
    return spark.read.parquet(out)


def topic_stream_sink(spark: SparkSession, folder: str, topic_names: str = rec.DEFAULT_TOPICS) -> DataFrame:
    """Records forwarded to a folder by a stream that is stopped and restarted once."""
    source = file_topic_from_dump(spark, folder, segments_per_partition=2)
    out, ckpt = fresh_dir(spark, "forwarded"), fresh_dir(spark, "ckpt")
    for _ in range(2):
        stream = topic_jobs.subscribe(topics.read_stream(spark, source, topic_names, max_files_per_trigger=1),
                                      topic_names, source.transport)
        q = topic_jobs.forward(stream, out, ckpt, runner.AVAILABLE_NOW)
        q.awaitTermination()
    return spark.read.parquet(out)


def topic_batch_counts(spark: SparkSession, folder: str, topic_names: str = rec.DEFAULT_TOPICS) -> DataFrame:
    """Records delivered by each micro-batch when every batch takes one file of the topic."""
    source = file_topic_from_dump(spark, folder, segments_per_partition=2)
    out, ckpt = fresh_dir(spark, "batch-counts"), fresh_dir(spark, "ckpt")
    stream = topics.read_stream(spark, source, topic_names, max_files_per_trigger=1)
    q = topic_jobs.count_batches(stream, out, ckpt, runner.AVAILABLE_NOW)
    q.awaitTermination()
    return spark.read.parquet(out).select(F.col("batch_id").cast("long"), "n_records")


def topic_total_count(spark: SparkSession, folder: str, topic_names: str = rec.DEFAULT_TOPICS) -> DataFrame:
    """The running totals after the whole topic has been read."""
    source = file_topic_from_dump(spark, folder, segments_per_partition=2)
    out, ckpt = fresh_dir(spark, "totals"), fresh_dir(spark, "ckpt")
    stream = topic_jobs.subscribe(topics.read_stream(spark, source, topic_names, max_files_per_trigger=1),
                                  topic_names, source.transport)
    q = topic_jobs.running_totals(stream, out, ckpt, runner.AVAILABLE_NOW)
    q.awaitTermination()
    return topic_jobs.latest_batch(spark, out)


def reconstruct_topic_stream(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK,
                             topic_names: str = rec.DEFAULT_TOPICS) -> DataFrame:
    """Results of the reconstruction service after it has read the whole topic (restarted once)."""
    source = file_topic_from_dump(spark, folder, segments_per_partition=2)
    book = cb.codebook_from_library(read_table(spark, folder, "shape_library"), codebook)
    out, rejects, ckpt = fresh_dir(spark, "results"), fresh_dir(spark, "rejects"), fresh_dir(spark, "ckpt")
    for _ in range(2):
        stream = topic_jobs.subscribe(
            topics.read_stream(spark, source, topic_names, max_files_per_trigger=FILE_TOPIC_FILES // 2),
            topic_names, source.transport)
        q = topic_jobs.reconstruct(stream, book, out, rejects, ckpt, trigger=runner.AVAILABLE_NOW)
        q.awaitTermination()
    return batches.read(spark, out).select("topic", "partition", "offset", "key", "value")


def stream_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and minute: rows, distinct positions and largest magnitude, kept by a stream."""
    out, ckpt = fresh_dir(spark, "minute-counts"), fresh_dir(spark, "ckpt")
    q = sample_jobs.minute_counts(stream_table(spark, folder, "signal_samples"), out, ckpt, runner.AVAILABLE_NOW)
    q.awaitTermination()
    return sample_jobs.read_minute_counts(spark, out)


def reconstruct_signal_stream(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    """Frames of every series kept current by a stream and redrawn from the codebook."""
    book = cb.codebook_from_library(read_table(spark, folder, "shape_library"), codebook)
    out, ckpt = fresh_dir(spark, "signal-results"), fresh_dir(spark, "ckpt")
    q = sample_jobs.reconstruct_signal(stream_table(spark, folder, "signal_samples"), book, out, ckpt,
                                       runner.AVAILABLE_NOW)
    q.awaitTermination()
    return sample_jobs.read_signal_results(spark, out)
