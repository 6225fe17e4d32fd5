"""Reports over topic records, each a function of ``(spark, folder)``.

``folder`` holds ``topic_records``, a dump of the input topics in the
record layout of Spark's Kafka source.  Streaming jobs over the same
records live in :mod:`waveshape.streaming.topic_jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waveshape.operators import records as rec
from waveshape.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def record_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's value as text, repeats included."""
    return rec.record_values(_records(spark, folder))


def read_topic_bounded(spark: SparkSession, folder: str, topics: str = rec.DEFAULT_TOPICS) -> DataFrame:
    """Every record present at the start of the read, once, with key and value as text."""
    return rec.read_back(rec.subscribed(_records(spark, folder), topics))


def topic_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return rec.topic_dedup(_records(spark, folder))


def topic_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rec.topic_key_counts(_records(spark, folder))


def topic_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    return rec.topic_clock_skew(_records(spark, folder))


def topic_series_frames(spark: SparkSession, folder: str) -> DataFrame:
    return rec.topic_series_frames(_records(spark, folder))


def topic_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return rec.topic_rejects(_records(spark, folder))
