"""Operators over topic records (``key, value, topic, partition, offset, timestamp, timestampType``).

The same functions serve a batch read of a topic and a streaming one, except
where noted.  A record is identified by ``(topic, partition, offset)``;
dumps of a topic can hold the same record more than once, so readers first
keep one row per identity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveshape import WIDTH
from waveshape.functions import parse, shape
from waveshape.operators.ordered_max import with_prior_max

IDENTITY = ["topic", "partition", "offset"]
DEFAULT_TOPICS = "ecg-in-a,ecg-in-b"


def topic_list(topics: str | list[str]) -> list[str]:
    """Names from a comma-separated list, trimmed; empty names are dropped."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return [n.strip() for n in names if n.strip()]


def utf8_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def is_utf8(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity (batch)."""
    return records.dropDuplicates(IDENTITY)


def subscribed(records: DataFrame, topics: str | list[str] = DEFAULT_TOPICS) -> DataFrame:
    """Records of the named topics (exact, case-sensitive names)."""
    return records.filter(F.col("topic").isin(topic_list(topics)))


def record_values(records: DataFrame) -> DataFrame:
    return records.select("topic", "partition", "offset", utf8_text("value").alias("value_text"))


def topic_subscribe(records: DataFrame, topics: str | list[str] = DEFAULT_TOPICS) -> DataFrame:
    return distinct_records(subscribed(records, topics)).select(
        "topic", "partition", "offset", "key", "value", "timestamp"
    )


def total_counts(records: DataFrame) -> DataFrame:
    """Records, null values and null keys over already de-duplicated records."""
    return records.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_values"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("n_null_keys"),
    )


def read_back(records: DataFrame) -> DataFrame:
    """Identity and text of each record, as a bounded reader returns them."""
    return distinct_records(records).select(
        "topic", "partition", "offset",
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
    )


def topic_dedup(records: DataFrame) -> DataFrame:
    """Keep each (topic, partition, key, value) once, at its lowest offset.

    Null keys group together, as do null values, so a retry of a tombstone
    is a retry too.  The grouping key includes the value, so a hot record
    key does not make a hot group.
    """
    return (
        distinct_records(records)
        .groupBy("topic", "partition", "key", "value")
        .agg(F.min("offset").alias("offset"), F.count(F.lit(1)).alias("n_copies"))
        .select("topic", "partition", "offset", "key", "value", "n_copies")
    )


def topic_key_counts(records: DataFrame) -> DataFrame:
    return (
        distinct_records(records)
        .groupBy("topic", utf8_text("key").alias("key_text"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.countDistinct("partition").alias("n_partitions"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )


def topic_clock_skew(records: DataFrame) -> DataFrame:
    """Records stamped earlier than some lower offset of their topic partition."""
    rows = distinct_records(records).select("topic", "partition", "offset", "timestamp")
    skew = with_prior_max(rows, ["topic", "partition"], "offset", "timestamp")
    return skew.filter(F.col("timestamp") < F.col("prior_max")).select(
        "topic", "partition", "offset", "timestamp",
        (F.unix_micros("prior_max") - F.unix_micros("timestamp")).alias("behind_us"),
    )


def classify_records(records: DataFrame, width: int = WIDTH) -> DataFrame:
    """Decode and parse each record's value: adds ``reason``, ``status``, ``samples`` (padded).

    ``reason`` is ``null_value``, ``bad_encoding``, ``malformed`` or
    ``too_long`` for records that cannot become frames, else null.  Works on
    batch and streaming DataFrames.
    """
    decoded = records.withColumn(
        "line", F.when(is_utf8("value"), F.col("value").cast("string"))
    )
    parsed = parse.parse_frames(decoded, "line", width)
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~is_utf8("value"), "bad_encoding")
        .when(F.col("status").isin(*parse.REJECTED), F.col("status"))
    )
    return parsed.withColumn("reason", reason).withColumn(
        "samples", F.when(F.col("reason").isNull(), shape.pad("samples", width))
    )


def topic_series_frames(records: DataFrame, width: int = WIDTH) -> DataFrame:
    rows = classify_records(distinct_records(records), width)
    return rows.filter(F.col("reason").isNull()).select(
        "topic", "partition", "offset",
        utf8_text("key").alias("series_id"),
        F.col("offset").alias("frame_id"),
        "status",
        "samples",
    )


def topic_rejects(records: DataFrame, width: int = WIDTH) -> DataFrame:
    rows = classify_records(distinct_records(records), width)
    return rows.filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
