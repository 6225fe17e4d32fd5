"""Topic transports: Kafka, or a *file topic* with the same record layout.

A file topic is a folder of parquet files whose rows have Spark's Kafka
record schema (``key, value, topic, partition, offset, timestamp,
timestampType``).  It lets the same jobs run where no broker is reachable,
and it is what the streaming file source reads in tests.  Kafka reads and
writes go through Spark's ``kafka`` data source, whose connector package
must be on the classpath.

A :class:`Topic` names one transport and its location:

* ``Topic.kafka("host:9092")`` with extra ``kafka.*`` client options, or
* ``Topic.folder(path)``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waveshape.operators.records import topic_list
from waveshape.sources.tables import SCHEMAS

# File topics may leave out the headers; they are then null.
HEADERS = "ARRAY<STRUCT<key: STRING, value: BINARY>>"
RECORD_SCHEMA = SCHEMAS["topic_records"] + f", headers {HEADERS}"
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


@dataclass(frozen=True)
class Topic:
    transport: str  # "kafka" or "folder"
    location: str  # bootstrap servers or folder path
    options: dict = field(default_factory=dict)

    @staticmethod
    def kafka(bootstrap_servers: str, **options: str) -> "Topic":
        return Topic("kafka", bootstrap_servers, dict(options))

    @staticmethod
    def folder(path: str) -> "Topic":
        return Topic("folder", path, {})


def kafka_options(topic: Topic, topics: str | list[str], **extra: str) -> dict[str, str]:
    """Options of Spark's Kafka source for a subscription from the earliest offsets."""
    opts = {
        "kafka.bootstrap.servers": topic.location,
        "subscribe": ",".join(topic_list(topics)),
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    opts.update({k: str(v) for k, v in topic.options.items()})
    opts.update(extra)
    return opts


def read_stream(spark: SparkSession, source: Topic, topics: str | list[str],
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the records of ``topics``, from the earliest offsets."""
    names = topic_list(topics)
    if source.transport == "kafka":
        return spark.readStream.format("kafka").options(**kafka_options(source, names)).load()
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source.location).filter(F.col("topic").isin(names))


def read_bounded(spark: SparkSession, source: Topic, topics: str | list[str]) -> DataFrame:
    """A batch DataFrame of every record present when the read starts, then stop."""
    names = topic_list(topics)
    if source.transport == "kafka":
        opts = kafka_options(source, names, endingOffsets="latest")
        return spark.read.format("kafka").options(**opts).load()
    rows = spark.read.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true").parquet(source.location)
    return rows.filter(F.col("topic").isin(names))


def write_batch(records: DataFrame, target: Topic, topic_name: str) -> None:
    """Append keyed records (``key``, ``value``, optional ``partition`` and ``headers``) to a topic."""
    if target.transport == "kafka":
        cols = [c for c in ("key", "value", "partition", "headers") if c in records.columns]
        (records.select(*cols).write.format("kafka")
         .option("kafka.bootstrap.servers", target.location).option("topic", topic_name)
         .options(**{k: str(v) for k, v in target.options.items()}).save())
        return
    as_records(records, topic_name).write.mode("append").parquet(target.location)


def as_records(records: DataFrame, topic_name: str) -> DataFrame:
    """Fill in the record layout of a file topic for keyed rows."""
    cols = records.columns
    return records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic_name).alias("topic"),
        (F.col("partition") if "partition" in cols else F.lit(0)).cast("int").alias("partition"),
        (F.col("offset") if "offset" in cols else F.lit(None)).cast("long").alias("offset"),
        (F.col("timestamp") if "timestamp" in cols else F.current_timestamp()).alias("timestamp"),
        F.lit(1).alias("timestampType"),
        (F.col("headers") if "headers" in cols else F.lit(None).cast(HEADERS)).alias("headers"),
    )


def header(name: str) -> Column:
    """The text of a record's header, null if it has none of that name."""
    return F.filter("headers", lambda h: h["key"] == name).getItem(0)["value"].cast("string")
