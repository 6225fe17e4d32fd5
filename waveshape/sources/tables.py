"""Named parquet tables of the service.

Each table is one parquet file or folder ``<folder>/<name>.parquet``.  The
schemas are given explicitly so that scans never infer and streams can read
the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "signal_samples": (
        "series_id STRING, sample_idx BIGINT, recorded_at TIMESTAMP, "
        "arrived_at TIMESTAMP, value DOUBLE, lead STRING"
    ),
    "monitor_stays": "stay_id BIGINT, series_id STRING, subject STRING, from_at TIMESTAMP, to_at TIMESTAMP",
    "frame_lines": "file_name STRING, line_no BIGINT, value STRING",
    "topic_records": (
        "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
        "`timestamp` TIMESTAMP, timestampType INT"
    ),
    "observation_docs": "doc_id BIGINT, received_at TIMESTAMP, body STRING",
    "shape_library": (
        "center_id BIGINT, codebook STRING, cluster INT, center ARRAY<DOUBLE>, "
        "width INT, trained_at TIMESTAMP"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of one named table."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one named table, stored as one file or as a folder of part files.

    The path is given as a pattern that only the table itself matches, for a
    stream takes a plain path for a folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, name)[:-1] + "[t]")


def write_and_read(frame: DataFrame, path: str) -> DataFrame:
    """The rows of ``frame``, written once to ``path`` and read from there, for plans that use them several times."""
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
