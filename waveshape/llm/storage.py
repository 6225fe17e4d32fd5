"""Tables of a text corpus, and intermediate results kept on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waveshape.session import fresh_dir


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, one file or a folder of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``frame``, written once to shared storage and read from there.

    Later steps then neither compute the rows again nor depend on the
    executors that made them.
    """
    path = fresh_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_binary_files(frame: DataFrame, column: str, path: str, folders: tuple[str, ...] = (), append: bool = False) -> None:
    """Write each row's binary value as a file of its own, under folders named by other columns.

    Spark's text writer copies the bytes unchanged to any storage it can
    reach, and commits a task's files only when the task succeeds.  It ends
    every file with one zero byte, which readers of these files skip.  With
    ``append``, the folder may hold other files already.
    """
    writer = frame.select(*folders, frame[column].cast("string").alias("value")).write
    writer = writer.option("maxRecordsPerFile", 1).option("lineSep", "\0").mode("append" if append else "errorifexists")
    (writer.partitionBy(*folders) if folders else writer).text(path)
