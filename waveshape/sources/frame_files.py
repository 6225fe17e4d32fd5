"""Frame files on storage: reading them as lines, and publishing lines to a topic.

A frame file is text, one frame per LF-terminated line.  Reading keeps each
line exactly as stored (a trailing CR or a byte-order mark stays), and
derives the line number from the line's position in its file: Spark splits
large files into byte ranges, so the number of a line is the number of
lines in earlier ranges of the same file plus its position in its own
range.  Only a one-row-per-range count table is combined across tasks.

Hadoop's line reader drops a UTF-8 byte-order mark at the start of a file,
so the first three bytes of every file are probed on the executors and the
mark is put back on line 0 of files that have it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waveshape.operators.ordered import DEFAULT_CHUNK, with_position
from waveshape.sources import topics, versioned


def read_frame_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` (relative to ``folder``), ``line_no`` (0-based) and ``value`` of every line."""
    root = folder.rstrip("/")
    raw = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
        .select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    ranges = raw.groupBy("path", "block_start").agg(
        F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("lines_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    boms = starts_with_bom(ranges.filter(F.col("block_start") == 0).select("path"))
    decoded = F.url_decode(F.regexp_replace(F.col("path"), r"\+", "%2B"))
    rel = F.regexp_replace(decoded, r"^.*?" + _escape(root_suffix(root)) + "/", "")
    line_no = (F.col("lines_before") + F.col("row_id") - F.col("first_row")).cast("long")
    return (
        raw.join(ranges, ["path", "block_start"])
        .join(boms, "path", "left")
        .select(
            rel.alias("file_name"),
            line_no.alias("line_no"),
            F.when(F.coalesce("bom", F.lit(False)) & (line_no == 0), F.concat(F.lit("\ufeff"), "value"))
            .otherwise(F.col("value")).alias("value"),
        )
    )


BOM = b"\xef\xbb\xbf"


def starts_with_bom(paths: DataFrame) -> DataFrame:
    """``path, bom``: whether each file (a URI) begins with a UTF-8 byte-order mark."""

    def probe(batches):
        import pyarrow.fs as pafs

        for pdf in batches:
            flags = []
            for uri in pdf["path"]:
                fs, inner = pafs.FileSystem.from_uri(uri)
                with fs.open_input_stream(inner) as fh:
                    flags.append(fh.read(len(BOM)) == BOM)
            yield pd.DataFrame({"path": pdf["path"], "bom": flags})

    return paths.mapInPandas(probe, "path string, bom boolean")


def root_suffix(root: str) -> str:
    """The folder path without a scheme, as it appears inside listed file URIs."""
    return root.split("://", 1)[-1].split(":", 1)[-1] if "://" in root or root.startswith("file:") else root


def _escape(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)


def _partition(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(n_partitions)).cast("int")


def publish_records(lines: DataFrame, n_partitions: int, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Records for publishing frame lines: key = file name, value = the line unchanged.

    ``seq`` is the position of the line among lines of the same key (by
    ``line_no``) and ``partition`` is a hash of the key, so all lines of a
    file go to one topic partition and keep their order there.  The headers
    ``file_name`` and ``line_no`` name the line, whatever key a later step gives it.
    """
    names = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
                      for c in ("file_name", "line_no")])
    return with_position(lines, ["file_name"], "line_no", "seq", chunk_size).select(
        "file_name",
        "line_no",
        F.col("file_name").alias("key"),
        F.col("value"),
        "seq",
        _partition(n_partitions).alias("partition"),
        names.alias("headers"),
    )


#: Lines for each partition of a topic that gets no set number of them.
PARTITION_LINES = 500_000


def publish_frame_lines(lines: DataFrame, target: topics.Topic, topic_name: str, n_partitions: int | None = None) -> None:
    """Write every frame line to ``topic_name``, ordered by line within each key.

    A topic that exists already says how many partitions it has; otherwise their
    number grows with the lines, from 8.
    """
    if n_partitions is None:
        n_partitions = max(8, lines.count() // PARTITION_LINES)
    published = publish_records(lines, n_partitions)
    if target.transport == "kafka":
        ordered = published.repartition(n_partitions, "partition").sortWithinPartitions("partition", "key", "seq")
        topics.write_batch(ordered, target, topic_name)
    else:
        # A record's offset is its place among those of its file, after the files before
        # it in the partition, so any task can write any part of a partition.
        before = Window.partitionBy(_partition(n_partitions)).orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
        sizes = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
        starts = sizes.select("file_name", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
        with_offsets = published.join(F.broadcast(starts), "file_name").withColumn("offset", F.col("start") + F.col("seq"))
        topics.as_records(with_offsets, topic_name).write.mode("append").parquet(target.location)


#: Lines in an exported frame file, about.
FILE_LINES = 1 << 16
#: List of the series in each exported file, in a folder that readers of frame files skip.
CONTENTS = "_contents"


def export_frames(frames: DataFrame, root: str) -> str:
    """Write series frames as frame files under ``root``; returns the folder of this export.

    ``frames`` has ``series_id, frame_id, samples`` and is read several times.  Each
    export is a whole new version beside the earlier ones, so a repeated run never
    doubles any line.  A line has a frame's numbers, exact and separated by tabs;
    frames with an infinite value are left out.  A series' lines are in order,
    and long series are spread over files.
    """
    spark = frames.sparkSession
    path = versioned.next_path(spark, root)
    finite = frames.filter(F.forall("samples", lambda x: F.abs(x) < float("inf")))
    lines = with_position(finite, ["series_id"], "frame_id", "line_no").select(
        "series_id", "line_no", F.array_join(F.transform("samples", lambda x: x.cast("string")), "\t").alias("value"))
    n_files = max(1, -(-finite.count() // FILE_LINES))
    part = F.floor(F.col("line_no") / FILE_LINES).cast("long")
    placed = lines.withColumn("part", part).withColumn("file", F.pmod(F.xxhash64("series_id", "part"), F.lit(n_files)))
    sizes = placed.groupBy("file", "series_id", "part").agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line"))
    before = Window.partitionBy("file").orderBy("series_id", "part").rowsBetween(Window.unboundedPreceding, -1)
    contents = sizes.select("file", "series_id", "first_line", "n_lines", F.coalesce(F.sum("n_lines").over(before), F.lit(0)).alias("offset"))
    contents.write.parquet(f"{path}/{CONTENTS}")
    ordered = placed.repartition("file").sortWithinPartitions("file", "series_id", "line_no")
    ordered.select("file", "value").write.partitionBy("file").mode("append").text(path)
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """``series_id, line_no, value`` of every line of an export, by its list of contents."""
    lines = read_frame_files(spark, path).select(
        F.regexp_extract("file_name", r"^file=(\d+)/", 1).cast("long").alias("file"), F.col("line_no").alias("place"), "value")
    contents = spark.read.parquet(f"{path}/{CONTENTS}")
    places = contents.select("file", "series_id", "first_line", "offset", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_lines") - 1)).alias("i"))
    named = places.select("file", "series_id", (F.col("offset") + F.col("i")).alias("place"), (F.col("first_line") + F.col("i")).alias("line_no"))
    return lines.join(named, ["file", "place"]).select("series_id", "line_no", "value")
