"""Reports over uploaded frame lines, each a function of ``(spark, folder)``.

``folder`` holds the service's parquet tables (``frame_lines``,
``shape_library``, ...).  Every function reads whole tables and returns a
lazy DataFrame; nothing is collected except a codebook, whose size is
checked first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waveshape import DEFAULT_CODEBOOK, WIDTH
from waveshape.functions import parse, shape
from waveshape.operators import codebook as cb
from waveshape.operators import frames
from waveshape.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "frame_lines")


def _library(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shape_library")


def frame_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Status, field count and parsed values of every frame line."""
    return frames.frame_parse(_lines(spark, folder))


def frame_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per file and status: the upload quality report."""
    return frames.frame_status_counts(_lines(spark, folder))


def frame_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed and too-long lines with the first bad field and the raw text."""
    return frames.frame_rejects(_lines(spark, folder))


def frame_pad(spark: SparkSession, folder: str) -> DataFrame:
    return frames.frame_pad(_lines(spark, folder))


def frame_taper(spark: SparkSession, folder: str) -> DataFrame:
    return frames.frame_taper(_lines(spark, folder))


def frame_norm(spark: SparkSession, folder: str) -> DataFrame:
    return frames.frame_norm(_lines(spark, folder))


def frame_unit(spark: SparkSession, folder: str) -> DataFrame:
    return frames.frame_unit(_lines(spark, folder))


def distinct_frames(spark: SparkSession, folder: str) -> DataFrame:
    return frames.distinct_frames(_lines(spark, folder))


def duplicate_frame_files(spark: SparkSession, folder: str) -> DataFrame:
    return frames.duplicate_frame_files(_lines(spark, folder))


def scored_lines(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    """Accepted lines with shape, nearest cluster, centre and reconstruction."""
    book = cb.codebook_from_library(_library(spark, folder), codebook)
    return cb.score_frames(frames.accepted_shapes(_lines(spark, folder)), book, WIDTH)


def nearest_center(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    """Nearest codebook centre of every accepted line (null for flat lines)."""
    book = cb.codebook_from_library(_library(spark, folder), codebook)
    shapes = frames.accepted_shapes(_lines(spark, folder))
    return cb.assign_nearest(shapes, book).select("file_name", "line_no", "cluster", "dist2")


def center_lookup(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    return scored_lines(spark, folder, codebook).select("file_name", "line_no", "cluster", "center")


def frame_reconstruct(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    return scored_lines(spark, folder, codebook).select("file_name", "line_no", "cluster", "norm", "recon")


def frame_half(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    return scored_lines(spark, folder, codebook).select(
        "file_name",
        "line_no",
        shape.first_half("padded").alias("columnA"),
        shape.first_half("recon").alias("columnB"),
    )


def result_message(cluster: str = "cluster", padded: str = "padded", recon: str = "recon"):
    """The downstream JSON message ``{"xValue", "columnA", "columnB"}``; nulls are written."""
    body = F.struct(
        F.col(cluster).alias("xValue"),
        shape.first_half(padded).alias("columnA"),
        shape.first_half(recon).alias("columnB"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def result_json(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    return scored_lines(spark, folder, codebook).select("file_name", "line_no", result_message().alias("message"))


def reconstruct_lines(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    """Result rows of the frame-file reconstruction job, read from the tables."""
    book = cb.codebook_from_library(_library(spark, folder), codebook)
    return reconstruct_rows(frames.parsed_lines(_lines(spark, folder)), book)


def reconstruct_rows(parsed: DataFrame, codebook: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cluster and the first halves of raw and redrawn frame of every accepted parsed line."""
    shapes = frames.with_shape(parse.accepted(parsed), "samples", width)
    return cb.score_frames(shapes, codebook, width).select(
        "file_name",
        "line_no",
        "status",
        F.col("cluster").alias("xValue"),
        shape.first_half("padded").alias("columnA"),
        shape.first_half("recon").alias("columnB"),
    )


def codebook_centers(spark: SparkSession, folder: str) -> DataFrame:
    return cb.codebook_centers(_library(spark, folder))


def codebook_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return cb.codebook_duplicates(_library(spark, folder))


def codebook_validate(spark: SparkSession, folder: str) -> DataFrame:
    return cb.codebook_validate(_library(spark, folder))


def codebook_compare(spark: SparkSession, folder: str, new: str = "ecg32-v2", old: str = "ecg32-v1") -> DataFrame:
    return cb.codebook_compare(_library(spark, folder), new, old)


def codebook_usage(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    book = cb.codebook_from_library(_library(spark, folder), codebook)
    shapes = frames.accepted_shapes(_lines(spark, folder)).filter(F.col("status").isin("ok", "short"))
    return cb.codebook_usage(cb.assign_nearest(shapes, book), book)


def codebook_cost(spark: SparkSession, folder: str) -> DataFrame:
    shapes = frames.accepted_shapes(_lines(spark, folder)).filter(F.col("status").isin("ok", "short"))
    return cb.codebook_cost(shapes, _library(spark, folder), WIDTH)


def codebook_drift(spark: SparkSession, folder: str, old: str = DEFAULT_CODEBOOK, new: str = "ecg32-v2") -> DataFrame:
    """Share of frames whose shape label changes when they are scored with a newer codebook.

    Labels of the new codebook are translated to the old one's by their
    nearest old centre.  One row per old label that occurs.
    """
    library = _library(spark, folder)
    shapes = frames.accepted_shapes(_lines(spark, folder)).filter(F.col("status").isin("ok", "short")).select("unit")
    before = cb.assign_nearest(shapes, cb.codebook_from_library(library, old)).select("unit", F.col("cluster").alias("label"))
    after = cb.assign_nearest(before, cb.codebook_from_library(library, new)).select("label", F.col("cluster").alias("new_cluster"))
    pairs = after.groupBy("label", "new_cluster").count()
    translated = pairs.join(cb.codebook_compare(library, new, old).select("new_cluster", "old_cluster"), "new_cluster")
    changed = F.coalesce(F.sum(F.when(F.col("label") != F.col("old_cluster"), F.col("count"))), F.lit(0))
    labels = translated.groupBy("label").agg(F.sum("count").alias("n_frames"), changed.alias("n_changed"))
    every = Window.partitionBy()
    return labels.select(
        F.col("label").alias("old_cluster"), "n_frames", "n_changed", (F.col("n_changed") / F.col("n_frames")).alias("share"),
        (F.sum("n_changed").over(every) / F.sum("n_frames").over(every)).alias("total_share"),
    )
