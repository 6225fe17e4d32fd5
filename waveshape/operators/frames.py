"""Operators over tables of frame lines (``file_name, line_no, value``).

Each function keeps the key columns of its input and adds or selects what
it computes.  None of them shuffles except the counting and de-duplicating
ones, which aggregate map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waveshape import WIDTH
from waveshape.functions import parse, shape


def with_shape(df: DataFrame, samples_col: str = "samples", width: int = WIDTH) -> DataFrame:
    """Add ``padded``, ``tapered``, ``norm`` and ``unit`` for a column of samples."""
    return (
        df.withColumn("padded", shape.pad(samples_col, width))
        .withColumn("tapered", shape.taper("padded", width))
        .withColumn("norm", shape.l2_norm("tapered"))
        .withColumn("unit", shape.scale_to_unit("tapered", "norm"))
    )


def parsed_lines(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every line with its status, field count, first bad field and samples."""
    return parse.parse_frames(lines, "value", width)


def frame_parse(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    return parsed_lines(lines, width).select(
        "file_name", "line_no", "status", "n_fields", "samples"
    )


def accepted_shapes(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Accepted lines (ok, short, flat) with their padded, tapered and unit forms."""
    return with_shape(parse.accepted(parsed_lines(lines, width)), "samples", width)


def frame_status_counts(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    return (
        parsed_lines(lines, width)
        .groupBy("file_name", "status")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def frame_rejects(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    return rejects_from(parsed_lines(lines, width))


def rejects_from(parsed: DataFrame) -> DataFrame:
    """Quarantine rows of parsed lines: status, first bad field and the raw text."""
    return parse.rejected(parsed).select(
        "file_name",
        "line_no",
        "status",
        "n_fields",
        F.when(F.col("status") == "malformed", F.col("bad_field")).alias("bad_field"),
        F.col("value").alias("raw"),
    )


def frame_pad(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    return accepted_shapes(lines, width).select("file_name", "line_no", "padded")


def frame_taper(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    return accepted_shapes(lines, width).select("file_name", "line_no", "tapered")


def frame_norm(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    return accepted_shapes(lines, width).select("file_name", "line_no", "norm")


def frame_unit(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    return accepted_shapes(lines, width).select("file_name", "line_no", "unit")


def accepted_frames(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """The accepted-frame table: samples zero-padded to the width and their count."""
    return accepted_frames_from(parsed_lines(lines, width), width)


def accepted_frames_from(parsed: DataFrame, width: int = WIDTH) -> DataFrame:
    return with_shape(parse.accepted(parsed), "samples", width).select(
        "file_name",
        "line_no",
        "status",
        F.col("n_fields").alias("n_values"),
        F.col("padded").alias("samples"),
    )


def training_units(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Unit shapes of ok and short lines: the training set of a codebook (copies included)."""
    return accepted_shapes(lines, width).filter(F.col("status").isin("ok", "short")).select(
        "file_name", "line_no", "unit"
    )


def distinct_frames(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per distinct padded frame, with its first location and copy count.

    ``-0.0`` equals ``0.0`` here: grouping normalises signed zeros, and the
    returned values have them normalised too.
    """
    normalised = F.transform("padded", lambda x: x + F.lit(0.0))
    first = F.min(F.struct("file_name", "line_no"))
    return (
        accepted_shapes(lines, width)
        .select("file_name", "line_no", normalised.alias("padded"))
        .groupBy("padded")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("n_copies"))
        .select(
            F.col("first.file_name").alias("first_file"),
            F.col("first.line_no").alias("first_line"),
            "padded",
            "n_copies",
        )
    )


def duplicate_frame_files(lines: DataFrame) -> DataFrame:
    """Files whose lines equal those of another file, with the group's smallest name.

    Each file is reduced to a fingerprint (line count plus two independent
    order-sensitive hash sums of its lines) by a map-side aggregate.  Files
    sharing a fingerprint are then checked line by line against the
    smallest-named file of their fingerprint with an equi-join on
    ``(anchor, line_no)``, so a hash collision never reports a false copy.
    No file's lines are ever gathered into one row or task.
    """
    per_line = lines.select(
        "file_name",
        "line_no",
        "value",
        F.xxhash64("line_no", "value").cast("decimal(38,0)").alias("h1"),
        F.hash("value", "line_no").cast("decimal(38,0)").alias("h2"),
    )
    prints = (
        per_line.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("h1").alias("s1"), F.sum("h2").alias("s2"))
        .withColumn("fingerprint", F.concat_ws(":", "n_lines", "s1", "s2"))
    )
    by_print = Window.partitionBy("fingerprint")
    members = (
        prints.withColumn("anchor", F.min("file_name").over(by_print))
        .withColumn("n_members", F.count(F.lit(1)).over(by_print))
        .filter("n_members > 1")
        .select("file_name", "anchor", "n_lines")
    )
    mine = per_line.join(members, "file_name").select("file_name", "anchor", "n_lines", "line_no", "value")
    theirs = per_line.select(
        F.col("file_name").alias("anchor"), "line_no", F.col("value").alias("anchor_value")
    )
    verified = (
        mine.join(theirs, ["anchor", "line_no"], "left")
        .groupBy("file_name", "anchor", "n_lines")
        .agg(F.min(F.coalesce(F.col("value") == F.col("anchor_value"), F.lit(False))).alias("same"))
        .filter("same")
    )
    by_anchor = Window.partitionBy("anchor")
    return (
        verified.withColumn("n_same", F.count(F.lit(1)).over(by_anchor))
        .filter("n_same > 1")
        .select("file_name", F.col("anchor").alias("canonical"), "n_lines")
    )

