"""Parsing of frame lines: tab-separated text to numbers and a status.

Rules, applied to the stored line:

1. drop one leading byte-order mark (U+FEFF), then one trailing CR, then all
   trailing tabs;
2. split on tab and trim ASCII spaces from each field;
3. a field is valid when it is a finite decimal number: optional sign,
   digits with an optional point, optional exponent.  Empty fields, NaN,
   Infinity, ``inf``, decimal commas and Unicode minus signs are invalid;
4. status: ``malformed`` if any field is invalid (a blank line is one empty
   field), else ``too_long`` above the frame width, else ``flat`` when the
   tapered norm is exactly 0, else ``short`` below the width, else ``ok``.

All of it is built from Spark SQL expressions, so parsing runs inside the
scan's stage on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveshape import WIDTH
from waveshape.functions import shape

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

ACCEPTED = ("ok", "short", "flat")
REJECTED = ("malformed", "too_long")


def clean_line(value: Column) -> Column:
    """Strip one leading BOM, one trailing CR, then all trailing tabs."""
    no_bom = F.regexp_replace(value, r"\A\x{FEFF}", "")
    no_cr = F.regexp_replace(no_bom, r"\r\z", "")
    return F.regexp_replace(no_cr, r"\t+\z", "")


def split_fields(cleaned: Column) -> Column:
    """Tab-separated fields, each trimmed of ASCII spaces; empty fields kept."""
    return F.transform(F.split(cleaned, "\t", -1), lambda x: F.trim(x))


def field_is_valid(field: Column) -> Column:
    """True for a finite decimal number (exponent allowed, nothing else)."""
    value = field.try_cast("double")
    return (
        field.rlike(NUMBER_PATTERN)
        & value.isNotNull()
        & (F.abs(value) < F.lit(float("inf")))
    )


def parse_frames(df: DataFrame, line_col: str = "value", width: int = WIDTH) -> DataFrame:
    """Add ``status``, ``n_fields``, ``bad_field`` and ``samples`` to a table of lines.

    ``samples`` holds the parsed, unpadded values of accepted lines and is
    null for rejected ones; ``bad_field`` is the 0-based index of the first
    invalid field of a malformed line.  A null line is treated as blank.
    """
    flds = split_fields(clean_line(F.coalesce(F.col(line_col), F.lit(""))))
    out = (
        df.withColumn("__fields", flds)
        .withColumn("n_fields", F.size("__fields").cast("int"))
        .withColumn(
            "__first_bad",
            F.array_position(F.transform("__fields", lambda x: field_is_valid(x)), False).cast("int"),
        )
        .withColumn("bad_field", F.when(F.col("__first_bad") > 0, F.col("__first_bad") - 1))
        .withColumn(
            "__values",
            F.when(
                F.col("bad_field").isNull() & (F.col("n_fields") <= width),
                F.transform("__fields", lambda x: x.cast("double")),
            ),
        )
        .withColumn("__norm", shape.l2_norm(shape.taper(shape.pad("__values", width), width)))
        .withColumn(
            "status",
            F.when(F.col("bad_field").isNotNull(), "malformed")
            .when(F.col("n_fields") > width, "too_long")
            .when(F.col("__norm") == 0, "flat")
            .when(F.col("n_fields") < width, "short")
            .otherwise("ok"),
        )
        .withColumn("samples", F.col("__values"))
    )
    # A generator is a barrier: filters on the parsed columns stay above it,
    # instead of being pushed below with a copy of the parser in each of them.
    parsed = F.struct("n_fields", "bad_field", "status", "samples")
    return out.select(*df.columns, F.inline(F.array(parsed)))


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status").isin(*ACCEPTED))


def rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.col("status").isin(*REJECTED))
