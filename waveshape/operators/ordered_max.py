"""Running maxima along an ordered key, chunked so no key lands in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waveshape.operators.ordered import DEFAULT_CHUNK


def with_prior_max(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                   out: str = "prior_max", chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among rows of the same keys with a lower ``order_col``.

    Rows are ordered inside chunks of ``chunk_size`` positions; the maximum
    of all earlier chunks comes from a one-row-per-chunk summary.  Rows must
    be unique per ``keys + [order_col]``.
    """
    chunk = F.floor(F.col(order_col) / F.lit(chunk_size)).cast("long")
    before_in_chunk = (
        Window.partitionBy(*keys, "__chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    d = df.withColumn("__chunk", chunk).withColumn("__in", F.max(value_col).over(before_in_chunk))
    per_chunk = d.groupBy(*keys, "__chunk").agg(F.max(value_col).alias("__cmax"))
    earlier = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*keys, "__chunk", F.max("__cmax").over(earlier).alias("__carry"))
    return (
        d.join(carried, [*keys, "__chunk"], "left")
        .withColumn(out, F.greatest("__in", "__carry"))
        .drop("__chunk", "__in", "__carry")
    )
