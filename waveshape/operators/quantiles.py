"""Exact percentiles per key, also for a key with more rows than one task can sort."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Equal parts into which a key's range of values is cut in each turn.
PARTS = 1024


def exact_percentile(rows: DataFrame, key: str, value: str, percent: int, keep: Callable[[DataFrame], DataFrame],
                     parts: int = PARTS) -> DataFrame:
    """``key, percentile``: the smallest value that at least ``percent`` % of the key's rows do not exceed.

    Each turn cuts every key's range into ``parts``, counts the rows in each (partly before
    the shuffle) and goes on with the part that holds the wanted rank, until
    it holds one value only.  ``keep`` stores what a turn finds: a row per key.
    Rows with a null or NaN value are left out; others must be finite.
    """
    rows = rows.filter(F.col(value).isNotNull() & ~F.isnan(value)).select(key, F.col(value).alias("value"))
    open_keys = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
    open_keys = open_keys.withColumn("rank", F.greatest(F.lit(1), F.expr(f"(n * {int(percent)} + 99) div 100")))
    ranges = keep(open_keys.select(key, "low", "high", "rank"))
    done = [ranges.filter("low = high")]
    while not (left := ranges.filter("low < high")).isEmpty():
        place = F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * parts)
        part = F.when(F.col("value") == F.col("high"), parts).otherwise(F.least(place, F.lit(parts - 1)))  # the largest value by itself: a turn always gets on
        inside = rows.join(left, key).filter(F.col("value").between(F.col("low"), F.col("high")))
        counts = inside.withColumn("part", part).groupBy(key, "rank", "part").agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        upto = F.sum("n").over(Window.partitionBy(key).orderBy("part"))
        ranges = keep(
            counts.withColumn("upto", upto).filter((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
            .select(key, "low", "high", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))
        )
        done.append(ranges.filter("low = high"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(key, F.col("low").alias("percentile"))
