"""Heartbeats of sampled series: their strongest samples, and the time between them.

A beat stands out from its surroundings, so a sample has to be compared with
everything near it in time.  Only samples above a level of their series can be beats,
and only they can outdo one.  These few are compared inside stretches of time, each
with a copy of its neighbours' edges, so no task holds a whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waveshape.operators.ordered import with_predecessor

#: Time in a stretch, in microseconds; a beat a second makes 600 rows.
STRETCH_US = 600 * 1_000_000


def usable_samples(current: DataFrame, limit: float = 3.3) -> DataFrame:
    """Current samples with a value below the amplifier's limit."""
    return current.filter(F.abs("value") < F.lit(limit))


def heart_beats(current: DataFrame, limit: float = 3.3, level: float = 0.65, apart_ms: int = 200,
                stretch_us: int = STRETCH_US) -> DataFrame:
    """A row per beat: ``series_id, sample_idx, recorded_at, value, rr_ms``.

    ``current`` has one row per series and ``sample_idx``.  A beat lies above ``level``
    between the series' smallest and largest usable value and has no stronger sample
    within ``apart_ms`` of its time, before or after.  Of equal values the one with the
    smaller ``sample_idx`` is stronger.  ``rr_ms`` is the time since the previous beat;
    it may span a gap in the samples, and is null for the first beat.
    """
    apart = apart_ms * 1000
    usable = usable_samples(current, limit).select("series_id", "sample_idx", "recorded_at", "value")
    extent = usable.groupBy("series_id").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    levels = extent.select("series_id", (F.col("low") + F.lit(level) * (F.col("high") - F.col("low"))).alias("level"))
    high = usable.join(levels, "series_id").filter(F.col("value") > F.col("level")).drop("level")
    high = high.select("series_id", "sample_idx", F.unix_micros("recorded_at").alias("at"), "value")

    def stretch(at: F.Column) -> F.Column:
        return F.floor(at / F.lit(stretch_us))

    own = stretch(F.col("at"))
    near = F.array_distinct(F.array(own, stretch(F.col("at") - apart), stretch(F.col("at") + apart)))
    # Dealt by stretches, a long series is spread over all tasks; both uses of the beats below start from here.
    copies = high.withColumn("own", own).withColumn("stretch", F.explode(near)).repartition("series_id", "stretch")
    around = Window.partitionBy("series_id", "stretch").orderBy("at").rangeBetween(-apart, apart)
    strongest = F.max(F.struct("value", -F.col("sample_idx"))).over(around)
    beats = (
        copies.withColumn("strongest", strongest)
        .filter((F.col("own") == F.col("stretch")) & (F.col("strongest") == F.struct("value", -F.col("sample_idx"))))
        .select("series_id", "sample_idx", "value", "at")
    )
    return with_predecessor(beats, ["series_id"], "at", [], "previous", stretch_us).select(
        "series_id", "sample_idx", F.timestamp_micros("at").alias("recorded_at"), "value",
        ((F.col("at") - F.col("previous.at")) / F.lit(1000.0)).alias("rr_ms"),
    )
