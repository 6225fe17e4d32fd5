"""Heart rate and longest pause of each patient and day, from monitors' heartbeats."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveshape.functions.timeparts import utc_day
from waveshape.operators import observations
from waveshape.operators.beats import STRETCH_US, heart_beats, usable_samples
from waveshape.operators.ordered import with_predecessor
from waveshape.operators.ordered_max import with_prior_max
from waveshape.operators.timeline import with_patient


def signal_gaps(current: DataFrame, gap_ms: int = 200) -> DataFrame:
    """Times in microseconds at which a series goes on after more than ``gap_ms`` without a usable sample: ``series_id, at``.

    No two samples of a slot are that far apart, so only the first and last one of
    each slot are compared with their neighbours.
    """
    at = F.unix_micros("recorded_at")
    slots = (
        usable_samples(current).where("series_id IS NOT NULL")
        .groupBy("series_id", (at - F.pmod(at, F.lit(gap_ms * 1000 + 1))).alias("slot"))
        .agg(F.min(at).alias("at"), F.max(at).alias("last")).drop("slot")
    )
    return (
        with_predecessor(slots, ["series_id"], "at", ["last"], "previous", STRETCH_US)
        .where(F.col("at") - F.col("previous.last") > gap_ms * 1000).select("series_id", "at")
    )


def heart_intervals(current: DataFrame, stays: DataFrame, gap_ms: int = 200,
                    keep: Callable[[DataFrame], DataFrame] = lambda frame: frame) -> DataFrame:
    """Times between successive beats of one patient: ``subject, recorded_at, rr_ms``.

    An interval is left out if usable samples inside it lie more than ``gap_ms``
    apart, for a beat may be missing there.  Gaps are few, so they are lined up
    with the beats and not with the samples.  ``keep`` may store the beats, which
    are used several times.
    """
    gaps = signal_gaps(current, gap_ms).select(
        "series_id", "at", F.col("at").alias("gap"), F.lit(None).cast("string").alias("subject"), F.lit(False).alias("beat"))
    beats = with_patient(keep(heart_beats(current)), stays).select(
        "series_id", F.unix_micros("recorded_at").alias("at"), F.lit(None).cast("long").alias("gap"), "subject", F.lit(True).alias("beat"))
    events = gaps.unionByName(beats).groupBy("series_id", "at").agg(F.max("gap").alias("gap"), F.max("subject").alias("subject"), F.max("beat").alias("beat"))
    marked = with_prior_max(events, ["series_id"], "at", "gap", "earlier", STRETCH_US).where("beat")
    linked = with_predecessor(marked.select("series_id", "at", "subject", F.coalesce("gap", "earlier").alias("gap")),
                              ["series_id"], "at", ["subject"], "previous", STRETCH_US)
    whole = F.col("gap").isNull() | (F.col("gap") <= F.col("previous.at"))
    return linked.where((F.col("previous.subject") == F.col("subject")) & whole).select(
        "subject", F.timestamp_micros("at").alias("recorded_at"), ((F.col("at") - F.col("previous.at")) / F.lit(1000.0)).alias("rr_ms"))


def heart_report(current: DataFrame, stays: DataFrame, docs: DataFrame,
                 keep: Callable[[DataFrame], DataFrame] = lambda frame: frame) -> DataFrame:
    """One row per patient and UTC day with an interval between beats or a clinical ECG."""
    intervals = heart_intervals(current, stays, keep=keep).select("subject", utc_day(F.col("recorded_at")).alias("day"), "rr_ms", F.lit(0).alias("ecg"))
    ecgs = observations.observation_latest(docs).where("active AND subject IS NOT NULL AND effective_at IS NOT NULL").select(
        "subject", utc_day(F.col("effective_at")).alias("day"), F.lit(None).cast("double").alias("rr_ms"), F.lit(1).alias("ecg"))
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY rr_ms)")
    return intervals.unionByName(ecgs).groupBy("subject", "day").agg(
        F.count("rr_ms").alias("n_intervals"), (F.lit(60000.0) / median).alias("median_bpm"), F.max("rr_ms").alias("longest_ms"),
        F.sum("ecg").alias("n_ecgs"))
