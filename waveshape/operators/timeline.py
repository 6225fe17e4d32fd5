"""All recordings of each patient, from bedside monitors and clinical documents.

Monitors only know their bed; the ward's list of stays says who was attached
when.  Each sample is given to the patient of its time, and successive samples
of one patient form a recording.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waveshape.operators import observations, samples
from waveshape.operators.ordered import with_predecessor
from waveshape.operators.ordered_max import with_prior_max

#: Positions of a series that are handled together.
STRETCH = 4096

COLUMNS = ["subject", "source", "recording_id", "first_idx", "started_at", "ended_at", "n_points"]


def stretch_of(position: Column) -> Column:
    """Number of the stretch that holds a position; a missing position has a stretch of its own."""
    return F.coalesce(F.floor(position / F.lit(STRETCH)).cast("long"), F.lit(-(1 << 63)))


def with_patient(current: DataFrame, stays: DataFrame) -> DataFrame:
    """Add ``subject``: the patient attached to a sample's series at its time, null if nobody was.

    Of stays that overlap, the one that began last counts, then the one entered last.
    Stays are laid out by the hour within the time their series was recorded, and given
    to the stretches of the series that have samples of that hour.  A sample then meets
    the few stays of its stretch; samples that were dealt by ``series_id`` and a column
    ``stretch`` (:func:`stretch_of`) are not dealt again.
    """
    placed = current if "stretch" in current.columns else current.withColumn("stretch", stretch_of(F.col("sample_idx")))
    hours = placed.select("series_id", "stretch", F.date_trunc("hour", "recorded_at").alias("hour")).distinct()
    recorded = hours.groupBy("series_id").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    start = F.greatest(F.date_trunc("hour", "from_at"), "first")
    end = F.least(F.coalesce("to_at", "last"), "last")
    hourly = (
        stays.where("from_at < to_at OR (from_at IS NOT NULL AND to_at IS NULL)").join(recorded, "series_id").where(start <= end)
        .select("series_id", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))).alias("hour"),
                F.struct("from_at", "stay_id", "subject", "to_at").alias("stay"))
    )
    near = hourly.join(hours, ["series_id", "hour"]).groupBy("series_id", "stretch").agg(F.collect_set("stay").alias("stays"))
    at = F.col("recorded_at")
    applying = F.filter("stays", lambda stay: (stay["from_at"] <= at) & (stay["to_at"].isNull() | (at < stay["to_at"])))
    return placed.join(near, ["series_id", "stretch"], "left").select(
        "series_id", "stretch", "sample_idx", "recorded_at", F.array_max(applying)["subject"].alias("subject"))


def monitor_recordings(raw: DataFrame, stays: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda frame: frame) -> DataFrame:
    """Maximal runs of one patient's samples in each series; missing positions don't end a run.

    Samples are dealt once, by stretches of their series.  Runs are found inside each
    stretch, and only these few are linked across stretches.  That takes them several
    times, so ``keep`` may store them.
    """
    dealt = raw.where("series_id IS NOT NULL").withColumn("stretch", stretch_of(F.col("sample_idx"))).repartition("series_id", "stretch")
    owned = with_patient(samples.sample_latest(dealt, ["stretch"]), stays)
    ordered = Window.partitionBy("series_id", "stretch").orderBy("sample_idx")
    changes = F.lag("sample_idx").over(ordered).isNull() | ~F.lag("subject").over(ordered).eqNullSafe(F.col("subject"))
    parts = keep(
        owned.withColumn("start", F.when(changes, F.col("sample_idx"))).withColumn("first_idx", F.max("start").over(ordered))
        .groupBy("series_id", "stretch", "subject", "first_idx")
        .agg(F.min("recorded_at").alias("started_at"), F.max("recorded_at").alias("ended_at"), F.count(F.lit(1)).alias("n_points"))
        .drop("stretch")
    )
    linked = with_predecessor(parts, ["series_id"], "first_idx", ["subject"])
    starts = F.col("previous").isNull() | ~F.col("previous.subject").eqNullSafe(F.col("subject"))
    marked = linked.withColumn("start", F.when(starts, F.col("first_idx"))).drop("previous")
    runs = with_prior_max(marked, ["series_id"], "first_idx", "start", "earlier")
    return (
        runs.where("subject IS NOT NULL")
        .groupBy("subject", F.col("series_id").alias("recording_id"), F.coalesce("start", "earlier").alias("first_idx"))
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_points").alias("n_points"))
        .withColumn("source", F.lit("monitor")).select(COLUMNS)
    )


def document_recordings(docs: DataFrame) -> DataFrame:
    """Current observations that name their patient and time."""
    named = observations.observation_latest(docs).where("active AND subject IS NOT NULL AND effective_at IS NOT NULL")
    points = observations.observation_samples(docs).groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_points"))
    return named.join(points, "doc_id", "left").select(
        "subject", F.lit("document").alias("source"), F.col("obs_id").alias("recording_id"), F.lit(0).cast("long").alias("first_idx"),
        F.col("effective_at").alias("started_at"), F.lit(None).cast("timestamp").alias("ended_at"),
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
    )


def patient_timeline(raw: DataFrame, stays: DataFrame, docs: DataFrame,
                     keep: Callable[[DataFrame], DataFrame] = lambda frame: frame) -> DataFrame:
    """One row per recording: whose it is, where it is found, when it was taken, and how many points it has."""
    return monitor_recordings(raw, stays, keep).unionByName(document_recordings(docs))
