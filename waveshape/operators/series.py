"""Shape reports over framed series: scores, residuals, runs and transitions.

Input is a table of scored frames ``series_id, frame_id, status, norm,
cluster, dist2`` (see :func:`score_series_frames`).  Reports that need the
neighbour of a frame use :func:`waveshape.operators.ordered.with_successor`,
so no report gathers a whole series into one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waveshape import HALF, WIDTH
from waveshape.functions import shape
from waveshape.functions.timeparts import utc_day
from waveshape.operators import codebook as cb
from waveshape.operators.frames import with_shape
from waveshape.operators.ordered import with_successor
from waveshape.operators.quantiles import exact_percentile


def score_series_frames(frames: DataFrame, codebook: DataFrame, width: int = WIDTH,
                        keep_arrays: bool = False) -> DataFrame:
    """Shape, status, nearest cluster and (optionally) reconstruction of each frame.

    ``status`` is ``flat`` when the tapered norm is 0, else ``ok``.
    """
    shaped = with_shape(frames, "samples", width).withColumn(
        "status", F.when(F.col("norm") == 0, "flat").otherwise("ok")
    )
    if keep_arrays:
        return cb.score_frames(shaped, codebook, width)
    return cb.assign_nearest(shaped, codebook, "unit", width)


def series_shapes(scored: DataFrame) -> DataFrame:
    return scored.select("series_id", "frame_id", "status", "norm", "cluster", "dist2")


def residual_scores(scored: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """``residual = norm * sqrt(dist2)``, the length of ``tapered - recon``; 0 for flat frames.

    ``extra`` names further columns to keep.
    """
    rel = F.sqrt(F.greatest(F.col("dist2"), F.lit(0.0)))
    return scored.select(
        "series_id",
        "frame_id",
        F.when(F.col("status") == "flat", F.lit(0.0)).otherwise(F.col("norm") * rel).alias("residual"),
        F.when(F.col("status") == "flat", F.lit(None).cast("double")).otherwise(rel).alias("rel_residual"),
        *(extra or []),
    )


def residual_threshold(residuals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-series median and 99th percentile of ``rel_residual`` from mergeable quantile sketches."""
    q = F.percentile_approx("rel_residual", [0.5, 0.99], accuracy)
    return (
        residuals.filter(F.col("rel_residual").isNotNull())
        .groupBy("series_id")
        .agg(F.count(F.lit(1)).alias("n_frames"), q.alias("q"))
        .select("series_id", "n_frames", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))
    )


def residual_alerts(residuals: DataFrame, keep: Callable[[DataFrame], DataFrame], percent: int = 99) -> DataFrame:
    """Frames whose ``rel_residual`` exceeds their series' exact percentile, with that threshold.

    At most ``100 - percent`` % of a series' frames are flagged.  ``residuals`` has
    ``series_id, frame_id, start_at, rel_residual`` and is read several times; ``keep``
    stores small tables between the turns of the percentile search.
    """
    usable = residuals.filter(F.col("rel_residual").isNotNull() & ~F.isnan("rel_residual"))
    thresholds = exact_percentile(usable, "series_id", "rel_residual", percent, keep).withColumnRenamed("percentile", "threshold")
    return usable.join(thresholds, "series_id").filter(F.col("rel_residual") > F.col("threshold")).select(
        "series_id", "frame_id", "start_at", "rel_residual", "threshold"
    )


def worst_frames(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` frames of each series with the largest ``rel_residual`` (ties to smaller frame_id).

    The ``row_number() <= k`` filter lets Spark keep only ``k`` rows per
    series in every map task before the shuffle (a window group limit), so
    a long series sends at most ``k`` rows per task.
    """
    rows = scored.filter(F.col("status") == "ok").select(
        "series_id", "frame_id", "cluster", F.sqrt(F.greatest("dist2", F.lit(0.0))).alias("rel_residual")
    )
    w = Window.partitionBy("series_id").orderBy(F.col("rel_residual").desc(), F.col("frame_id"))
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("series_id", F.col("rank").cast("int"), "frame_id", "cluster", "rel_residual")
    )


def _ok_linked(scored: DataFrame) -> DataFrame:
    ok = scored.filter(F.col("status") == "ok").select("series_id", "frame_id", "cluster")
    return with_successor(ok, ["series_id"], "frame_id", ["cluster"], "next")


def cluster_transitions(scored: DataFrame) -> DataFrame:
    linked = _ok_linked(scored)
    return (
        linked.filter(F.col("next.frame_id") == F.col("frame_id") + 1)
        .groupBy("series_id", F.col("cluster").alias("from_cluster"), F.col("next.cluster").alias("to_cluster"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def cluster_runs(scored: DataFrame) -> DataFrame:
    """Maximal runs of consecutive ok frames with one cluster.

    A frame ends a run unless the next ok frame is ``frame_id + 1`` with the
    same cluster; the frame after an end, and the first frame of a series,
    start one.  Starts and ends alternate along a series, so linking every
    boundary frame to the next boundary frame pairs each start with its end.
    """
    linked = _ok_linked(scored)
    continues = (F.col("next.frame_id") == F.col("frame_id") + 1) & (F.col("next.cluster") == F.col("cluster"))
    ends = linked.filter(~F.coalesce(continues, F.lit(False)))
    end_rows = ends.select("series_id", "frame_id", "cluster", F.lit(False).alias("is_start"),
                           F.lit(True).alias("is_end"))
    after_end = ends.filter(F.col("next").isNotNull()).select(
        "series_id", F.col("next.frame_id").alias("frame_id"), F.col("next.cluster").alias("cluster"),
        F.lit(True).alias("is_start"), F.lit(False).alias("is_end"),
    )
    firsts = (
        linked.groupBy("series_id")
        .agg(F.min(F.struct("frame_id", "cluster")).alias("f"))
        .select("series_id", F.col("f.frame_id").alias("frame_id"), F.col("f.cluster").alias("cluster"),
                F.lit(True).alias("is_start"), F.lit(False).alias("is_end"))
    )
    bounds = (
        end_rows.unionByName(after_end).unionByName(firsts)
        .groupBy("series_id", "frame_id", "cluster")
        .agg(F.max("is_start").alias("is_start"), F.max("is_end").alias("is_end"))
    )
    paired = with_successor(bounds, ["series_id"], "frame_id", [], "next")
    last = F.when(F.col("is_end"), F.col("frame_id")).otherwise(F.col("next.frame_id"))
    return paired.filter("is_start").select(
        "series_id",
        F.col("frame_id").alias("first_frame"),
        (last - F.col("frame_id") + 1).cast("long").alias("n_frames"),
        "cluster",
    )


def series_cluster_profile(scored: DataFrame) -> DataFrame:
    counts = (
        scored.filter(F.col("status") == "ok")
        .groupBy("series_id", "cluster")
        .agg(F.count(F.lit(1)).alias("n_frames"))
    )
    total = F.sum("n_frames").over(Window.partitionBy("series_id"))
    return counts.withColumn("share", F.col("n_frames") / total)


def shape_drift_daily(scored: DataFrame) -> DataFrame:
    counts = (
        scored.filter(F.col("status") == "ok")
        .groupBy(utc_day(F.col("start_at")).alias("day"), "cluster")
        .agg(F.count(F.lit(1)).alias("n_frames"))
    )
    total = F.sum("n_frames").over(Window.partitionBy("day"))
    return counts.withColumn("share", F.col("n_frames") / total)


def overlap_add(scored: DataFrame, width: int = WIDTH) -> DataFrame:
    """Continuous redrawing of each series from overlapping reconstructions.

    Position ``t`` in block ``b`` (``16b <= t < 16b + 16``) is covered by
    frames ``b`` (first half) and ``b - 1`` (second half).  Each frame hands
    its halves to the two blocks, and one grouping by block adds them up:
    ``(recon_b[j] + recon_{b-1}[16 + j]) / (h[j] + h[16 + j])``.  The current
    sample value is the frame's own raw sample.
    """
    half = width // 2
    h = shape.hann_taper(width)
    parts = scored.select("series_id", "samples", F.explode(F.array(
        F.struct(F.col("frame_id").alias("block"), F.lit(0).alias("part"), F.slice("recon", 1, half).alias("recon")),
        F.struct((F.col("frame_id") + 1).alias("block"), F.lit(1).alias("part"), F.slice("recon", half + 1, half).alias("recon")),
    )).alias("h"))

    def of(part: int, value: F.Column) -> F.Column:
        return F.max(F.when(F.col("h.part") == part, value))

    blocks = parts.groupBy("series_id", F.col("h.block").alias("block")).agg(
        F.count(F.lit(1)).alias("n_parts"),
        *[of(0, F.col("samples")[j]).alias(f"v{j}") for j in range(half)],
        *[of(part, F.col("h.recon")[j]).alias(f"r{part}_{j}") for part in (0, 1) for j in range(half)],
    ).filter("n_parts = 2")
    cells = F.array(*[
        F.struct(F.col(f"v{j}").alias("value"), ((F.col(f"r0_{j}") + F.col(f"r1_{j}")) / F.lit(h[j] + h[half + j])).alias("redrawn"))
        for j in range(half)
    ])
    return blocks.select("series_id", "block", F.posexplode(cells).alias("j", "cell")).select(
        "series_id",
        (F.col("block") * half + F.col("j")).alias("sample_idx"),
        F.col("cell.value").alias("value"),
        F.col("cell.redrawn").alias("redrawn"),
    )


def reconstructed_halves(scored: DataFrame) -> DataFrame:
    """The result message columns of each frame: cluster, raw first half, redrawn first half."""
    return scored.select(
        "series_id",
        "frame_id",
        F.col("cluster").alias("xValue"),
        F.slice("samples", 1, HALF).alias("columnA"),
        F.slice("recon", 1, HALF).alias("columnB"),
    )
