"""Reports over sampled series, each a function of ``(spark, folder)``.

``folder`` holds the ``signal_samples`` and ``shape_library`` tables.  The
chain is: raw arrivals -> current samples -> 32-sample frames at hop 16 ->
shape and nearest codebook centre -> reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waveshape import DEFAULT_CODEBOOK, WIDTH
from waveshape.operators import beats, samples, series
from waveshape.operators import codebook as cb
from waveshape.session import fresh_dir
from waveshape.sources.tables import read_table, write_and_read


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "signal_samples")


def _codebook(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return cb.codebook_from_library(read_table(spark, folder, "shape_library"), name)


def sample_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One current value per series position."""
    return samples.sample_latest(_raw(spark, folder))


def series_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Complete 32-sample frames of current values at hop 16."""
    return samples.series_frames(_raw(spark, folder))


def scored_series(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK,
                  keep_arrays: bool = False) -> DataFrame:
    frames = samples.series_frames(_raw(spark, folder))
    return series.score_series_frames(frames, _codebook(spark, folder, codebook), WIDTH, keep_arrays)


def _written_clusters(spark: SparkSession, folder: str, codebook: str) -> DataFrame:
    """The cluster of every series frame, scored once: neighbour reports read it several times."""
    scored = scored_series(spark, folder, codebook).select("series_id", "frame_id", "status", "cluster")
    return write_and_read(scored, fresh_dir(spark, "clusters"))


def series_shapes(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    """Nearest shape and gain of every series frame: the core query of the service."""
    return series.series_shapes(scored_series(spark, folder, codebook))


def residual_scores(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    return series.residual_scores(scored_series(spark, folder, codebook))


def residual_threshold(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    return series.residual_threshold(series.residual_scores(scored_series(spark, folder, codebook)))


def residual_alerts(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK, percent: int = 99) -> DataFrame:
    """Frames that their nearest shape redraws worse than 99 % of the series' frames."""
    scored = scored_series(spark, folder, codebook)
    scores = series.residual_scores(scored, ["start_at"]).drop("residual")
    kept = write_and_read(scores, fresh_dir(spark, "residuals"))
    return series.residual_alerts(kept, lambda frame: write_and_read(frame, fresh_dir(spark, "ranges")), percent)


def heart_beats(spark: SparkSession, folder: str) -> DataFrame:
    """Every heartbeat of every series and the time since the one before."""
    return beats.heart_beats(write_and_read(samples.sample_latest(_raw(spark, folder)), fresh_dir(spark, "current")))


def worst_frames(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK, k: int = 10) -> DataFrame:
    return series.worst_frames(scored_series(spark, folder, codebook), k)


def cluster_runs(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    return series.cluster_runs(_written_clusters(spark, folder, codebook))


def cluster_transitions(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    return series.cluster_transitions(_written_clusters(spark, folder, codebook))


def series_cluster_profile(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    return series.series_cluster_profile(scored_series(spark, folder, codebook))


def shape_drift_daily(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    return series.shape_drift_daily(scored_series(spark, folder, codebook))


def overlap_add(spark: SparkSession, folder: str, codebook: str = DEFAULT_CODEBOOK) -> DataFrame:
    return series.overlap_add(scored_series(spark, folder, codebook, keep_arrays=True))


def sample_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return samples.sample_gaps(_raw(spark, folder))


def sample_late_rows(spark: SparkSession, folder: str, limit_seconds: float = 60.0) -> DataFrame:
    return samples.sample_late_rows(_raw(spark, folder), limit_seconds)


def sample_saturation(spark: SparkSession, folder: str, limit: float = 3.3) -> DataFrame:
    return samples.sample_saturation(samples.sample_latest(_raw(spark, folder)), limit)


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return samples.series_summary(raw, samples.sample_latest(raw))


def approx_series_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return samples.approx_series_per_day(_raw(spark, folder))
