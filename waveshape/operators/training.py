"""Learning codebooks, refining them, and storing them for scoring.

Training fits ``pyspark.ml`` k-means to the unit shapes of accepted frames
(defaults: 300 centres, at most 20 iterations).  Refinement runs Lloyd
iterations from a stored codebook as DataFrame jobs: each task assigns its
frames and adds them up by centre, and these sums are added in a grouped
aggregate, so only ``k`` rows reach the driver per iteration.

A saved codebook is a folder with ``centers/`` (``cluster, center, width``),
``meta/`` (width and taper) and, for trained codebooks, ``model/`` (the
``pyspark.ml`` model).  Loading checks the width and taper before any frame
is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveshape import DEFAULT_K, DEFAULT_MAX_ITER, WIDTH
from waveshape.functions import shape
from waveshape.operators import codebook as cb

DEFAULT_TOL = 1e-4


def fit_kmeans(units: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
               seed: int = 1, unit_col: str = "unit") -> tuple[KMeansModel, DataFrame]:
    """Fit k-means to the non-null unit shapes; returns the model and its codebook table.

    The input is persisted for the iterations and released afterwards.  The
    codebook may hold fewer than ``k`` centres when there are fewer distinct
    shapes.
    """
    vectors = units.filter(F.col(unit_col).isNotNull()).select(array_to_vector(unit_col).alias("features"))
    vectors = vectors.persist()
    try:
        model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(vectors)
    finally:
        vectors.unpersist()
    return model, model_codebook(units.sparkSession, model)


def model_codebook(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """The centres of a fitted model as ``cluster, center, width``."""
    centers = [c.tolist() for c in model.clusterCenters()]
    width = len(centers[0]) if centers else 0
    rows = [(i, c, width) for i, c in enumerate(centers)]
    return spark.createDataFrame(rows, "cluster INT, center ARRAY<DOUBLE>, width INT")


def _matrix_to_df(spark: SparkSession, clusters: np.ndarray, centers: np.ndarray) -> DataFrame:
    rows = [(int(c), [float(x) for x in row], int(centers.shape[1])) for c, row in zip(clusters, centers)]
    return spark.createDataFrame(rows, "cluster INT, center ARRAY<DOUBLE>, width INT")


def _center_sums(data: DataFrame, centers: np.ndarray) -> DataFrame:
    """``place, n, s0, s1, ...``: for each centre with shapes, by its row, their number and sums."""
    shared = data.sparkSession.sparkContext.broadcast(centers)
    k, width = centers.shape
    names = ["place", "n", *(f"s{i}" for i in range(width))]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, width))
        for batch in batches:
            shapes = batch.column(0)
            if not len(shapes):
                continue
            lengths = np.diff(shapes.offsets.to_numpy())
            if (lengths != width).any():
                raise cb.CodebookError(f"frames of width {lengths[lengths != width][0]} cannot be scored against centres of width {width}")
            rows = shapes.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
            place, _ = cb.nearest_rows(rows, shared.value, np.arange(k))
            counts += np.bincount(place, minlength=k)
            for i in range(width):
                sums[:, i] += np.bincount(place, rows[:, i], k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, counts[used], *sums[used].T)], names)

    schema = ", ".join(["place long", "n long", *(f"{c} double" for c in names[2:])])
    return data.mapInArrow(add_up, schema).groupBy("place").agg(*(F.sum(c).alias(c) for c in names[1:]))


def refine(units: DataFrame, start: DataFrame, max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL,
           width: int = WIDTH, unit_col: str = "unit") -> DataFrame:
    """Lloyd iterations from the ``start`` codebook over non-null unit shapes.

    Each iteration assigns every shape to its nearest centre (ties to the
    lowest cluster) and moves each centre to the mean of its shapes; a
    centre without shapes keeps its value.  Stops after ``max_iter``
    iterations or after one in which no centre moved more than ``tol``.
    """
    spark = units.sparkSession
    matrix = cb.collect_codebook(start, width)
    clusters, centers = matrix.clusters, matrix.centers.copy()
    data = units.filter(F.col(unit_col).isNotNull()).select(unit_col).persist()
    try:
        for _ in range(max_iter):
            moved = centers.copy()
            for place, n, *sums in _center_sums(data, centers).collect():
                moved[place] = np.array(sums) / n
            shift = np.sqrt(((moved - centers) ** 2).sum(axis=1)).max() if len(centers) else 0.0
            centers = moved
            if shift <= tol:
                break
    finally:
        data.unpersist()
    return _matrix_to_df(spark, clusters, centers).select("cluster", "center")


def size_sweep(units: DataFrame, ks: list[int], max_iter: int = DEFAULT_MAX_ITER, seed: int = 1,
               unit_col: str = "unit") -> DataFrame:
    """Fit one codebook per ``k`` and report its cost: total and mean squared distance."""
    spark = units.sparkSession
    vectors = units.filter(F.col(unit_col).isNotNull()).select(array_to_vector(unit_col).alias("features"))
    vectors = vectors.persist()
    try:
        n = vectors.count()
        rows = []
        for k in ks:
            model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(vectors)
            cost = float(model.summary.trainingCost)
            rows.append((k, len(model.clusterCenters()), n, cost, cost / n if n else None,
                         int(model.summary.numIter)))
    finally:
        vectors.unpersist()
    return spark.createDataFrame(
        rows, "k INT, n_centers INT, n_frames BIGINT, total_dist2 DOUBLE, mean_dist2 DOUBLE, n_iter INT"
    )


# ---------------------------------------------------------------- storage


class CodebookMismatch(cb.CodebookError):
    """A stored codebook made for another frame width or taper."""


def save_codebook(codebook: DataFrame, path: str, width: int = WIDTH, model: KMeansModel | None = None) -> None:
    """Write centres, width and taper (and the fitted model, if given) under ``path``."""
    spark = codebook.sparkSession
    root = path.rstrip("/")
    codebook.select("cluster", "center", F.lit(width).cast("int").alias("width")).write.mode(
        "errorifexists"
    ).parquet(f"{root}/centers")
    meta = spark.createDataFrame(
        [(width, list(shape.hann_taper(width)))], "width INT, taper ARRAY<DOUBLE>"
    )
    meta.coalesce(1).write.mode("errorifexists").json(f"{root}/meta")
    if model is not None:
        model.write().save(f"{root}/model")


def load_codebook(spark: SparkSession, path: str, width: int = WIDTH) -> DataFrame:
    """Read a saved codebook for frames of ``width``; fails on a width or taper mismatch."""
    root = path.rstrip("/")
    meta = spark.read.schema("width INT, taper ARRAY<DOUBLE>").json(f"{root}/meta").first()
    if meta is None:
        raise CodebookMismatch(f"{root} has no codebook metadata")
    if meta["width"] != width:
        raise CodebookMismatch(f"codebook at {root} is for width {meta['width']}, frames have width {width}")
    expected = shape.hann_taper(width)
    if len(meta["taper"]) != width or max(abs(a - b) for a, b in zip(meta["taper"], expected)) > 1e-12:
        raise CodebookMismatch(f"codebook at {root} was trained with another taper")
    return spark.read.parquet(f"{root}/centers").select("cluster", "center", "width")


def load_mllib_model(spark: SparkSession, path: str) -> DataFrame:
    """Centres of a k-means model saved by the RDD-based ``mllib`` API (``<path>/data``: id, point)."""
    data = spark.read.parquet(f"{path.rstrip('/')}/data")
    center = vector_to_array("point")
    return data.select(F.col("id").cast("int").alias("cluster"), center.alias("center"),
                       F.size(center).cast("int").alias("width"))
