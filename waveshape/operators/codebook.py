"""Codebooks: loading, nearest-centre assignment, lookup, reconstruction and checks.

A codebook is a small table ``cluster INT, center ARRAY<DOUBLE>, width INT``
of unit-length shapes.  Assigning a frame means finding the centre with the
smallest squared Euclidean distance to the frame's unit shape, ties going to
the lowest cluster.

The assignment is the only costly per-row step (k x width distance terms per
frame).  It runs as an Arrow-batched pandas UDF: the codebook is broadcast as
a NumPy matrix, and every Arrow batch of frames is scored against it with
vectorised NumPy.  Frames never leave their partition, so scoring a table or a
stream needs no shuffle.  A codebook of more than ``BLOCK_BYTES`` is stored in
blocks of about that size first; they pass through the driver one at a time,
and each frame keeps the best centre so far between them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waveshape import DEFAULT_CODEBOOK, WIDTH
from waveshape.functions import shape
from waveshape.session import fresh_dir
from waveshape.sources.tables import write_and_read

# Bytes of a block of centres (k * width doubles).
BLOCK_BYTES = 64 * 1024 * 1024
# Rows of frames scored together inside one Arrow batch (bounds memory to
# SCORE_CHUNK * k doubles per task).
SCORE_CHUNK = 2048


class CodebookError(ValueError):
    """A codebook that cannot be used for scoring."""


def codebook_from_library(library: DataFrame, name: str = DEFAULT_CODEBOOK) -> DataFrame:
    """The rows of one named codebook of a shape library."""
    return library.filter(F.col("codebook") == name).select("cluster", "center", "width")


@dataclass
class CodebookMatrix:
    clusters: np.ndarray  # int32, ascending
    centers: np.ndarray  # float64, k x width, rows in cluster order
    width: int
    _udf: object = field(default=None, repr=False, compare=False)

    def nearest_udf(self, spark: SparkSession):
        """The scoring UDF; the matrix is broadcast once per codebook."""
        if self._udf is None:
            self._udf = _nearest_udf(spark, self)
        return self._udf

    @property
    def k(self) -> int:
        return int(self.clusters.shape[0])


def codebook_size(codebook: DataFrame, width: int | None = None) -> tuple[int, int]:
    """Number of centres and of values in each.

    Raises :class:`CodebookError` when the codebook is empty or its centres
    do not all have ``width`` values.
    """
    stats = codebook.agg(
        F.count(F.lit(1)).alias("k"),
        F.max(F.size("center")).alias("max_w"),
        F.min(F.size("center")).alias("min_w"),
    ).first()
    k, max_w, min_w = stats["k"], stats["max_w"], stats["min_w"]
    if not k:
        raise CodebookError("codebook is empty")
    if width is not None and (max_w != width or min_w != width):
        raise CodebookError(f"codebook centres have {min_w}..{max_w} values, frames have {width}")
    if max_w != min_w:
        raise CodebookError("codebook centres have unequal lengths")
    return k, max_w


def collect_codebook(codebook: DataFrame, width: int | None = None) -> CodebookMatrix:
    """Bring a codebook, or a block of one, to the driver as a matrix; raises what :func:`codebook_size` does."""
    k, max_w = codebook_size(codebook, width)
    rows = codebook.select("cluster", "center").orderBy("cluster").collect()
    clusters = np.array([r["cluster"] for r in rows], dtype=np.int32)
    centers = np.array([r["center"] for r in rows], dtype=np.float64).reshape(k, max_w)
    return CodebookMatrix(clusters, centers, int(max_w))


def matrix_or_table(codebook: DataFrame, width: int | None = None) -> CodebookMatrix | DataFrame:
    """A codebook as a matrix for scoring again and again, or as it is if it has more than one block."""
    k, values = codebook_size(codebook, width)
    return collect_codebook(codebook, width) if 8 * k * values <= BLOCK_BYTES else codebook


def stored_blocks(codebook: DataFrame, n_blocks: int) -> Iterator[DataFrame]:
    """The codebook in blocks of ascending clusters, each read from a folder of its own."""
    spark, path = codebook.sparkSession, fresh_dir(codebook.sparkSession, "codebook-blocks")
    placed = codebook.select("cluster", "center").repartitionByRange(n_blocks, "cluster")
    placed.withColumn("block", F.spark_partition_id()).write.partitionBy("block").parquet(path)
    stored = spark.read.parquet(path)
    for block in range(n_blocks):
        rows = stored.where(F.col("block") == block)
        if not rows.isEmpty():
            yield rows


def best_of_codebook(df: DataFrame, codebook: DataFrame, scorer: Callable[[CodebookMatrix], Callable], unit_col: str,
                     width: int | None) -> DataFrame:
    """Add the ``cluster`` and ``dist2`` that a scorer finds for ``unit_col`` in a codebook of any size.

    ``scorer`` makes a column function from a matrix of centres.  Between blocks the
    rows are written with their best centre so far; of equal distances the
    lower cluster stays.
    """
    k, values = codebook_size(codebook, width)
    n_blocks = math.ceil(8 * k * values / BLOCK_BYTES)
    if n_blocks <= 1:
        return _with_found(df, scorer(collect_codebook(codebook, width))(F.col(unit_col)))
    df = df.withColumn("__best", F.lit(None).cast("struct<cluster: int, dist2: double>"))
    for block in stored_blocks(codebook, n_blocks):
        df = df.withColumn("__next", scorer(collect_codebook(block, width))(F.col(unit_col)))
        worse = F.col("__best").isNull() | (F.col("__next.dist2") < F.col("__best.dist2"))
        df = df.withColumn("__best", F.when(worse, F.col("__next")).otherwise(F.col("__best"))).drop("__next")
        df = write_and_read(df, fresh_dir(df.sparkSession, "best-centres"))
    return _with_found(df, F.col("__best")).drop("__best")


def _with_found(df: DataFrame, found: F.Column) -> DataFrame:
    return (
        df.withColumn("__nn", found)
        .withColumn("cluster", F.col("__nn.cluster"))
        .withColumn("dist2", F.col("__nn.dist2"))
        .drop("__nn")
    )


def nearest_rows(units: np.ndarray, centers: np.ndarray, clusters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each row of ``units``: (cluster ids, squared distances).

    A matrix product finds the centres that may be nearest within its rounding
    error, mostly one.  Only theirs are measured: squares are summed in index
    order, like the SQL form of the distance, and ties go to the lowest cluster.
    """
    n = units.shape[0]
    best = np.empty(n, dtype=np.int64)
    best_d = np.empty(n, dtype=np.float64)
    squares = (centers * centers).sum(axis=1)
    for start in range(0, n, SCORE_CHUNK):
        u = units[start:start + SCORE_CHUNK]
        rough = squares - 2 * (u @ centers.T)
        size = (u * u).sum(axis=1) + squares.max()
        close = rough <= (rough.min(axis=1) + 1e-14 * (8 + centers.shape[1]) * size)[:, None]
        close |= ~close.any(axis=1)[:, None]  # no order among NaN
        row, center = np.nonzero(close)
        d = np.zeros(len(row))
        for i in range(centers.shape[1]):
            diff = u[row, i] - centers[center, i]
            d += diff * diff
        order = np.lexsort((center, np.where(np.isnan(d), -1, d), row))
        first = order[np.unique(row[order], return_index=True)[1]]
        best[start:start + u.shape[0]] = center[first]
        best_d[start:start + u.shape[0]] = d[first]
    return clusters[best], best_d


def _nearest_udf(spark: SparkSession, matrix: CodebookMatrix):
    shared = spark.sparkContext.broadcast((matrix.clusters, matrix.centers))
    width = matrix.width

    @F.pandas_udf("cluster int, dist2 double")
    def nearest(units: pd.Series) -> pd.DataFrame:
        n = len(units)
        mask = units.notna().to_numpy()
        c_vals = np.zeros(n, dtype=np.int64)
        d_vals = np.zeros(n, dtype=np.float64)
        if mask.any():
            stacked = np.stack(units[mask].to_numpy()).astype(np.float64)
            if stacked.shape[1] != width:
                raise CodebookError(
                    f"frames of width {stacked.shape[1]} cannot be scored against centres of width {width}"
                )
            clusters, centers = shared.value
            c_vals[mask], d_vals[mask] = nearest_rows(stacked, centers, clusters)
        missing = pd.Series(~mask)
        return pd.DataFrame({
            "cluster": pd.Series(c_vals, dtype="Int32").mask(missing),
            "dist2": pd.Series(d_vals, dtype="Float64").mask(missing),
        })

    return nearest


def assign_nearest(df: DataFrame, codebook: DataFrame | CodebookMatrix, unit_col: str = "unit",
                   width: int | None = WIDTH) -> DataFrame:
    """Add ``cluster`` and ``dist2``: the nearest centre to ``unit_col``.

    Rows whose unit is null (flat frames) get null cluster and dist2.
    """
    spark = df.sparkSession
    if isinstance(codebook, CodebookMatrix):
        return _with_found(df, codebook.nearest_udf(spark)(F.col(unit_col)))
    return best_of_codebook(df, codebook, lambda matrix: matrix.nearest_udf(spark), unit_col, width)


def attach_centers(df: DataFrame, codebook: DataFrame) -> DataFrame:
    """Add ``center``: the stored centre of each row's cluster (null for null clusters).

    Spark broadcasts the codebook if it is small and shuffles it otherwise.
    """
    centers = codebook.select(F.col("cluster").alias("__cl"), F.col("center"))
    return df.join(centers, df["cluster"] == centers["__cl"], "left").drop("__cl")


def with_reconstruction(df: DataFrame, width: int = WIDTH) -> DataFrame:
    """Add ``recon = center * norm``; zeros for rows without a centre (flat frames)."""
    return df.withColumn(
        "recon",
        F.when(F.col("center").isNotNull(), shape.scale("center", "norm")).otherwise(shape.zeros(width)),
    )


def score_frames(shapes: DataFrame, codebook: DataFrame, width: int = WIDTH) -> DataFrame:
    """Assign, look up and redraw: adds ``cluster``, ``dist2``, ``center``, ``recon``."""
    assigned = assign_nearest(shapes, codebook, "unit", width)
    return with_reconstruction(attach_centers(assigned, codebook), width)


# ---------------------------------------------------------------- codebook reports


def codebook_centers(library: DataFrame) -> DataFrame:
    return library.select(
        "codebook",
        "cluster",
        "center",
        F.size("center").cast("int").alias("n_values"),
        shape.l2_norm("center").alias("length"),
    )


def codebook_duplicates(library: DataFrame) -> DataFrame:
    """Pairs of clusters a < b of one codebook whose centres are equal value by value.

    An equi-join on ``(codebook, center)``; only equal centres ever meet.
    """
    a = library.select("codebook", F.col("cluster").alias("cluster_a"), F.col("center").alias("ca"))
    b = library.select(F.col("codebook").alias("cb"), F.col("cluster").alias("cluster_b"), F.col("center").alias("cc"))
    return (
        a.join(b, (a.codebook == b.cb) & (a.ca == b.cc) & (a.cluster_a < b.cluster_b))
        .select("codebook", "cluster_a", "cluster_b")
    )


def codebook_validate(library: DataFrame) -> DataFrame:
    dups = codebook_duplicates(library).groupBy("codebook").agg(F.count(F.lit(1)).alias("n_duplicate_pairs"))
    per = library.groupBy("codebook").agg(
        F.count(F.lit(1)).alias("n_centers"),
        F.min("cluster").alias("min_c"),
        F.max("cluster").alias("max_c"),
        F.countDistinct("cluster").alias("n_distinct"),
        F.min(F.col("cluster").isNull().cast("int")).alias("no_null_cluster_inv"),
        F.min((F.size("center") == F.col("width")).cast("int")).alias("w_ok"),
        F.countDistinct("width").alias("n_widths"),
        F.max(shape.l2_norm("center")).alias("max_length"),
    )
    contiguous = (
        (F.col("min_c") == 0)
        & (F.col("max_c") == F.col("n_centers") - 1)
        & (F.col("n_distinct") == F.col("n_centers"))
    )
    widths = (F.col("w_ok") == 1) & (F.col("n_widths") == 1)
    lengths = F.col("max_length") <= F.lit(1 + 1e-9)
    return (
        per.join(dups, "codebook", "left")
        .select(
            "codebook",
            "n_centers",
            F.coalesce(contiguous, F.lit(False)).alias("contiguous"),
            F.coalesce(widths, F.lit(False)).alias("widths_match"),
            "max_length",
            F.coalesce(lengths, F.lit(False)).alias("lengths_ok"),
            F.coalesce("n_duplicate_pairs", F.lit(0)).cast("long").alias("n_duplicate_pairs"),
        )
        .withColumn("usable", F.col("contiguous") & F.col("widths_match") & F.col("lengths_ok"))
    )


def codebook_compare(library: DataFrame, new: str = "ecg32-v2", old: str = "ecg32-v1") -> DataFrame:
    """Nearest old centre of every new centre (ties to the lowest old cluster)."""
    old_cb = codebook_from_library(library, old)
    new_cb = codebook_from_library(library, new)
    return assign_nearest(
        new_cb.select(F.col("cluster").alias("new_cluster"), "center"), old_cb, "center", None
    ).select("new_cluster", F.col("cluster").alias("old_cluster"), "dist2")


def codebook_usage(assigned: DataFrame, codebook: DataFrame) -> DataFrame:
    """Frames per cluster over assigned ok/short frames, zero for unused clusters.

    The per-cluster counts are a map-side aggregate; the share divides by a
    total taken over the k result rows only.
    """
    counts = assigned.filter(F.col("cluster").isNotNull()).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    everyone = codebook.select("cluster").distinct()
    total = F.sum("n_frames").over(Window.partitionBy())
    return (
        everyone.join(counts, "cluster", "left")
        .select("cluster", F.coalesce("n", F.lit(0)).cast("long").alias("n_frames"))
        .withColumn("share", F.when(total > 0, F.col("n_frames") / total))
    )


def codebook_cost(units: DataFrame, library: DataFrame, width: int = WIDTH) -> DataFrame:
    """Total and mean squared distance of ok/short frames to every codebook of ``width``.

    One pass over the frames: each Arrow batch is scored against all
    codebooks at once, and the per-codebook sums are a map-side aggregate.
    Codebooks that don't fit into one block together are scored one by one.
    """
    spark = units.sparkSession
    books = library.filter(F.col("width") == width).select("codebook", "cluster", "center")
    sizes = books.groupBy("codebook").count().collect()
    if 8 * width * sum(r["count"] for r in sizes) > BLOCK_BYTES:
        known = units.filter(F.col("unit").isNotNull())
        costs = [
            assign_nearest(known, codebook_from_library(library, r.codebook), "unit", width)
            .agg(F.count(F.lit(1)).alias("n_frames"), F.sum("dist2").alias("total_dist2"), F.avg("dist2").alias("mean_dist2"))
            .select(F.lit(r.codebook).alias("codebook"), "*")
            for r in sizes
        ]
        return reduce(DataFrame.unionByName, costs).where("n_frames > 0")
    grouped: dict[str, list] = {}
    for r in books.collect():
        grouped.setdefault(r["codebook"], []).append((r["cluster"], r["center"]))
    names = sorted(grouped)
    matrices = []
    for n in names:
        entries = sorted(grouped[n])
        matrices.append(CodebookMatrix(np.array([c for c, _ in entries], dtype=np.int32),
                                       np.array([v for _, v in entries], dtype=np.float64), width))
    shared = spark.sparkContext.broadcast([(m.clusters, m.centers) for m in matrices])

    @F.pandas_udf("array<double>")
    def all_costs(u: pd.Series) -> pd.Series:
        stacked = np.stack(u.to_numpy()).astype(np.float64)
        cols = [nearest_rows(stacked, centers, clusters)[1] for clusters, centers in shared.value]
        return pd.Series(list(np.stack(cols, axis=1)))

    names_lit = F.array(*[F.lit(n) for n in names])
    pairs = F.transform(all_costs("unit"), lambda d, i: F.struct(names_lit[i].alias("codebook"), d.alias("d")))
    return (
        units.filter(F.col("unit").isNotNull())
        .select(F.explode(pairs).alias("z"))
        .groupBy(F.col("z.codebook").alias("codebook"))
        .agg(F.count(F.lit(1)).alias("n_frames"), F.sum("z.d").alias("total_dist2"))
        .withColumn("mean_dist2", F.col("total_dist2") / F.col("n_frames"))
    )
