"""Whitening of embeddings: uncorrelated components of equal variance.

The components are the right singular vectors of the centred rows, found by
Golub-Kahan-Lanczos bidiagonalisation.  Each step sends one small vector to the
tasks, which multiply their rows by it and the result by their rows again; only
sums of the size of one vector come back.  Rows never leave their partition, and
nothing grows with the number of rows.

Left vectors have an entry per row and are never stored: each is a combination
of the rows' columns, so its coefficients stand for it.  Together with the product
of the rows and the vector, they are all that reorthogonalisation needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from waveshape.llm.storage import stored

#: Rows in a stored block.
BLOCK_ROWS = 8192
_EPS = np.finfo(np.float64).eps


@dataclass
class Whitening:
    """How to whiten vectors of ``len(centre)`` numbers.

    ``components`` has a unit vector per row, ``variances`` the variance along
    each, largest first; ``total`` is the variance in all directions and ``count``
    the number of vectors learnt from.  ``shift`` is the part of the mean that
    rounding keeps out of ``centre``.
    """

    count: int
    centre: np.ndarray
    shift: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def usable(vector: str) -> F.Column:
    """Whether a vector is neither null nor holds null, infinite or not-a-number entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A row per vector; short vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    flat = vectors.flatten().to_numpy().astype(np.float64)
    if len(flat) == len(sizes) * width and (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _sums(rows: DataFrame, n: int, product: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the ``n`` numbers that ``product`` makes of a batch's first column.

    Each task adds up its own batches; one small task adds up a row of each.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _row(sum((product(batch.column(0)) for batch in batches), np.zeros(n)))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _row(sum((batch.column(0).flatten().to_numpy().reshape(-1, n).sum(axis=0) for batch in batches), np.zeros(n)))

    parts = rows.mapInArrow(partial, "part array<double>").repartition(1)
    return np.array(parts.mapInArrow(total, "part array<double>").collect()[0][0])


def _row(numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([numbers], pa.list_(pa.float64()))], ["part"])


def _centred_blocks(vectors: DataFrame, centre: np.ndarray) -> DataFrame:
    """Vectors less their approximate mean, packed into blocks on shared storage."""
    width = len(centre)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = _matrix(batch.column(0).slice(at, BLOCK_ROWS), width) - centre
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["block"])

    return stored(vectors.mapInArrow(pack, "block binary"), "vectors")


def _over_blocks(width: int, product: Callable[[np.ndarray], np.ndarray]) -> Callable[[pa.Array], np.ndarray]:
    return lambda blocks: sum(product(np.frombuffer(b.as_py(), np.float64).reshape(-1, width)) for b in blocks)


def _rest(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its part in the span of ``basis``; twice, for rounding."""
    if basis:
        q = np.array(basis)
        for _ in range(2):
            vector = vector - q.T @ (q @ vector)
    return vector


def bidiagonalise(multiply: Callable, width: int, wanted: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of a matrix X, and its right singular vectors as rows.

    ``multiply(w)`` returns the squared length of Xw, and XᵀXw.  ``scale`` is a
    bound of the largest singular value; smaller parts than rounding leaves of it
    count as 0.  Where the vectors so far span all that X can reach from them, a
    fresh one is started, so equal singular values are all found.
    """
    random = np.random.default_rng(11)
    fresh = lambda basis: (lambda v: v / np.linalg.norm(v))(_rest(random.standard_normal(width), basis))
    tiny = _EPS * scale * width
    right, left, images = [fresh([])], [], []  # left vectors by their coefficients, and Xᵀ times each
    diagonal, above = [], []
    while True:
        w = right[-1]
        for _ in range(2 if left else 0):  # Xw without its part in earlier left vectors, as <Xw, u> = <w, Xᵀu>; twice, for rounding
            w = w - np.array(left).T @ (np.array(images) @ w)
        square, image = multiply(w)
        length = np.sqrt(max(square, 0.0))
        diagonal.append(length if length > tiny else 0.0)
        left.append(w / length if length > tiny else np.zeros(width))
        images.append(image / length if length > tiny else np.zeros(width))
        following = _rest(images[-1], right)
        step = np.linalg.norm(following)
        k = len(right)
        small = np.diag(diagonal) + np.diag(above, 1)
        tips, values, vectors = np.linalg.svd(small)
        converged = k >= wanted and (step * np.abs(tips[-1, :wanted]) <= tiny / width).all() and step > tiny
        if k == width or converged:
            return values[:wanted], vectors[:wanted] @ np.array(right)
        above.append(step if step > tiny else 0.0)
        right.append(_rest(following / step, right) if step > tiny else fresh(right))
        right[-1] /= np.linalg.norm(right[-1])


def learn_whitening(rows: DataFrame, vector: str, components: int = 32) -> Whitening | None:
    """Learns from all usable vectors of ``rows``; null if there are none, or only empty ones.

    Vectors that are null, or hold null or non-finite entries, are left out.
    Repeated rows count each time.  Vectors shorter than the longest count as if
    they ended in zeros.  Directions without variance give no component, so there
    may be fewer than ``components``.
    """
    vectors = rows.where(usable(vector)).select(F.col(vector).cast("array<double>").alias("v"))
    count, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    if not count or not width:
        return None

    centre = _sums(vectors, width, lambda v: _matrix(v, width).sum(axis=0)) / count
    blocks = _centred_blocks(vectors, centre)
    # The first mean is off by the rounding of large sums; the small rest is exact enough.
    moments = _sums(blocks, 2 * width, _over_blocks(width, lambda x: np.concatenate((x.sum(axis=0), (x * x).sum(axis=0)))))
    shift = moments[:width] / count
    total = float((moments[width:] / count - shift**2).sum())

    def multiply(w: np.ndarray) -> tuple[float, np.ndarray]:
        def product(x: np.ndarray) -> np.ndarray:
            x = x - shift
            u = x @ w
            return np.append(u @ x, u @ u)

        found = _sums(blocks, width + 1, _over_blocks(width, product)) / count
        return found[-1], found[:-1]

    deviations, found = bidiagonalise(multiply, width, min(components, width), np.sqrt(max(total, 0.0)))
    kept = deviations > 1e-10 * max(np.sqrt(total), np.finfo(np.float64).tiny)
    return Whitening(count, centre, shift, found[kept], deviations[kept] ** 2, total)


def whiten(rows: DataFrame, vector: str, model: Whitening, out: str = "whitened") -> DataFrame:
    """Adds ``out``: per component the vector's distance from the centre, over the standard deviation.

    Rows whose vector isn't usable get null.  All other columns stay.
    """
    width = len(model.centre)
    weights = (model.components / np.sqrt(model.variances)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(batch.num_columns - 1)
            kept = vectors.is_valid().to_numpy(zero_copy_only=False)
            values = np.zeros((len(kept), weights.shape[1]))
            values[kept] = (_matrix(vectors.drop_null(), width) - model.centre - model.shift) @ weights
            offsets = np.arange(len(kept) + 1, dtype=np.int32) * weights.shape[1]
            made = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.ravel()), mask=pa.array(~kept))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], [*batch.schema.names[:-1], out])

    ready = rows.withColumn("__vector", F.when(usable(vector), F.col(vector).cast("array<double>")))
    schema = StructType([*rows.schema.fields, StructField(out, ArrayType(DoubleType()))])
    return ready.mapInArrow(project, schema)


def identity_error(whitened: DataFrame, column: str) -> float:
    """The largest difference between the covariance of whitened vectors and the identity.

    Rows with a null are left out; 0 if there are no others.
    """
    vectors = whitened.where(F.col(column).isNotNull()).select(column)
    first = vectors.first()
    if first is None or not first[0]:
        return 0.0
    width = len(first[0])

    sums = _sums(vectors, width + 1, lambda v: np.append(_matrix(v, width).sum(axis=0), len(v)))
    mean = sums[:-1] / sums[-1]

    def product(v: pa.Array) -> np.ndarray:
        x = _matrix(v, width) - mean
        return (x.T @ x).ravel()

    covariance = _sums(vectors, width * width, product).reshape(width, width) / sums[-1]
    return float(np.abs(covariance - np.eye(width)).max())
