"""Column expressions for the shape of a frame.

A frame is an ``ARRAY<DOUBLE>`` of at most ``width`` samples.  Its shape is
computed in four steps, all as JVM-side array expressions:

    padded  = samples followed by zeros up to ``width``
    tapered = padded[i] * h[i],  h[i] = sin^2(pi * i / (width - 1))
    norm    = sqrt(sum of tapered[i]^2)            (the gain)
    unit    = tapered / norm, null when norm is 0   (the shape)

and a codebook centre is redrawn as ``centre * norm``.  The taper is the
symmetric Hann window: it divides by ``width - 1``, so ``h[0] = 0`` and the
last value is about 1.5e-32 rather than 0.  The taper is passed to Spark as a
literal array so that Catalyst folds it once per query.

The norm is kept out of lambda bodies (``zip_with`` against an array of the
norm) because Catalyst would otherwise inline the whole sum into every
element of the array.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from waveshape import WIDTH


@lru_cache(maxsize=None)
def hann_taper(width: int = WIDTH) -> tuple[float, ...]:
    """The symmetric Hann taper ``sin^2(pi * i / (width - 1))``."""
    return tuple(math.sin(math.pi * i / (width - 1)) ** 2 for i in range(width))


def taper_literal(width: int = WIDTH) -> Column:
    return F.array(*[F.lit(h).cast("double") for h in hann_taper(width)])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad(samples: Column | str, width: int = WIDTH) -> Column:
    """Append zeros up to ``width``; longer arrays are returned unchanged."""
    s = _col(samples)
    n_zeros = F.greatest(F.lit(width) - F.size(s), F.lit(0))
    return F.concat(s, F.array_repeat(F.lit(0.0), n_zeros))


def taper(padded: Column | str, width: int = WIDTH) -> Column:
    """Multiply a padded frame element-wise by the Hann taper."""
    return F.zip_with(_col(padded), taper_literal(width), lambda x, h: x * h)


def l2_norm(values: Column | str) -> Column:
    """Euclidean length, summing squares in index order.

    Where the squares overflow or vanish, the values are divided by the largest one first.
    """
    v = _col(values)
    length = _plain_norm(v)
    largest = _largest(v)
    return F.when(_inexact(length) & (largest > 0), largest * _plain_norm(_divided(v, largest))).otherwise(length)


# Below this length, squares lose digits or vanish.
SMALLEST_PLAIN_NORM = 1e-140


def _inexact(length: Column) -> Column:
    return (length == float("inf")) | (length < SMALLEST_PLAIN_NORM)


def unit_rows(tapered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit shape and length of each row of a matrix, like :func:`scale_to_unit` and :func:`l2_norm`; flat rows stay 0."""
    with np.errstate(over="ignore", under="ignore"):
        norms = np.sqrt((tapered * tapered).sum(axis=1))
        units = np.divide(tapered, norms[:, None], out=np.zeros_like(tapered), where=norms[:, None] > 0)
        largest = np.abs(tapered).max(axis=1, initial=0)
        odd = (np.isinf(norms) | (norms < SMALLEST_PLAIN_NORM)) & (largest > 0)
        reduced = tapered[odd] / largest[odd, None]
        lengths = np.sqrt((reduced * reduced).sum(axis=1))
        units[odd], norms[odd] = reduced / lengths[:, None], lengths * largest[odd]
    return units, norms


def _plain_norm(values: Column) -> Column:
    return F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))


def _largest(values: Column) -> Column:
    return F.array_max(F.transform(values, F.abs))


def _divided(values: Column, by: Column) -> Column:
    return F.zip_with(values, F.array_repeat(by, F.size(values)), lambda x, d: x / d)


def scale_to_unit(tapered: Column | str, norm: Column | str) -> Column:
    """``tapered / norm``; null when the norm is 0 (a flat frame has no shape)."""
    t, n = _col(tapered), _col(norm)
    reduced = _divided(t, _largest(t))  # for frames whose length itself is beyond the doubles, or has lost digits
    return F.when((n > 0) & _inexact(n), _divided(reduced, _plain_norm(reduced))).when(n > 0, _divided(t, n))


def scale(values: Column | str, gain: Column | str) -> Column:
    """``values * gain`` element-wise."""
    v, g = _col(values), _col(gain)
    return F.zip_with(v, F.array_repeat(g, F.size(v)), lambda x, k: x * k)


def zeros(width: int = WIDTH) -> Column:
    return F.array_repeat(F.lit(0.0), width)


def first_half(values: Column | str, width: int = WIDTH) -> Column:
    return F.slice(_col(values), 1, width // 2)


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Sum of squared element differences, in index order."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d)
