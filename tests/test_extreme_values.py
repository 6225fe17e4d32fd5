"""Shapes of frames whose squares overflow or vanish; the values are made up."""

import numpy as np
import pytest

from waveshape.functions import shape
from waveshape.operators.frames import with_shape


@pytest.mark.parametrize("size", [1e-320, 1e-170, 1e-161, 1e-140, 1.0, 1e160, 1e300])
def test_units_have_length_one(spark, size):
    samples = [size * (1 + i % 3) for i in range(32)]
    row = with_shape(spark.createDataFrame([(samples,)], "samples array<double>")).first()
    units, norms = shape.unit_rows(np.array([row.tapered, [0.0] * 32]))
    assert np.linalg.norm(row.unit) == pytest.approx(1, rel=1e-2 if size < 1e-300 else 1e-12)
    assert row.unit == pytest.approx(units[0].tolist()) and row.norm == pytest.approx(norms[0])
    assert row.norm > 0 and norms[1] == 0 and not units[1].any()
