"""Codebooks of several blocks give what one block gives, and never pass through the driver whole."""

import pytest
from pyspark.sql import functions as F

from waveshape.operators import frames
from waveshape.operators import codebook as cb
from waveshape.sources.tables import read_table


@pytest.fixture
def blocks(monkeypatch):
    """Blocks of about 40 centres, and the sizes of those that reach the driver."""
    sizes, collect = [], cb.collect_codebook

    def counted(*args):
        matrix = collect(*args)
        sizes.append(matrix.k)
        return matrix

    def split():
        monkeypatch.setattr(cb, "BLOCK_BYTES", 32 * 8 * 40)
        monkeypatch.setattr(cb, "collect_codebook", counted)
        return sizes

    return split


@pytest.fixture(scope="module")
def library(spark, small):
    return read_table(spark, small, "shape_library")


@pytest.fixture(scope="module")
def units(spark, small):
    lines = read_table(spark, small, "frame_lines")
    shaped = frames.with_shape(frames.distinct_frames(lines), "padded").select("padded", "unit")
    return shaped.unionByName(spark.createDataFrame([([0.0] * 32, None)], shaped.schema)).withColumn("n", F.xxhash64("padded")).cache()


def _rows(df):
    return sorted((r.n, r.cluster, r.dist2) for r in df.where("unit IS NOT NULL").collect())


def test_nearest_centre_over_blocks(units, library, blocks):
    book = cb.codebook_from_library(library)
    whole = _rows(cb.assign_nearest(units, book))
    sizes = blocks()
    got = cb.assign_nearest(units, book)
    assert _rows(got) == whole
    assert got.where("unit IS NULL").select("cluster", "dist2").distinct().collect() == [(None, None)]
    assert len(sizes) > 5 and sum(sizes) == 300 and max(sizes) < 120


def test_equal_centres_in_different_blocks(spark, blocks):
    """The lowest cluster wins, wherever the blocks end."""
    book = spark.createDataFrame([(k, [1.0] + [0.0] * 31, 32) for k in range(200)], "cluster int, center array<double>, width int")
    frame = spark.createDataFrame([([1.0] + [0.0] * 31,)], "unit array<double>")
    assert len(blocks()) == 0
    assert cb.assign_nearest(frame, book).select("cluster", "dist2").collect() == [(0, 0.0)]
