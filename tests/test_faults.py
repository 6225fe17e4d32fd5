"""Hand-made rows and broken-off runs, each of which once gave a wrong result."""

import math
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from waveshape.functions import parse, shape
from waveshape.operators import  samples
from waveshape.operators import codebook as cb
from waveshape.sources.tables import read_table, stream_table


def test_fields_that_end_in_a_line_break_are_malformed(spark):
    lines = ["1\t2\r\t", "1\r\t2", "1\t2\n", "1\t2\r", "1\t2"]
    rows = parse.parse_frames(spark.createDataFrame(list(enumerate(lines)), "line_no long, value string"))
    assert [r.status for r in rows.orderBy("line_no").collect()] == ["malformed"] * 3 + ["short"] * 2


@pytest.mark.parametrize("value", [1e200, -1.7e308, 3.0])
def test_units_of_very_large_values_have_length_one(spark, value):
    frame = spark.createDataFrame([([value] * 32,)], "v array<double>")
    unit = frame.select(shape.scale_to_unit("v", shape.l2_norm("v")).alias("u")).first().u
    assert math.isclose(sum(x * x for x in unit), 1, rel_tol=1e-9)


def test_leads_lose_any_white_space(spark):
    rows = spark.createDataFrame([("\tv1 ",), (" \n",), (None,)], "lead string")
    assert [r[0] for r in rows.select(samples.normalised_lead(F.col("lead"))).collect()] == ["V1", None, None]


def test_streams_read_tables_of_several_files(spark, small, tmp_path):
    table = read_table(spark, small, "signal_samples")
    table.repartition(5).write.parquet(str(tmp_path / "signal_samples.parquet"))
    for folder in (small, str(tmp_path)):
        stream = stream_table(spark, folder, "signal_samples").writeStream.format("memory").queryName("read_all")
        query = stream.trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table("read_all").count() == table.count()


def test_codebook_in_several_blocks(spark, small, monkeypatch):
    book = cb.codebook_from_library(read_table(spark, small, "shape_library"))
    units = book.select(F.col("cluster").alias("own"), F.col("center").alias("unit"))
    whole = cb.assign_nearest(units, book).collect()
    monkeypatch.setattr(cb, "BLOCK_BYTES", 32 * 8 * 7)
    assert sorted(cb.assign_nearest(units, book).collect()) == sorted(whole)
