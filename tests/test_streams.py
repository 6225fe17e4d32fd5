"""Streams give the batch results, also when input arrives in several batches or after a restart."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from waveshape.operators import codebook as cb
from waveshape.operators import records as rec
from waveshape.operators import samples, series
from waveshape.plans import stream_queries as stq
from waveshape.session import fresh_dir
from waveshape.sources.tables import SCHEMAS, read_table
from waveshape.streaming import runner, sample_jobs


def _rounded(v):
    return None if v is None else tuple(round(x, 9) for x in v)


def batch_signal_results(spark, folder):
    raw = read_table(spark, folder, "signal_samples")
    book = cb.codebook_from_library(read_table(spark, folder, "shape_library"), "ecg32-v1")
    scored = series.score_series_frames(samples.series_frames(raw), book, keep_arrays=True)
    return {(r["series_id"], r["frame_id"]): (r["xValue"], _rounded(r["columnA"]), _rounded(r["columnB"]))
            for r in series.reconstructed_halves(scored).collect()}


def test_signal_stream_in_two_batches_equals_batch(spark, small):
    raw = read_table(spark, small, "signal_samples")
    src = fresh_dir(spark, "arrivals")
    stamps = raw.select(F.unix_micros("arrived_at").alias("u"))
    middle = stamps.approxQuantile("u", [0.6], 0.0)[0]
    raw.filter(F.unix_micros("arrived_at") <= middle).coalesce(1).write.parquet(f"{src}/part=1")
    raw.filter(F.unix_micros("arrived_at") > middle).coalesce(1).write.parquet(f"{src}/part=2")
    stream = spark.readStream.schema(SCHEMAS["signal_samples"]).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    book = cb.codebook_from_library(read_table(spark, small, "shape_library"), "ecg32-v1")
    out, ckpt = fresh_dir(spark, "out"), fresh_dir(spark, "ckpt")
    sample_jobs.reconstruct_signal(stream, book, out, ckpt, runner.AVAILABLE_NOW).awaitTermination()
    got = {(r["series_id"], r["frame_id"]): (r["xValue"], _rounded(r["columnA"]), _rounded(r["columnB"]))
           for r in sample_jobs.read_signal_results(spark, out).collect()}
    assert got == batch_signal_results(spark, small)


def test_minute_counts_stream_equals_batch(spark, small):
    got = {tuple(r) for r in stq.stream_minute_counts(spark, small)
           .select("series_id", "minute", "n_rows", "n_positions", "max_abs").collect()}
    want = {tuple(r) for r in sample_jobs.minute_counts_batch(read_table(spark, small, "signal_samples"))
            .select("series_id", "minute", "n_rows", "n_positions", "max_abs").collect()}
    assert got == want


def test_minute_counts_keep_a_row_for_each_block_of_positions(spark):
    """Made-up samples in two batches that share blocks, with repeats, odd values and positions below 0, very large or missing."""
    start = datetime(2026, 3, 2, 10, 0)
    first = [("m", k, start, start, k / 100, None) for k in range(-70, 1000)]
    later = [("m", k, start, start, -k / 10, None) for k in range(900, 1100)] + [("m", 5, start, start, float("nan"), None)] * 2
    later += [("m", (1 << 60) + k, start, start, None, None) for k in (1, 65, 65)] + [("n", None, start, start, 1.0, None)] * 3
    src, out = fresh_dir(spark, "arrivals"), fresh_dir(spark, "out")
    for part, rows in enumerate((first, later)):
        spark.createDataFrame(rows, SCHEMAS["signal_samples"]).coalesce(1).write.parquet(f"{src}/part={part}")
    stream = spark.readStream.schema(SCHEMAS["signal_samples"]).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    sample_jobs.minute_counts(stream, out, fresh_dir(spark, "ckpt"), runner.AVAILABLE_NOW).awaitTermination()
    got = {tuple(r) for r in sample_jobs.read_minute_counts(spark, out).collect()}
    assert got == {("m", start, 1275, 1172, 109.9), ("n", start, 3, 1, 1.0)}
    assert sample_jobs.read_upserted(spark, out, sample_jobs.MINUTE_KEYS).count() == 2 + 18 + 2 + 1


def test_topic_reconstruction_stream_equals_batch(spark, small):
    got = {(r["topic"], r["partition"], r["offset"]): (bytes(r["key"]) if r["key"] else None, json.loads(r["value"]))
           for r in stq.reconstruct_topic_stream(spark, small).collect()}
    recs = read_table(spark, small, "topic_records")
    frames = rec.topic_series_frames(recs)
    assert len(got) == frames.count()
    book = cb.codebook_from_library(read_table(spark, small, "shape_library"), "ecg32-v1")
    from waveshape.operators.frames import with_shape
    scored = cb.score_frames(with_shape(frames, "samples"), book).collect()
    for r in scored:
        key, msg = got[(r["topic"], r["partition"], r["offset"])]
        assert set(msg) == {"xValue", "columnA", "columnB"}
        assert msg["xValue"] == r["cluster"]
        assert msg["columnA"] == pytest.approx(r["padded"][:16])
        assert msg["columnB"] == pytest.approx(r["recon"][:16])


def test_batch_counts_cover_every_record(spark, small):
    counts = stq.topic_batch_counts(spark, small).collect()
    records = rec.subscribed(read_table(spark, small, "topic_records")).count()
    assert len(counts) > 1 and sum(r["n_records"] for r in counts) == records


def test_sink_restart_neither_loses_nor_repeats(spark, small):
    out = stq.topic_stream_sink(spark, small)
    n = out.count()
    assert n == out.select("src_topic", "src_partition", "src_offset").distinct().count()
    want = rec.distinct_records(rec.subscribed(read_table(spark, small, "topic_records"))) \
        .filter("value IS NOT NULL").count()
    assert n == want
