"""Replaying, exporting and retraining from frame files; the hand-made lines and series are made up."""

import os

import pytest

from waveshape import cli
from waveshape.operators import codebook as cb
from waveshape.operators import frames, samples
from waveshape.session import fresh_dir
from waveshape.sources import frame_files, topics
from waveshape.sources.tables import read_table
from waveshape.streaming import topic_jobs


def test_replay_command_keeps_source_keys_and_rejects(spark, small, tmp_path):
    lines = f"{small}/frame_lines.parquet"
    command = ["replay", "--lines", lines, "--codebook", "ecg32-v1", "--library", f"{small}/shape_library.parquet",
               "--rejects", f"{tmp_path}/rejects", "--out", f"{tmp_path}/topics", "--source-key"]
    cli.main([*command, "--checkpoint", f"{tmp_path}/ckpt"])
    results = topic_jobs.read_results(spark, topics.Topic.folder(f"{tmp_path}/topics/ecg-results"), "ecg-results")
    assert results.filter("key != file_name OR key IS NULL").count() == 0
    rejects = spark.read.parquet(f"{tmp_path}/rejects")
    assert rejects.filter("reason IS NULL").count() == 0 and rejects.count() > 0
    assert results.count() + rejects.count() == spark.read.parquet(lines).count()


def test_export_reads_back_equal_and_only_once(spark, small, monkeypatch):
    monkeypatch.setattr(frame_files, "FILE_LINES", 7)
    series = samples.series_frames(read_table(spark, small, "signal_samples")).cache()
    odd = spark.createDataFrame(
        [(name, f, [v + f] * 31 + [1e-300]) for name in ("A/b c", "a/b c", " A/b c", "ü\t=%") for f, v in ((3, 0.1), (9, -1e22), (11, float("inf")))],
        "series_id string, frame_id bigint, samples array<double>")
    frames_in = series.select("series_id", "frame_id", "samples").union(odd)
    want = {}
    for r in sorted(frames_in.collect()):
        if max(map(abs, r.samples)) < float("inf"):
            want.setdefault(r.series_id, []).append(r.samples)
    root = fresh_dir(spark, "export")
    for _ in range(2):
        lines = frame_files.read_export(spark, frame_files.export_frames(frames_in, root))
        got = {(r.series_id, r.line_no): [float(x) for x in r.value.split("\t")] for r in lines.collect()}
        assert lines.count() == len(got)
        assert got == {(s, i): values for s, rows in want.items() for i, values in enumerate(rows)}
    parsed = frames.frame_parse(lines.withColumnRenamed("series_id", "file_name"))
    assert {r.status for r in parsed.select("status").distinct().collect()} <= {"ok", "flat"}


def test_a_long_file_is_published_by_several_tasks(spark):
    rows = [("a", 70_000 * i, f"{i}") for i in range(40)] + [("b", i, f"{i}") for i in range(5)]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, value STRING")
    path = fresh_dir(spark, "published")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}  # as for large tables
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        frame_files.publish_frame_lines(lines, topics.Topic.folder(path), "in", n_partitions=1)
    finally:
        for name in settings:
            spark.conf.unset(name)
    got = spark.read.parquet(path).selectExpr("offset", "string(key) file", "string(value) value", "_metadata.file_name part").orderBy("offset").collect()
    assert [r.offset for r in got] == list(range(45))
    assert [(r.file, r.value) for r in got] in ([(f, v) for f, _, v in rows], [(f, v) for f, _, v in rows[40:] + rows[:40]])
    assert len({r.part for r in got if r.file == "a"}) > 1
