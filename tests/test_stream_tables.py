"""Tables that streams write batch by batch, and the state that keeps their records distinct."""

import json

import pytest
from pyspark.sql import functions as F

from waveshape.operators import records as rec
from waveshape.session import fresh_dir
from waveshape.sources import batches, topics
from waveshape.sources.tables import read_table
from waveshape.streaming import runner, topic_jobs
from waveshape.streaming.offsets import distinct_offsets


@pytest.mark.parametrize("keys", [None, ["id"]])
def test_merged_batches_read_as_before(spark, tmp_path, keys):
    """Each batch changes one row of ten; every fourth batch merges those before it."""
    out = str(tmp_path / "table")
    for n in range(11):
        rows = spark.range(n % 3, n % 3 + 2).select("id", F.lit(float(n)).alias("value"))
        batches.write(rows, out, n, keys, every=4)
    merged, single = batches.paths(spark, out)
    assert len(merged) == 2 and [p.rsplit("=")[-1] for p in single] == ["8", "9", "10"]
    got = batches.read(spark, out)
    if keys is None:
        assert sorted(map(tuple, got.select("batch_id", "id").collect())) == [(n, i) for n in range(11) for i in (n % 3, n % 3 + 1)]
    latest = {r.id: r.value for r in batches.latest_rows(got, ["id"]).collect()}
    assert latest == {0: 9.0, 1: 10.0, 2: 10.0, 3: 8.0}
    assert {r.value for r in batches.read_latest(spark, out).collect()} == {10.0}


def test_repeated_batch_and_interrupted_merge_change_nothing(spark, tmp_path):
    out = str(tmp_path / "table")
    for n in (0, 1, 2, 2, 3):
        batches.write(spark.range(2), out, n, every=2)
    (tmp_path / "table" / "_merged" / "batches=2-3.stopped").mkdir()
    batches.write(spark.range(2), out, 4, every=2)
    assert batches.read(spark, out).groupBy("batch_id").count().count() == 5
    assert batches.read(spark, out).count() == 10


def test_distinct_offsets_over_restarts(spark, odd, tmp_path):
    """Records arrive in three runs, each of which repeats some of an earlier one."""
    records = rec.subscribed(read_table(spark, odd, "topic_records")).withColumn("headers", F.lit(None).cast(topics.HEADERS))
    part = F.pmod(F.xxhash64("offset"), F.lit(4))
    source, out, checkpoint = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for parts in ([0, 1], [1, 2], [3, 0]):
        records.where(part.isin(parts) | F.col("offset").isNull()).write.mode("append").parquet(source)
        stream = topics.read_stream(spark, topics.Topic.folder(source), rec.DEFAULT_TOPICS, max_files_per_trigger=1)
        runner.run_to_end(distinct_offsets(stream, span=100).writeStream.format("parquet").option("path", out), checkpoint)
    identity = [*rec.IDENTITY, F.hex("key"), F.hex("value"), "timestamp"]
    got = [tuple(r) for r in spark.read.parquet(out).select(*identity).collect()]
    assert len(got) == len({r[:3] for r in got}) == records.dropDuplicates(rec.IDENTITY).count()
    assert set(got) <= {tuple(r) for r in records.select(*identity).collect()}
    state = spark.read.format("statestore").load(checkpoint)
    assert state.count() == records.select("topic", "partition", F.floor(F.col("offset") / 100)).distinct().count() < len(got) / 4


def test_forwarding_goes_on_after_a_restart(spark, small, tmp_path):
    records = rec.subscribed(read_table(spark, small, "topic_records")).withColumn("headers", F.lit(None).cast(topics.HEADERS))
    source, out, checkpoint = str(tmp_path / "topic"), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    totals, totals_checkpoint = fresh_dir(spark, "totals"), fresh_dir(spark, "checkpoint")
    for half in (0, 1):
        records.where(F.col("offset") % 2 == half).write.mode("append").parquet(source)
        stream = topic_jobs.subscribe(topics.read_stream(spark, topics.Topic.folder(source), rec.DEFAULT_TOPICS), transport="folder")
        topic_jobs.forward(stream, out, checkpoint, runner.AVAILABLE_NOW).awaitTermination()
        topic_jobs.running_totals(stream, totals, totals_checkpoint, runner.AVAILABLE_NOW).awaitTermination()
    distinct = records.dropDuplicates(rec.IDENTITY)
    assert spark.read.parquet(out).count() == distinct.where("value IS NOT NULL").count()
    assert json.loads(topic_jobs.latest_batch(spark, totals).toJSON().first()) == json.loads(rec.total_counts(distinct).toJSON().first())
