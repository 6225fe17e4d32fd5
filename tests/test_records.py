"""Topic records: text decoding, classification, counts and de-duplication."""

import datetime as dt

from waveshape.operators import records as rec

T0 = dt.datetime(2026, 3, 2)
ONES = "\t".join(["1"] * 32).encode()


def records(spark, rows):
    """Rows (key, value, topic, partition, offset, seconds). Made up for the test."""
    data = [(k, v, t, p, o, T0 + dt.timedelta(seconds=s), 0) for k, v, t, p, o, s in rows]
    return spark.createDataFrame(
        data, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")


ROWS = [
    (b"s1", ONES, "ecg-in-a", 0, 0, 10),
    (b"s1", ONES, "ecg-in-a", 0, 0, 10),           # dump copy
    (b"s1", ONES, "ecg-in-a", 0, 1, 5),            # retry; clock behind
    (None, None, "ecg-in-a", 0, 2, 20),            # tombstone without key
    (b"key", b"caf\xe9\t1", "ecg-in-b", 1, 0, 1),  # Latin-1 bytes
    (b"s2", b"1\tx", "ecg-in-b", 1, 1, 2),
    (b"s2", b"\t".join([b"1"] * 40), "ecg-in-b", 1, 2, 3),
    (b"s2", b"0\t0", "other", 0, 0, 3),
]


def test_text_decoding(spark):
    got = {(r["topic"], r["offset"]): r["value_text"] for r in rec.record_values(records(spark, ROWS)).collect()}
    assert got[("ecg-in-b", 0)] == b"caf\xe9\t1".decode("utf-8", "replace")
    assert got[("ecg-in-a", 2)] is None


def test_reasons_and_frames(spark):
    df = records(spark, ROWS)
    reasons = {(r["topic"], r["offset"]): r["reason"] for r in rec.topic_rejects(df).collect()}
    assert reasons == {("ecg-in-a", 2): "null_value", ("ecg-in-b", 0): "bad_encoding",
                       ("ecg-in-b", 1): "malformed", ("ecg-in-b", 2): "too_long"}
    frames = {(r["topic"], r["offset"]): r for r in rec.topic_series_frames(df).collect()}
    assert set(frames) == {("ecg-in-a", 0), ("ecg-in-a", 1), ("other", 0)}
    assert frames[("other", 0)]["status"] == "flat" and len(frames[("other", 0)]["samples"]) == 32


def test_dedup_counts_and_skew(spark):
    df = records(spark, ROWS)
    dedup = {(r["topic"], r["offset"]): r["n_copies"] for r in rec.topic_dedup(df).collect()}
    assert dedup[("ecg-in-a", 0)] == 2 and ("ecg-in-a", 1) not in dedup
    totals = rec.total_counts(rec.distinct_records(rec.subscribed(df))).first()
    assert (totals["n_records"], totals["n_null_values"], totals["n_null_keys"]) == (6, 1, 1)
    skew = rec.topic_clock_skew(df).collect()
    assert [(r["offset"], r["behind_us"]) for r in skew] == [(1, 5_000_000)]
    keys = {(r["topic"], r["key_text"]): r["n_records"] for r in rec.topic_key_counts(df).collect()}
    assert keys[("ecg-in-a", "s1")] == 2 and keys[("ecg-in-a", None)] == 1


def test_topic_names(spark):
    assert rec.topic_list(" ecg-in-a, ,ecg-in-b ") == ["ecg-in-a", "ecg-in-b"]
    assert rec.subscribed(records(spark, ROWS), "ECG-IN-A,nope").count() == 0


def test_publish_order_crosses_chunks(spark):
    from waveshape.sources.frame_files import publish_records
    # Made-up lines with missing line numbers, numbered across small chunks.
    nos = [0, 1, 3, 7, 8, 9, 15, 16, 40]
    lines = spark.createDataFrame([("a.tsv", n, f"v{n}") for n in nos] + [("b.tsv", 5, "x")],
                                  "file_name string, line_no bigint, value string")
    got = {(r["key"], r["line_no"]): (r["seq"], r["partition"]) for r in publish_records(lines, 4, chunk_size=4).collect()}
    assert [got[("a.tsv", n)][0] for n in nos] == list(range(len(nos)))
    assert got[("b.tsv", 5)][0] == 0
    assert len({p for (k, _), (_, p) in got.items() if k == "a.tsv"}) == 1
