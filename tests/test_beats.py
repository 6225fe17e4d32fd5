"""Heartbeats at the edges of stretches of time; all samples are made up."""

import datetime as dt
import random

from waveshape.operators.beats import heart_beats

T0 = dt.datetime(2026, 3, 2)


def current(spark, rows):
    data = [(s, i, T0 + dt.timedelta(milliseconds=ms), v) for s, i, ms, v in rows]
    return spark.createDataFrame(data, "series_id string, sample_idx bigint, recorded_at timestamp, value double")


def found(frame):
    return sorted((r.series_id, r.sample_idx, r.rr_ms) for r in frame.collect())


def test_a_stronger_sample_across_an_edge_counts(spark):
    rows = [("s", 0, 0, 0.0), ("s", 1, 950, 2.0), ("s", 2, 1100, 2.5), ("s", 3, 1299, 2.1), ("s", 4, 1301, 2.2), ("s", 5, 2500, 2.5), ("s", 6, 2700, 2.5)]
    want = [("s", 2, None), ("s", 4, 201.0), ("s", 5, 1199.0)]
    for stretch_ms in (1000, 300, 600_000):
        assert found(heart_beats(current(spark, rows), stretch_us=stretch_ms * 1000)) == want


def test_stretches_do_not_change_the_beats(spark):
    pick = random.Random(4)
    rows = [(s, i, i * 4 + pick.random(), round(pick.gauss(0, 1), 1)) for s in "ab" for i in range(1500)]
    frame = current(spark, rows)
    whole = found(heart_beats(frame))
    assert len(whole) > 20 and found(heart_beats(frame, stretch_us=500_000)) == whole


def test_clipped_missing_and_constant_values(spark):
    rows = [("s", 0, 0, -1.0), ("s", 1, 500, 3.3), ("s", 2, 1000, None), ("s", 3, 1500, 1.0), ("flat", 0, 0, 1.0), ("flat", 1, 900, 1.0)]
    assert found(heart_beats(current(spark, rows))) == [("s", 3, None)]
    assert found(heart_beats(current(spark, rows).limit(0))) == []
