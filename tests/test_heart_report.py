"""Heart rates by patient and day, against a beat-by-beat version."""

import math
import os
from datetime import datetime, timedelta

import pytest

from waveshape.operators import samples
from waveshape.operators.beats import heart_beats
from waveshape.operators.heart_report import heart_intervals, signal_gaps
from waveshape.session import fresh_dir
from waveshape.sources.tables import read_table, write_and_read


def test_gaps_and_changes_of_patient_end_intervals(spark):
    """A made-up signal with a beat every second, a gap of 300 ms and a change of patient."""
    start = datetime(2026, 3, 2, 23, 59, 55)
    rows = [("m", k, start + timedelta(milliseconds=100 * k), 2.0 if k % 10 == 0 else 0.0) for k in range(91) if k not in (24, 25)]
    current = spark.createDataFrame(rows, "series_id string, sample_idx long, recorded_at timestamp, value double")
    change = start + timedelta(seconds=5.5)
    stays = spark.createDataFrame([(1, "m", "a", start, change), (2, "m", "b", change, None)],
                                  "stay_id long, series_id string, subject string, from_at timestamp, to_at timestamp")
    got = sorted((r.subject, (r.recorded_at - start).seconds, r.rr_ms) for r in heart_intervals(current, stays).collect())
    assert got == [("a", 1, 1000.0), ("a", 2, 1000.0), ("a", 4, 1000.0), ("a", 5, 1000.0), *(("b", k, 1000.0) for k in (7, 8, 9))]
    assert heart_intervals(current, stays.where("false")).count() == 0


def test_gaps_are_longer_than_allowed_whatever_the_slots(spark):
    """Made-up times around both sides of 1970, with steps just at and over the limit, repeats and missing keys."""
    steps = [0, 199_999, 200_000, 200_001, 1, 0, 400_001, 200_000, 200_002, 3, 5_000_000, 200_000, 199_999, 200_001] * 12
    times = [sum(steps[:k + 1]) - 20_000_000 for k in range(len(steps))]
    rows = [("m", t, 0.5) for t in times] + [("m", t + 100_000, v) for t in times for v in (3.3, None, math.nan)]
    rows += [("m", None, 0.5)] * 2 + [("n", None, 0.5), ("n", 7, 0.5), (None, 1, 0.5), (None, 900_000, 0.5)]
    current = spark.createDataFrame(rows, "series_id string, at long, value double").selectExpr("series_id", "timestamp_micros(at) AS recorded_at", "value")
    want = sorted(("m", b) for a, b in zip(times, times[1:]) if b - a > 200_000)
    assert len(want) == 5 * 12 and sorted(map(tuple, signal_gaps(current).collect())) == want


def test_report_scans_current_samples_three_times(spark, small):
    """Levels, strong samples and gaps take one scan each, however often their results are used."""
    current = write_and_read(samples.sample_latest(read_table(spark, small, "signal_samples")), fresh_dir(spark, "current"))
    frames = []

    def keep(frame):
        frames.append(frame)
        return write_and_read(frame, fresh_dir(spark, "beats"))

    frames.append(heart_intervals(current, read_table(spark, small, "monitor_stays"), keep=keep))
    scans = 0
    for frame in frames:
        assert frame.collect()
        final = frame._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        scans += sum("FileScan" in line and "/current-" in line for line in final.splitlines())
    assert scans == 3
