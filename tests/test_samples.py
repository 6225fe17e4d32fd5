"""Current samples, framing and upserts on hand-made arrivals."""

import datetime as dt
import math

from waveshape.operators import samples

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def arrivals(spark, rows):
    """Rows (series, idx, value, arrival offset in s); recorded 4 ms apart. Made up for the test."""
    data = [(s, i, T0 + dt.timedelta(milliseconds=4 * i), T0 + dt.timedelta(seconds=a), v, "II")
            for s, i, v, a in rows]
    return spark.createDataFrame(
        data, "series_id string, sample_idx bigint, recorded_at timestamp, arrived_at timestamp, value double, lead string")


def test_latest_rules(spark):
    nan = float("nan")
    rows = [
        ("s", 0, 1.0, 1), ("s", 0, 1.0, 1),          # exact repeat
        ("s", 1, 1.0, 1), ("s", 1, 2.0, 5),          # correction arrives later
        ("s", 2, None, 1), ("s", 2, 3.0, 1),         # same arrival: a number beats null
        ("s", 3, 3.0, 1), ("s", 3, 4.0, 1),          # same arrival: larger wins
        ("s", 4, 5.0, 1), ("s", 4, nan, 9),          # latest is NaN: value null
    ]
    got = {r["sample_idx"]: (r["value"], r["n_rows"]) for r in samples.sample_latest(arrivals(spark, rows)).collect()}
    assert got == {0: (1.0, 2), 1: (2.0, 2), 2: (3.0, 2), 3: (4.0, 2), 4: (None, 2)}


def test_frames_need_complete_current_samples(spark):
    rows = [("s", i, float(i), 1) for i in range(80) if i != 40]
    rows += [("s", 5, None, 2)]                      # a later null blocks frames 0 and -
    rows += [("t", i, 1.0, 1) for i in range(32)]
    got = sorted((r["series_id"], r["frame_id"]) for r in samples.series_frames(arrivals(spark, rows)).collect())
    # s: frames need 16f..16f+31 all present; 40 missing blocks frames 1, 2; 5 null blocks frame 0.
    assert got == [("s", 3), ("t", 0)]
    frame = samples.series_frames(arrivals(spark, rows)).filter("series_id = 's'").first()
    assert frame["samples"] == [float(i) for i in range(48, 80)]


def test_gaps(spark):
    rows = [("s", i, 1.0, 1) for i in (0, 1, 5, 6, 10)]
    got = sorted((r["gap_start"], r["gap_len"]) for r in samples.sample_gaps(arrivals(spark, rows)).collect())
    assert got == [(2, 3), (7, 3)]


def test_summary_rate_and_lead(spark):
    rows = [("s", i, 1.0, 1) for i in range(10)]
    df = arrivals(spark, rows)
    summary = samples.series_summary(df, samples.sample_latest(df)).first()
    assert summary["rate_hz"] == 250 and summary["lead"] == "II" and summary["n_samples"] == 10
    assert math.isclose(1e6 / 4000, 250)
