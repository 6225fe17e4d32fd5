"""Recordings of patients, against a row-by-row version and on made-up stays."""

import os
import re
from datetime import datetime, timedelta

import pytest

from waveshape.operators import samples, timeline
from waveshape.sources.tables import read_table

START = datetime(2026, 3, 2, 10, 59)


def _runs(current, stays):
    """Recordings found one sample after the other."""
    by_series, found, last = {}, {}, {}
    for stay in stays:
        by_series.setdefault(stay.series_id, []).append(stay)
    for row in sorted(current, key=lambda r: (r.series_id, r.sample_idx)):
        fits = [s for s in by_series.get(row.series_id, ()) if s.from_at and row.recorded_at and s.from_at <= row.recorded_at
                and (s.to_at is None or row.recorded_at < s.to_at)]
        subject = max(fits, key=lambda s: (s.from_at, s.stay_id)).subject if fits else None
        if last.get(row.series_id, (None, None))[0] != subject:
            last[row.series_id] = (subject, row.sample_idx)
        if subject is not None:
            found.setdefault((subject, row.series_id, last[row.series_id][1]), []).append(row.recorded_at)
    return {(*key, min(times), max(times), len(times)) for key, times in found.items()}


def _found(recordings):
    rows = recordings.select("subject", "recording_id", "first_idx", "started_at", "ended_at", "n_points").collect()
    assert len(rows) == len({(r.recording_id, r.first_idx) for r in rows})
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_monitor_recordings_of_the_tables(spark, data_root, name):
    raw, stays = (read_table(spark, os.path.join(data_root, name), table) for table in ("signal_samples", "monitor_stays"))
    want = _runs(samples.sample_latest(raw).collect(), stays.collect())
    assert want and _found(timeline.monitor_recordings(raw.unionByName(raw), stays)) == want


def test_overlapping_open_and_swapped_stays(spark):
    at = [START + timedelta(seconds=s) for s in range(0, 200, 10)]
    raw = spark.createDataFrame([("m", 100_000 * k, t, t, None, None) for k, t in enumerate(at)], read_table_schema())
    stays = spark.createDataFrame([
        (1, "m", "a", at[0], None), (2, "m", "b", at[5], at[8]), (3, "m", "c", at[5], at[7]), (4, "m", None, at[10], at[12]),
        (5, "m", "d", at[15], at[14]), (6, "m", "e", None, at[19]), (7, "n", "f", at[0], None),
    ], "stay_id long, series_id string, subject string, from_at timestamp, to_at timestamp")
    got = sorted((first // 100_000, subject, n) for subject, _, first, _, _, n in _found(timeline.monitor_recordings(raw, stays)))
    assert got == [(0, "a", 5), (5, "c", 2), (7, "b", 1), (8, "a", 2), (12, "a", 8)]
    assert timeline.monitor_recordings(raw, stays.where("false")).count() == 0


def test_runs_across_stretches_and_missing_keys(spark):
    """A made-up series of several stretches, with a change inside one, one between two, and rows without position, time or series."""
    at = [START + timedelta(minutes=k) for k in range(12)]
    places = [-5000, -1, 0, 4000, 4095, 4096, 9000, 20_000, 90_000]
    rows = [("m", p, t, t, None, None) for p, t in zip(places, at)]
    rows += [("m", 90_001, None, at[9], None, None), ("n", None, at[0], at[0], None, None), ("n", 7, at[1], at[1], None, None),
             (None, 1, at[1], at[1], None, None)]
    stays = spark.createDataFrame([(1, "m", "a", at[0], at[3]), (2, "m", "b", at[3], at[5]), (3, "m", "a", at[5], None), (4, "n", "c", at[0], None)],
                                  "stay_id long, series_id string, subject string, from_at timestamp, to_at timestamp")
    raw = spark.createDataFrame(rows * 2, read_table_schema())
    assert _found(timeline.monitor_recordings(raw, stays)) == {
        ("a", "m", -5000, at[0], at[2], 3), ("b", "m", 4000, at[3], at[4], 2), ("a", "m", 4096, at[5], at[8], 4), ("c", "n", None, at[0], at[1], 2)}


def test_samples_are_dealt_once_by_stretches(spark, small):
    raw, stays = (read_table(spark, small, table) for table in ("signal_samples", "monitor_stays"))
    kept = []
    timeline.monitor_recordings(raw, stays, lambda runs: kept.append(runs) or runs)
    plan = re.sub(r"#\d+L?", "", kept[0]._jdf.queryExecution().executedPlan().toString())
    dealt = {keys for keys in re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\), REPARTITION_BY_COL", plan)}
    assert dealt == {"series_id, stretch"}
    assert "hashpartitioning(series_id, sample_idx" not in plan and "hashpartitioning(series_id, stretch, sample_idx" not in plan
    assert kept[0].count() < raw.count() / 20


def read_table_schema():
    return "series_id string, sample_idx long, recorded_at timestamp, arrived_at timestamp, value double, lead string"
