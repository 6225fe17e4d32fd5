"""Streaming jobs over raw sample arrivals.

Both jobs keep a result table that later micro-batches correct, so each
writes the rows a batch changed to a folder of its own
(:mod:`waveshape.sources.batches`) and readers take, per key, the row of the
highest batch (:func:`read_upserted`).  Streaming state is bounded by a
watermark on ``recorded_at``: a key is dropped from state once the
watermark passes it by the lateness allowance.

* :func:`minute_counts` — rows, distinct positions and largest magnitude
  per series and minute.  State is kept per (series, minute, block of 64
  positions): row count, largest magnitude and a bit for each position seen.
  A minute's figures are put together from its blocks when the table is read.
* :func:`reconstruct_signal` — frames of every series kept current as
  samples arrive late or are corrected, each matched to the nearest
  codebook shape.  State is kept per series and group of 64 frames: the
  winning arrival of each position those frames cover.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from waveshape import HOP, WIDTH
from waveshape.functions import shape
from waveshape.functions.timeparts import utc_minute
from waveshape.operators import codebook as cb
from waveshape.sources import batches
from waveshape.streaming import runner

ALLOWANCE = "7 hours"


MINUTE_KEYS = ["series_id", "minute", "block"]
FRAME_KEYS = ["series_id", "frame_id"]


def _write_per_batch(out: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        batches.write(batch, out, batch_id, keys)
    return write


def read_upserted(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The current rows of a table written per batch: per key, the row of the highest batch."""
    return batches.latest_rows(batches.read(spark, out), keys).drop("batch_id")


# ---------------------------------------------------------------- minute counts


def minute_counts(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                  allowance: str = ALLOWANCE):
    v = F.col("value")
    usable_abs = F.when(v.isNotNull() & ~F.isnan(v), F.abs(v))
    # The bits of a bigint stand for the 64 positions of a block.
    seen = F.bit_or(F.expr("shiftleft(1L, CAST(pmod(sample_idx, 64) AS INT))"))
    per_block = (
        stream.withWatermark("recorded_at", allowance)
        .groupBy("series_id", F.window("recorded_at", "1 minute").alias("w"), F.shiftright("sample_idx", 6).alias("block"))
        .agg(F.count(F.lit(1)).alias("n_rows"), seen.alias("seen"), F.max(usable_abs).alias("max_abs"))
        .select("series_id", F.col("w.start").alias("minute"), "block", "n_rows", "seen", "max_abs")
    )
    writer = per_block.writeStream.outputMode("update").foreachBatch(_write_per_batch(out, MINUTE_KEYS))
    return runner.start(writer, checkpoint, trigger)


def read_minute_counts(spark: SparkSession, out: str) -> DataFrame:
    """Figures of each series and minute; rows without a position count as one position."""
    blocks = read_upserted(spark, out, MINUTE_KEYS)
    return blocks.groupBy("series_id", "minute").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum(F.coalesce(F.bit_count("seen"), F.lit(1))).cast("long").alias("n_positions"),
        F.max("max_abs").alias("max_abs"),
    )


def minute_counts_batch(raw: DataFrame) -> DataFrame:
    """The same figures computed in one batch job, for checking and backfills."""
    v = F.col("value")
    return raw.groupBy("series_id", utc_minute(F.col("recorded_at")).alias("minute")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("sample_idx").alias("n_positions"),
        F.max(F.when(v.isNotNull() & ~F.isnan(v), F.abs(v))).alias("max_abs"),
    )


# ---------------------------------------------------------------- signal reconstruction

STATE_SCHEMA = "arrived ARRAY<LONG>, value ARRAY<DOUBLE>, recorded ARRAY<LONG>"
OUTPUT_SCHEMA = (
    "series_id STRING, frame_id LONG, present BOOLEAN, xValue INT, "
    "columnA ARRAY<DOUBLE>, columnB ARRAY<DOUBLE>"
)
# Frames whose samples share one state entry.  Larger groups mean fewer,
# larger state entries and fewer calls of the state function.
FRAMES_PER_GROUP = 64


def _allowance_ms(allowance: str) -> int:
    number, unit = allowance.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(float(number) * scale * 1000)


def frame_updater(matrix: cb.CodebookMatrix, spark: SparkSession, width: int = WIDTH, hop: int = HOP,
                  allowance: str = ALLOWANCE, group: int = FRAMES_PER_GROUP):
    """The state function of :func:`reconstruct_signal` for one codebook.

    The state of group ``g`` holds the winning arrival of every position
    covered by its frames ``g*group .. g*group + group - 1``.  Each call
    merges the new rows, then redraws every frame that a new row touched.
    """
    shared = spark.sparkContext.broadcast((matrix.clusters, matrix.centers))
    taper = np.array(shape.hann_taper(width))
    half = width // 2
    keep_ms = _allowance_ms(allowance)
    n_pos = hop * (group - 1) + width
    neg = -math.inf

    def update(key, batches, state):
        series_id, grp = key
        if state.hasTimedOut:
            state.remove()
            return
        base = grp * group * hop
        pos, arr, val, rec = [], [], [], []
        for pdf in batches:
            pos.append(pdf["sample_idx"].to_numpy(dtype=np.int64) - base)
            arr.append(pdf["arrived_us"].to_numpy(dtype=np.int64))
            val.append(pdf["value"].to_numpy(dtype=float, na_value=np.nan))
            rec.append(pdf["recorded_us"].to_numpy(dtype=np.int64))
        touched = np.unique(np.concatenate(pos))
        if state.exists:
            s_arr, s_val, s_rec = state.get
            s_arr = np.array([-1 if a is None else a for a in s_arr], dtype=np.int64)
            kept = np.flatnonzero(s_arr >= 0)
            pos.append(kept)
            arr.append(s_arr[kept])
            val.append(np.array([np.nan if s_val[i] is None else s_val[i] for i in kept], dtype=float))
            rec.append(np.array([s_rec[i] for i in kept], dtype=np.int64))
        pos, arr, val, rec = (np.concatenate(x) for x in (pos, arr, val, rec))
        usable = ~np.isnan(val)
        # The winner of each position: latest arrival, then a usable value,
        # then the larger value, then the later recording time.
        order = np.lexsort((rec, np.where(usable, val, neg), usable, arr, pos))
        ranked = pos[order]
        win = order[np.append(ranked[1:] != ranked[:-1], True)]
        cur_arr = np.full(n_pos, -1, dtype=np.int64)
        cur_val = np.full(n_pos, np.nan)
        cur_rec = np.full(n_pos, -1, dtype=np.int64)
        cur_arr[pos[win]] = arr[win]
        cur_val[pos[win]] = val[win]
        cur_rec[pos[win]] = rec[win]
        present = cur_arr >= 0
        state.update((
            [int(a) if ok else None for a, ok in zip(cur_arr, present)],
            [None if np.isnan(v) else float(v) for v in cur_val],
            [int(r) if ok else None for r, ok in zip(cur_rec, present)],
        ))
        state.setTimeoutTimestamp(int(cur_rec[present].max()) // 1000 + keep_ms)

        local = np.unique(np.concatenate([touched // hop, touched // hop - 1]))
        local = local[(local >= 0) & (local < group) & (grp * group + local >= 0)]
        idx = local[:, None] * hop + np.arange(width)[None, :]
        samples = cur_val[idx]
        complete = ~np.isnan(samples).any(axis=1)
        x_values = [None] * len(local)
        recons = np.zeros((len(local), width))
        if complete.any():
            clusters, centers = shared.value
            units, norms = shape.unit_rows(samples[complete] * taper)
            rows = np.flatnonzero(complete)
            shaped = norms > 0
            if shaped.any():
                ids, _ = cb.nearest_rows(units[shaped], centers, clusters)
                at = np.searchsorted(clusters, ids)
                recons[rows[shaped]] = centers[at] * norms[shaped, None]
                for r, c in zip(rows[shaped], ids):
                    x_values[r] = int(c)
        out = {
            "series_id": [series_id] * len(local),
            "frame_id": (grp * group + local).astype(np.int64),
            "present": complete,
            "xValue": pd.array(x_values, dtype="Int32"),
            "columnA": [samples[i, :half].tolist() if complete[i] else None for i in range(len(local))],
            "columnB": [recons[i, :half].tolist() if complete[i] else None for i in range(len(local))],
        }
        yield pd.DataFrame(out)

    return update


def reconstruct_signal(stream: DataFrame, codebook: DataFrame, out: str, checkpoint: str,
                       trigger: dict | None = None, width: int = WIDTH, hop: int = HOP,
                       allowance: str = ALLOWANCE, group: int = FRAMES_PER_GROUP):
    """Keep a result per (series, frame), redrawn from the codebook, as samples arrive."""
    if width != 2 * hop:
        raise ValueError("frames overlap by half: width must be twice the hop")
    spark = stream.sparkSession
    matrix = cb.collect_codebook(codebook, width)
    block = F.floor(F.col("sample_idx") / F.lit(hop)).cast("long")
    # A sample of block b belongs to frames b and b - 1, hence to the groups of both.
    own = F.floor(block / F.lit(group)).cast("long")
    prev = F.floor((block - 1) / F.lit(group)).cast("long")
    rows = (
        stream.withWatermark("recorded_at", allowance)
        .select(
            "series_id", "sample_idx", "recorded_at", "value",
            F.unix_micros("arrived_at").alias("arrived_us"),
            F.unix_micros("recorded_at").alias("recorded_us"),
            F.explode(F.array_distinct(F.array(own, prev))).alias("grp"),
        )
        .filter(F.col("grp") >= 0)
    )
    updated = rows.groupBy("series_id", "grp").applyInPandasWithState(
        frame_updater(matrix, spark, width, hop, allowance, group),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    writer = updated.writeStream.outputMode("append").foreachBatch(_write_per_batch(out, FRAME_KEYS))
    return runner.start(writer, checkpoint, trigger)


def read_signal_results(spark: SparkSession, out: str) -> DataFrame:
    current = read_upserted(spark, out, FRAME_KEYS)
    return current.filter("present").select("series_id", "frame_id", "xValue", "columnA", "columnB")

