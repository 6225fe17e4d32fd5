"""Operators over raw sample arrivals (``signal_samples``) and series frames.

Raw rows arrive in arrival order with late rows, repeats, corrections and
gaps.  The current value of a position is decided by one associative rule
(:func:`winner_struct`), so merging new arrivals into a stored current table is the
same aggregation as building it from scratch.

Framing never sorts a series: current samples are grouped into 16-sample
blocks keyed by ``(series_id, block)`` and frame ``f`` is block ``f``
followed by block ``f + 1``.  The raw rows are shuffled once, by
``(series_id, block)``; the latest-value aggregation and the block
aggregation then run in the same stage, and only the (16 times smaller)
block table is shuffled again to pair consecutive blocks.  A long series is
spread over all tasks by its block numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveshape import HOP, WIDTH
from waveshape.functions.timeparts import micros_between, utc_day
from waveshape.operators.ordered import with_successor

KEY = ["series_id", "sample_idx"]


def _valid(value) -> F.Column:
    return value.isNotNull() & ~F.isnan(value)


def winner_struct() -> F.Column:
    """Ordering of competing rows of one position; the largest wins.

    Latest ``arrived_at`` first; then a usable (non-null, non-NaN) value;
    then the larger value; then the later ``recorded_at`` so that the result
    never depends on row order.
    """
    v = F.col("value")
    ok = _valid(v)
    return F.struct(
        F.col("arrived_at").alias("arrived_at"),
        ok.alias("usable"),
        F.when(ok, v).alias("rank_value"),
        F.col("recorded_at").alias("recorded_at"),
        F.when(ok, v).alias("value"),
    )


def current_samples(raw: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per ``(series_id, sample_idx)``: the winning arrival and the number of rows.

    ``raw`` may carry a column ``n_rows`` (a stored current table being
    merged with new arrivals); otherwise each row counts once.
    """
    counted = raw if "n_rows" in raw.columns else raw.withColumn("n_rows", F.lit(1).cast("long"))
    keys = [*KEY, *(extra_keys or [])]
    return (
        counted.groupBy(*keys)
        .agg(F.max(winner_struct()).alias("w"), F.sum("n_rows").alias("n_rows"))
        .select(
            *keys,
            F.col("w.recorded_at").alias("recorded_at"),
            F.col("w.arrived_at").alias("arrived_at"),
            F.col("w.value").alias("value"),
            F.col("n_rows").cast("long").alias("n_rows"),
        )
    )


def sample_latest(raw: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    return current_samples(raw.select(*KEY, *(extra_keys or []), "recorded_at", "arrived_at", "value"), extra_keys)


def merge_current(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Upsert: the current table after new raw ``arrivals`` meet a ``stored`` current table."""
    cols = [*KEY, "recorded_at", "arrived_at", "value", "n_rows"]
    fresh = arrivals.select(*KEY, "recorded_at", "arrived_at", "value", F.lit(1).cast("long").alias("n_rows"))
    return current_samples(stored.select(*cols).unionByName(fresh))


# ---------------------------------------------------------------- framing


def _block_of(idx: F.Column, hop: int) -> F.Column:
    return F.floor(idx / F.lit(hop)).cast("long")


def current_blocks(raw: DataFrame, hop: int = HOP) -> DataFrame:
    """Complete blocks of ``hop`` current samples: ``series_id, block, start_at, v0..v{hop-1}``.

    A block is complete when every position holds a current non-null value.
    Raw rows are repartitioned once by ``(series_id, block)``; both
    aggregations below reuse that partitioning.
    """
    rows = raw.select(*KEY, "recorded_at", "arrived_at", "value").withColumn(
        "block", _block_of(F.col("sample_idx"), hop)
    )
    current = current_samples(rows.repartition("series_id", "block"), ["block"])
    pos = (F.col("sample_idx") - F.col("block") * hop).cast("int")
    values = [F.max(F.when(pos == j, F.col("value"))).alias(f"v{j}") for j in range(hop)]
    return (
        current.groupBy("series_id", "block")
        .agg(
            F.count("value").alias("n_valid"),
            F.max(F.when(pos == 0, F.col("recorded_at"))).alias("start_at"),
            *values,
        )
        .filter(F.col("n_valid") == hop)
        .drop("n_valid")
    )


def series_frames(raw: DataFrame, width: int = WIDTH, hop: int = HOP) -> DataFrame:
    """Frames ``f`` of ``width`` samples covering ``sample_idx`` ``hop*f .. hop*f + width - 1``.

    Only frames whose every position holds a current non-null value are
    emitted.  Implemented for ``width == 2 * hop``: each complete block
    ``b`` is the head of frame ``b`` and the tail of frame ``b - 1``, so one
    pass over the block table and one grouping by ``(series_id, frame_id)``
    pair them up; a frame needs both halves.
    """
    if width != 2 * hop:
        raise ValueError("framing pairs two blocks, so width must be twice the hop")
    blocks = current_blocks(raw, hop)
    values = [F.col(f"v{j}") for j in range(hop)]
    halves = blocks.select(
        "series_id",
        "start_at",
        *values,
        F.explode(F.array(
            F.struct(F.col("block").alias("frame_id"), F.lit(0).alias("half")),
            F.struct((F.col("block") - 1).alias("frame_id"), F.lit(1).alias("half")),
        )).alias("h"),
    ).filter(F.col("h.frame_id") >= 0)
    half = F.col("h.half")
    pick = [F.max(F.when(half == part, F.col(f"v{j}"))).alias(f"p{part}_{j}")
            for part in (0, 1) for j in range(hop)]
    return (
        halves.groupBy("series_id", F.col("h.frame_id").alias("frame_id"))
        .agg(
            F.count(F.lit(1)).alias("n_halves"),
            F.max(F.when(half == 0, F.col("start_at"))).alias("start_at"),
            *pick,
        )
        .filter(F.col("n_halves") == 2)
        .select(
            "series_id", "frame_id", "start_at",
            F.array(*[F.col(f"p{part}_{j}") for part in (0, 1) for j in range(hop)]).alias("samples"),
        )
    )


# ---------------------------------------------------------------- reports


def sample_gaps(raw: DataFrame) -> DataFrame:
    """Maximal runs of absent positions between a series' first and last present position."""
    present = raw.select(*KEY).distinct()
    linked = with_successor(present, ["series_id"], "sample_idx", [], "next")
    step = F.col("next.sample_idx") - F.col("sample_idx")
    return linked.filter(step > 1).select(
        "series_id",
        (F.col("sample_idx") + 1).alias("gap_start"),
        (step - 1).cast("long").alias("gap_len"),
    )


def sample_late_rows(raw: DataFrame, limit_seconds: float = 60.0) -> DataFrame:
    delay = micros_between(F.col("arrived_at"), F.col("recorded_at"))
    return raw.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay > F.lit(int(limit_seconds * 1_000_000)), 1)).alias("n_late"),
        F.max(delay).alias("max_delay_us"),
    )


def sample_saturation(current: DataFrame, limit: float = 3.3) -> DataFrame:
    rows = current.filter(F.col("value").isNotNull())
    return (
        rows.groupBy("series_id")
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.count(F.when(F.abs("value") >= F.lit(limit), 1)).alias("n_saturated"),
        )
        .withColumn("share", F.col("n_saturated") / F.col("n_samples"))
    )


def normalised_lead(lead: F.Column) -> F.Column:
    """Lead names compared without surrounding white space or case; blank is null."""
    t = F.upper(F.regexp_replace(lead, r"\A\s+|\s+\z", ""))
    return F.when(t != "", t)


def series_summary(raw: DataFrame, current: DataFrame) -> DataFrame:
    """Extent, null count, usual lead name and sampling rate of each series.

    The rate is the lower median of ``recorded_at`` steps between current
    samples ``k`` and ``k + 1`` (an exact percentile over a per-series
    histogram of steps), turned into Hz.
    """
    extent = current.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min("sample_idx").alias("first_idx"),
        F.max("sample_idx").alias("last_idx"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
    )
    leads = (
        raw.select("series_id", normalised_lead(F.col("lead")).alias("lead"))
        .filter(F.col("lead").isNotNull())
        .groupBy("series_id", "lead")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("series_id")
        .agg(F.min_by("lead", F.struct(-F.col("n"), F.col("lead"))).alias("lead"))
    )
    linked = with_successor(current.select(*KEY, "recorded_at"), ["series_id"], "sample_idx",
                            ["recorded_at"], "next")
    steps = linked.filter(F.col("next.sample_idx") == F.col("sample_idx") + 1).select(
        "series_id", micros_between(F.col("next.recorded_at"), F.col("recorded_at")).alias("step_us")
    )
    rates = steps.groupBy("series_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY step_us)").alias("median_step")
    ).select(
        "series_id",
        F.when(F.col("median_step") > 0, F.round(F.lit(1e6) / F.col("median_step")).cast("int")).alias("rate_hz"),
    )
    return (
        extent.join(leads, "series_id", "left")
        .join(rates, "series_id", "left")
        .select("series_id", "n_samples", "first_idx", "last_idx", "first_at", "last_at",
                "n_null", "lead", "rate_hz")
    )


def approx_series_per_day(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct series per UTC day from mergeable HyperLogLog sketches.

    Each task builds one small sketch per day; sketches are merged, so no
    series id is shuffled.  The sketch counts exactly while few ids are seen.
    """
    return (
        raw.groupBy(utc_day(F.col("recorded_at")).alias("day"))
        .agg(F.hll_sketch_agg("series_id", lg_k).alias("sketch"))
        .select("day", F.hll_sketch_estimate("sketch").cast("long").alias("n_series"))
    )
