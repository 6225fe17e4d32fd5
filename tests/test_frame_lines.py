"""Parsing, shape and scoring of hand-made frame lines, including malformed ones."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from waveshape.functions.shape import hann_taper
from waveshape.operators import codebook as cb
from waveshape.operators import frames

ONES = "\t".join(["1"] * 32)


def lines_df(spark, values):
    rows = [("f.tsv", i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def parse(spark, values):
    out = frames.frame_parse(lines_df(spark, values)).orderBy("line_no").collect()
    return [(r["status"], r["n_fields"], r["samples"]) for r in out]


def test_status_rules(spark):
    # Made-up lines covering every status and the cleaning rules.
    values = [
        ONES,                                   # ok
        "﻿" + ONES + "\r",                 # BOM and CR dropped
        ONES + "\t\t\t",                        # trailing tabs dropped
        "1\t2\t3",                              # short
        "",                                     # blank -> malformed
        "   ",                                  # spaces only -> one empty field
        "1\t\t2",                               # empty inner field
        "1\tNaN\t2", "1\tinf\t2", "1\tInfinity", "1,25\t2", "−1\t2", "x\t1", "1\tNA",
        "\t".join(["1"] * 33),                  # too long
        "5" + "\t0" * 31,                       # non-zero only at index 0: flat
        "\t".join(["0"] * 32),                  # all zero: flat
        " 1\t 2e1\t+3.\t.5\t-1E-2",             # spaces after tabs, number formats
    ]
    got = parse(spark, values)
    assert got[0][0] == "ok" and got[1][0] == "ok" and got[2][0] == "ok"
    assert got[2][1] == 32
    assert got[3] == ("short", 3, [1.0, 2.0, 3.0])
    for i in range(4, 14):
        assert got[i][0] == "malformed" and got[i][2] is None, values[i]
    assert got[14][0] == "too_long" and got[14][2] is None
    assert got[15][0] == "flat" and got[16][0] == "flat"
    assert got[17] == ("short", 5, [1.0, 20.0, 3.0, 0.5, -0.01])


def test_bad_field_index(spark):
    out = frames.frame_rejects(lines_df(spark, ["1\t2\tx\ty", "", ONES + "\t1"])).orderBy("line_no").collect()
    assert [r["bad_field"] for r in out] == [2, 0, None]
    assert [r["status"] for r in out] == ["malformed", "malformed", "too_long"]
    assert out[0]["raw"] == "1\t2\tx\ty"


def test_taper_norm_unit(spark):
    df = frames.accepted_shapes(lines_df(spark, [ONES, "\t".join(["0"] * 31 + ["1"]), "1\t2"]))
    rows = {r["line_no"]: r for r in df.collect()}
    assert rows[0]["norm"] == pytest.approx(3.409545, abs=1e-6)
    h = hann_taper(32)
    assert h[0] == 0 and h[15] == pytest.approx(0.997435, abs=1e-6) and 0 < h[31] < 1e-30
    assert rows[1]["unit"][31] == pytest.approx(1.0)
    assert rows[2]["padded"] == [1.0, 2.0] + [0.0] * 30


def test_short_line_halves_never_show_other_rows(spark):
    library = spark.createDataFrame(
        [(c, [1.0 if i == c else 0.0 for i in range(32)], 32) for c in range(32)],
        "cluster int, center array<double>, width int",
    )
    shapes = frames.accepted_shapes(lines_df(spark, [ONES, "1\t2\t3", "\t".join(["0"] * 32)]))
    scored = cb.score_frames(shapes, library).orderBy("line_no").collect()
    assert scored[1]["padded"][3:16] == [0.0] * 13
    assert scored[2]["cluster"] is None and scored[2]["recon"] == [0.0] * 32


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.floats(-5, 5, allow_nan=False).map(lambda x: round(x, 4)), min_size=2, max_size=32),
    st.floats(0.01, 100),
)
def test_scale_laws(spark, values, a):
    """||unit|| = 1; scaling by a > 0 keeps the cluster and scales recon; residual law holds."""
    rng = np.random.default_rng(7)
    centers = rng.normal(size=(12, 32))
    centers /= np.linalg.norm(centers, axis=1, keepdims=True)
    library = spark.createDataFrame([(i, c.tolist(), 32) for i, c in enumerate(centers)],
                                    "cluster int, center array<double>, width int")
    line = "\t".join(repr(v) for v in values)
    scaled = "\t".join(repr(v * a) for v in values)
    shapes = frames.accepted_shapes(lines_df(spark, [line, scaled]))
    out = cb.score_frames(shapes, library).orderBy("line_no").collect()
    if out[0]["norm"] == 0 or out[1]["norm"] == 0:
        return
    assert math.isclose(np.linalg.norm(out[0]["unit"]), 1.0, rel_tol=1e-9)
    assert out[0]["cluster"] == out[1]["cluster"] or math.isclose(out[0]["dist2"], out[1]["dist2"], rel_tol=1e-9)
    t, r = np.array(out[0]["tapered"]), np.array(out[0]["recon"])
    assert math.isclose(((t - r) ** 2).sum(), out[0]["norm"] ** 2 * out[0]["dist2"], rel_tol=1e-6, abs_tol=1e-9)


def test_accepted_plus_rejected_is_input(spark, small):
    from waveshape.sources.tables import read_table
    lines = read_table(spark, small, "frame_lines")
    parsed = frames.parsed_lines(lines)
    n = lines.count()
    assert frames.accepted_frames(lines).count() + frames.frame_rejects(lines).count() == n
    assert parsed.count() == n
