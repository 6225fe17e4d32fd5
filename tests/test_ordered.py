"""Chunked neighbour lookups against plain Python, with chunks small enough to cross."""

import random
from waveshape.operators.ordered_max import with_prior_max


def test_prior_max_crosses_chunks(spark):
    rnd = random.Random(5)
    rows = [("t", 0, o, rnd.randint(0, 1000)) for o in range(300)]
    df = spark.createDataFrame(rows, "topic string, part int, off long, ts long")
    got = {r["off"]: r["prior_max"] for r in with_prior_max(df, ["topic", "part"], "off", "ts",
                                                              chunk_size=7).collect()}
    best = None
    for _, _, o, ts in rows:
        assert got[o] == best
        best = ts if best is None else max(best, ts)
