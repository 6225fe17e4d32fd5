"""Exact percentiles equal those of sorted values, also for a key with a large share of the rows."""

import random

from waveshape.operators.quantiles import exact_percentile
from waveshape.session import fresh_dir
from waveshape.sources.tables import write_and_read


def test_equals_sorting(spark):
    pick = random.Random(9)
    values = {"hot": [pick.random() ** 9 for _ in range(3000)], "ties": [0.5] * 40 + [0.25] * 2, "one": [2.0], "close": [1.0, 1.0 + 2**-52, 1.0 + 2**-51]}
    values |= {f"k{i}": [pick.expovariate(1) for _ in range(pick.randrange(1, 300))] for i in range(20)}
    rows = [(k, v, 1) for k, vs in values.items() for v in vs] + [("hot", None, 1), ("none", None, 1), ("hot", float("nan"), 1)]
    frame = spark.createDataFrame(rows, "key string, value double, part int").repartition(5)
    keep = lambda table: write_and_read(table, fresh_dir(spark, "ranges"))
    for percent, parts in ((99, 4), (50, 1024), (100, 16)):
        want = {k: sorted(vs)[max(1, -(-percent * len(vs) // 100)) - 1] for k, vs in values.items()}
        assert {r.key: r.percentile for r in exact_percentile(frame, "key", "value", percent, keep, parts).collect()} == want
