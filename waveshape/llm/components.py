"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveshape.llm.storage import stored


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free checksum of a table of links."""
    total = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two bigint columns of any names; direction, repeats, nulls
    and self-links don't matter.  Returns ``node, component`` for every node
    that isn't itself the smallest of its component.

    Links are rewired in turns: each node's larger neighbours, then its
    smaller ones, are tied to the smallest node it knows, until every
    component is a star around its smallest node.  The number of turns grows
    with the logarithm of the longest path, and no step gathers a component
    in one task.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    stars = stored(stars, "links")
    before = _fingerprint(stars)
    while before[0]:
        both = stars.union(stars.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (
            both.join(least, "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "node").where("other != least").select(F.col("other").alias("high"), "least")
        stars = stored(smaller.union(least.select("node", "least")).toDF("high", "low").distinct(), "links")
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars.toDF("node", "component")
