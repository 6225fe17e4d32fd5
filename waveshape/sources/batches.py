"""Tables written by micro-batches: one folder ``<out>/batch_id=<n>`` for each.

A micro-batch that is repeated after a failure replaces its own earlier
attempt, so nothing is written twice.  Every ``MERGE_EVERY`` batches, those
written since the last merge are copied into one folder under
``<out>/_merged``; readers take it instead of theirs, so the folders they open
grow with the merges and not with the batches.  A merged folder counts only
once it is complete, and the batch folders stay as they are.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveshape.sources.versioned import folders

MERGE_EVERY = 100
_BATCH = re.compile(r"batch_id=(\d+)")
_MERGED = re.compile(r"batches=(\d+)-(\d+)\..*")


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch_id={batch_id}"


def _merged(spark: SparkSession, out: str) -> dict[tuple[int, int], str]:
    """Complete merged folders by the first and last batch that they hold."""
    root = f"{out.rstrip('/')}/_merged"
    found = {name: _MERGED.fullmatch(name) for name in sorted(folders(spark, root, complete=True))}
    return {(int(m[1]), int(m[2])): f"{root}/{name}" for name, m in found.items() if m}


def _single(spark: SparkSession, out: str) -> list[int]:
    return sorted(int(m[1]) for name in folders(spark, out, complete=True) if (m := _BATCH.fullmatch(name)))


def paths(spark: SparkSession, out: str) -> tuple[list[str], list[str]]:
    """The folders that hold the table: merged ones, and those of batches that came later."""
    merged = _merged(spark, out)
    last = max((b for _, b in merged), default=-1)
    return list(merged.values()), [batch_folder(out, n) for n in _single(spark, out) if n > last]


def read(spark: SparkSession, out: str) -> DataFrame:
    """All rows with the ``batch_id`` that wrote them."""
    merged, single = paths(spark, out)
    parts = [spark.read.parquet(*merged)] if merged else []
    if single or not merged:
        rows = spark.read.option("basePath", out).parquet(*(single or [out]))
        parts.append(rows.withColumn("batch_id", F.col("batch_id").cast("long")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the highest batch."""
    latest = F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), "batch_id")
    return rows.groupBy(*keys).agg(latest.alias("r")).select(*keys, "r.*")


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    """The rows of the last batch."""
    single = _single(spark, out)
    return spark.read.parquet(batch_folder(out, single[-1]) if single else out)


def merge(spark: SparkSession, out: str, before: int, keys: list[str] | None = None, every: int = MERGE_EVERY) -> None:
    """Copy the batches since the last merge and before ``before`` into one folder if they are ``every`` or more.

    With ``keys``, only the newest row of each key is copied.  Batches from
    ``before`` on may still be repeated, so they are left alone.
    """
    start = max((b for _, b in _merged(spark, out)), default=-1) + 1
    found = [n for n in _single(spark, out) if start <= n < before]
    if len(found) < every:
        return
    rows = spark.read.option("basePath", out).parquet(*(batch_folder(out, n) for n in found))
    rows = rows.withColumn("batch_id", F.col("batch_id").cast("long"))
    (latest_rows(rows, keys) if keys else rows).write.parquet(f"{out.rstrip('/')}/_merged/batches={found[0]}-{found[-1]}.{uuid.uuid4().hex}")


def write(batch: DataFrame, out: str, batch_id: int, keys: list[str] | None = None, every: int = MERGE_EVERY) -> None:
    """Write a micro-batch, after merging earlier ones when it is time."""
    if batch_id % every == 0:
        merge(batch.sparkSession, out, batch_id, keys, every)
    batch.write.mode("overwrite").parquet(batch_folder(out, batch_id))
