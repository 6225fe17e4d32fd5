"""Near-duplicate documents by circulant MinHash, with exact confirmation.

Two permutations of the 32-bit numbers make every signature coordinate: the
first scatters a document's shingles, and coordinate k is the smallest value
that the second one, shifted circularly by k places, gives them.  Coordinates
are hashed in bands; documents that share a band are compared on their full
shingle sets.

Comparing every pair of a band would grow with the square of the largest
group of copies.  Instead, documents with equal sets are first taken as one.
Each remaining document is compared with the smallest one of its bands, which
joins most copies.  Then only groups that share a band and are still apart
are compared, member by member, so no link between them is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveshape.llm.components import components
from waveshape.llm.shingles import shingle_sets
from waveshape.llm.storage import stored
from waveshape.llm.words import mix, text_slices

#: Documents of one side that a comparison task holds at once.
BLOCK = 256


def _scatter(shingles: np.ndarray) -> np.ndarray:
    """The first permutation, on the upper half of the shingle hashes."""
    x = (shingles >> np.uint64(32)).astype(np.uint32) * np.uint32(0x9E3779B1)
    x ^= x >> np.uint32(16)
    return x * np.uint32(0x7FEB352D)


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """``size`` MinHash coordinates of each non-empty set, one row per set."""
    out = np.empty((len(sets), size), np.uint32)
    ends = np.cumsum([len(s) for s in sets])
    begin = 0
    while begin < len(sets):
        base = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, base + (1 << 14), "right")))
        places = _scatter(np.concatenate(sets[begin:end]))
        starts = np.concatenate(([0], ends[begin : end - 1] - base))
        value, high = np.empty_like(places), np.empty_like(places)
        for k in range(size):
            np.subtract(places, np.uint32(k), out=value)
            value *= np.uint32(0x85EBCA6B)
            np.right_shift(value, np.uint32(15), out=high)
            value ^= high
            value *= np.uint32(0xC2B2AE35)
            out[begin:end, k] = np.minimum.reduceat(value, starts)
        begin = end
    return out


def band_hashes(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` coordinates; different bands never agree by design."""
    parts = signature[:, : bands * rows].reshape(-1, bands, rows).astype(np.uint64)
    out = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        out = mix(out * np.uint64(31) + parts[:, :, k])
    return out


def _sketcher(width: int, bands: int, rows: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_sets(part.column("text"), width)
                filled = [k for k, s in enumerate(sets) if len(s)]
                hashes = band_hashes(signatures([sets[k] for k in filled], bands * rows), bands, rows)
                counts = np.zeros(len(sets) + 1, np.int32)
                counts[np.array(filled, int) + 1] = bands
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(np.cumsum(counts, dtype=np.int32), hashes.ravel().view(np.int64)),
                    ],
                    ["id", "n_shingles", "digest", "bands"],
                )

    return sketch


def _comparer(width: int, percent: int) -> Callable:
    def compare(group: pa.Table) -> pa.Table:
        """Labels of the two sides of a group that have a pair of similar documents."""
        sets = shingle_sets(group.column("text"), width)
        right = group.column("right").to_numpy()
        label = group.column("label").to_numpy()
        held = [k for k in np.flatnonzero(~right) if len(sets[k])]
        found = set()
        if held:
            sizes = np.array([len(sets[k]) for k in held])
            shingles = np.concatenate([sets[k] for k in held])
            owner = np.repeat(np.arange(len(held)), sizes)
            order = np.argsort(shingles, kind="stable")
            shingles, owner = shingles[order], owner[order]
            for k in np.flatnonzero(right):
                low = np.searchsorted(shingles, sets[k])
                n = np.searchsorted(shingles, sets[k], "right") - low
                at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                common = np.bincount(owner[at], minlength=len(held))
                similar = (common > 0) & (100 * common >= percent * (sizes + len(sets[k]) - common))
                found.update((int(label[held[j]]), int(label[k])) for j in np.flatnonzero(similar))
        left, other = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(other, pa.int64())})

    return compare


def _links(left: DataFrame, right: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Labels ``a, b`` of similar documents of the two sides of each key.

    Both sides have ``key, label, id``.  They are cut into blocks, and each
    pair of blocks of a key is a group of its own, so its size is bounded.
    """
    sizes = (
        left.groupBy("key").agg(F.count(F.lit(1)).alias("n_left"))
        .join(right.groupBy("key").agg(F.count(F.lit(1)).alias("n_right")), "key")
        .select("key", *(F.ceil(F.col(f"n_{s}") / BLOCK).cast("int").alias(f"{s}s") for s in ("left", "right")))
    )

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(sizes, "key").select(
            "key", "label", "id", F.lit(own == "right").alias("right"),
            F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(f"{other}_block"),
        )

    both = dealt(left, "left", "right").unionByName(dealt(right, "right", "left"))
    return (
        both.join(texts, "id")
        .select("key", "left_block", "right_block", "label", "right", "text")
        .groupBy("key", "left_block", "right_block")
        .applyInArrow(_comparer(width, percent), "a long, b long")
    )


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
    bands: int = 48,
    rows: int = 8,
) -> DataFrame:
    """The group of near duplicates of each document.

    Two documents are linked if ``100 * |A & B| >= percent * |A | B|`` for
    their sets of ``width``-word shingles.  Returns one row per row of
    ``documents``: the id column, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links, itself included) and ``kept`` (the id is
    its component's).

    Texts that are null or have no words link with nothing.  Rows with a null
    id link with nothing either, have a null component and are kept.  Rows
    that share an id count as one document with several texts.  Other columns
    are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketch = texts.mapInArrow(
        _sketcher(width, bands, rows), "id long, n_shingles long, digest binary, bands array<long>"
    )
    sketch = stored(sketch, "sketches")
    filled = sketch.where("id is not null and n_shingles > 0")
    classes = stored(filled.groupBy("digest").agg(F.min("id").alias("class")), "classes")
    first_of_class = filled.join(classes.withColumnRenamed("class", "id"), ["digest", "id"])
    buckets = first_of_class.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("top")).where("hub < top")
    shared = stored(buckets.join(hubs.drop("top"), "bucket"), "buckets")
    wanted = shared.select("id").distinct()
    texts = stored(texts.join(wanted, "id", "left_semi"), "texts")

    pairs = shared.where("id != hub").select("hub", "id").distinct()
    links = _links(
        pairs.select("hub").distinct().select(*(F.col("hub").alias(c) for c in ("key", "label", "id"))),
        pairs.select(F.col("hub").alias("key"), F.col("id").alias("label"), "id"),
        texts, width, percent,
    )
    groups = components(links)

    members = stored(
        shared.groupBy("id").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("id", F.coalesce("component", "id").alias("label"), "low", "high"),
        "members",
    )
    sizes = members.groupBy("label").agg(
        F.count(F.lit(1)).alias("size"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    labelled = shared.select("bucket", "id").join(members.select("id", "label"), "id").select("bucket", "label").distinct()
    # a bucket within one group links nothing new, and a large group has many of them
    mixed = labelled.groupBy("bucket").agg(F.min("label").alias("first"), F.max("label").alias("last")).where("first < last")
    present = stored(labelled.join(mixed.select("bucket"), "bucket", "left_semi"), "present").join(sizes, "label")
    one, two = present.alias("one"), present.alias("two")
    # similar sets have similar sizes, so groups without such sizes can't be linked
    possible = (F.col("one.bucket") == F.col("two.bucket")) & (F.col("one.label") < F.col("two.label")) & (
        100 * F.col("one.high") >= percent * F.col("two.low")
    ) & (100 * F.col("two.high") >= percent * F.col("one.low"))
    larger = F.col("one.size") >= F.col("two.size")
    apart = stored(
        one.join(two, possible).select(
            F.when(larger, F.col("one.label")).otherwise(F.col("two.label")).alias("key"),
            F.when(larger, F.col("two.label")).otherwise(F.col("one.label")).alias("label"),
        ).distinct(),
        "apart",
    )
    members = members.select("id", "label")
    links = _links(
        apart.select(F.col("key").alias("label")).distinct().join(members, "label").select(F.col("label").alias("key"), "label", "id"),
        apart.join(members, "label").select("key", "label", "id"),
        texts, width, percent,
    )
    merged = components(links)

    final = (
        members.join(merged.withColumnRenamed("node", "label"), "label", "left")
        .select(F.col("id").alias("class"), F.coalesce("component", "label").alias("component"))
    )
    component = F.coalesce("component", "class", "id")
    return (
        sketch.select("id", "n_shingles", "digest")
        .join(classes, "digest", "left").join(final, "class", "left")
        .select(
            F.col("id").alias(id_column), "n_shingles",
            F.when(F.col("id").isNotNull(), component).alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )
