"""Passages of benchmark items within documents, by a prefix-filtered set join.

A window of an item is found where all its words follow one another in a
document.  Each window is looked up by one shingle only, its rarest over all
documents: a containment that must be full needs a prefix of a single token.
The place of a hit and the window's length bound where the window could lie,
and its words are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveshape.llm.shingles import rolling
from waveshape.llm.storage import stored
from waveshape.llm.words import ALPHANUMERIC, hash_words, text_slices

#: Bytes of item texts that one pass over the documents looks up.
BLOCK_BYTES = 8 << 20
#: Words in a shingle; shorter windows are one shingle.
SHINGLE = 3


class Lookup:
    """Finds 64-bit keys of a sorted set; a bitmap turns most others away."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.shift = np.uint64(64 - max(16, min(24, int(len(self.keys)).bit_length() + 5)))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[self.keys >> self.shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` that hold a key, and the number of that key."""
        at = np.flatnonzero(self.seen[values >> self.shift])
        key = np.searchsorted(self.keys, values[at])
        key[key == len(self.keys)] = 0
        same = self.keys[key] == values[at]
        return at[same], key[same]


@dataclass
class Windows:
    """Distinct windows of ``length`` words, the items they come from, and their rarest shingle."""

    length: int
    words: np.ndarray
    items: list[list[int]]

    def shingles(self) -> np.ndarray:
        width = min(SHINGLE, self.length)
        flat = rolling(self.words.ravel(), width)
        starts = np.arange(len(self.words)) * self.length
        return flat[starts[:, None] + np.arange(self.length - width + 1)]


def item_windows(texts: pa.Array, size: int) -> list[Windows]:
    """All windows of ``size`` words of the items; an item of fewer words is one window."""
    words = hash_words(texts, ALPHANUMERIC)
    found: dict[int, dict[bytes, list[int]]] = {}
    for item, (start, end) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        length = min(size, end - start)
        for at in range(start, end - length + 1) if length else ():
            owners = found.setdefault(length, {}).setdefault(words.hashes[at : at + length].tobytes(), [])
            if not owners or owners[-1] != item:
                owners.append(item)
    return [
        Windows(length, np.frombuffer(b"".join(by), np.uint64).reshape(-1, length), list(by.values()))
        for length, by in sorted(found.items())
    ]


def _counter(lookups: dict[int, Lookup]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {width: np.zeros(len(lookup.keys), np.int64) for width, lookup in lookups.items()}
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = hash_words(part.column("text"), ALPHANUMERIC).hashes
                for width, lookup in lookups.items():
                    if len(words) >= width:
                        totals[width] += np.bincount(lookup.find(rolling(words, width))[1], minlength=len(lookup.keys))
        for width, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), width), pa.int64()), pa.array(at), pa.array(total[at])], ["width", "key", "n"]
            )

    return count


def _finder(windows: list[Windows], rarest: list[np.ndarray], items: np.ndarray, last: bool) -> Callable:
    """Marks document words inside windows and the items these belong to; the last pass drops the texts."""
    plans = []
    for group, place in zip(windows, rarest):
        tokens = group.shingles()[np.arange(len(place)), place]
        lookup = Lookup(tokens)
        key = np.searchsorted(lookup.keys, tokens)
        order = np.argsort(key, kind="stable")
        plans.append((group, place, lookup, order, np.searchsorted(key[order], np.arange(len(lookup.keys) + 1))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = hash_words(part.column("text"), ALPHANUMERIC)
                n, bounds = len(words.hashes), words.bounds
                change = np.zeros(n + 1, np.int64)
                owners = [set(old or ()) for old in part.column("items").to_pylist()]
                for group, place, lookup, order, firsts in plans:
                    width = min(SHINGLE, group.length)
                    if n < group.length:
                        continue
                    at, key = lookup.find(rolling(words.hashes, width))
                    many = firsts[key + 1] - firsts[key]
                    at = np.repeat(at, many)
                    window = order[np.repeat(firsts[key] - np.cumsum(many) + many, many) + np.arange(len(at))]
                    start = at - place[window]
                    doc = np.searchsorted(bounds, at, "right") - 1
                    fits = (start >= bounds[doc]) & (start + group.length <= bounds[doc + 1])
                    start, window, doc = start[fits], window[fits], doc[fits]
                    same = np.ones(len(start), bool)
                    for k in range(group.length):
                        same &= words.hashes[start + k] == group.words[window, k]
                    np.add.at(change, start[same], 1)
                    np.add.at(change, start[same] + group.length, -1)
                    for d, w in zip(doc[same].tolist(), window[same].tolist()):
                        owners[d].update(items[i] for i in group.items[w] if items[i] is not None)
                hit = np.concatenate(([0], np.cumsum(np.cumsum(change[:-1]) > 0)))
                old = part.column("hits").to_pylist()
                fresh = np.diff(hit[bounds])
                hits = []
                for d, count in enumerate(fresh.tolist()):
                    if not count and not old[d]:
                        hits.append(None)
                        continue
                    mask = np.packbits(np.diff(hit[bounds[d] : bounds[d + 1] + 1]).astype(bool))
                    hits.append((mask | np.frombuffer(old[d], np.uint8) if old[d] else mask).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.nulls(part.num_rows, pa.string()) if last else part.column("text"), pa.array(words.lengths(), pa.int64()), pa.array(hits, pa.binary()),
                     pa.array([sorted(o) for o in owners], pa.list_(pa.string()))],
                    ["id", "text", "n_words", "hits", "items"],
                )

    return find


def find_items(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    size: int = 13,
) -> DataFrame:
    """Where documents repeat ``size`` successive words of benchmark items.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased.  Returns per row of ``documents`` the id column,
    ``n_words``, ``n_hit`` (words inside any found window) and ``items`` (ids
    of the items found, as sorted strings).  An item of fewer words is one
    window; items without words are found nowhere; those with a null id count
    for hits only.  Null documents have no words.  Ids may be null or repeat,
    and other columns are ignored.

    The items are looked up in blocks of bounded size, each in its own pass
    over the documents, so the benchmark may be of any size.
    """
    kind = documents.select(id_column).schema[0].dataType.simpleString()
    rows = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("binary").alias("hits"), F.array().cast("array<string>").alias("items"),
    )
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toPandas()
        windows = item_windows(pa.array(part["text"], pa.string()), size)
        tokens: dict[int, list[np.ndarray]] = {}
        for group in windows:
            tokens.setdefault(min(SHINGLE, group.length), []).append(group.shingles().ravel())
        lookups = {width: Lookup(np.concatenate(found)) for width, found in tokens.items()}
        counts = {width: np.zeros(len(lookup.keys), np.int64) for width, lookup in lookups.items()}
        counted = rows.select("text").mapInArrow(_counter(lookups), "width long, key long, n long")
        for row in counted.groupBy("width", "key").agg(F.sum("n").alias("n")).toLocalIterator():
            counts[row.width][row.key] = row.n
        rarest = []
        for group in windows:
            width = min(SHINGLE, group.length)
            rarest.append(counts[width][np.searchsorted(lookups[width].keys, group.shingles())].argmin(axis=1))
        rows = rows.mapInArrow(
            _finder(windows, rarest, part["item"].to_numpy(object), block == blocks - 1),
            f"id {kind}, text string, n_words long, hits binary, items array<string>",
        )
        if block < blocks - 1:
            rows = stored(rows, "hits")
    if not blocks:
        rows = rows.mapInArrow(_finder([], [], np.empty(0, object), True), f"id {kind}, text string, n_words long, hits binary, items array<string>")
    return rows.select(F.col("id").alias(id_column), "n_words", _popcount("hits").alias("n_hit"), "items")


def _popcount(column: str):
    """Bits set in a binary column: hex digits weighted by how many bits each has."""
    digits = F.hex(F.coalesce(F.col(column), F.lit(b"")))
    groups = ("1248", "3569AC", "7BDE", "F")
    counts = [F.lit(n + 1) * (F.length(digits) - F.length(F.translate(digits, group, ""))) for n, group in enumerate(groups)]
    return (counts[0] + counts[1] + counts[2] + counts[3]).cast("long")
