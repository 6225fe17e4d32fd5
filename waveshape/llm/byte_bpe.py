"""Byte-level BPE of whole texts with a rank file, in overlapping chunks.

A long text is cut into chunks that overlap.  Each chunk is split by the
pattern from its own start, in parallel, so its first pieces may be wrong.
Where a chunk and the one before it have a piece boundary in common, they
agree on all that follows: the chunks are stitched there, and what lies
between two stitches is encoded on its own.  Decoding joins the raw bytes of
the ids.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waveshape.llm.words import text_slices

#: Pieces that are encoded separately: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and how far it reaches into the next.
CHUNK, OVERLAP = 1 << 15, 1 << 10

_codecs: dict[bytes, tiktoken.Encoding] = {}


def codec(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per process."""
    key = hashlib.sha256(ranks + pattern.encode()).digest()
    if key not in _codecs:
        lines = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in lines}
        _codecs[key] = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    return _codecs[key]


def piece_starts(text: str, pattern: str, first: int, last: int) -> tuple[list[int], list[int]]:
    """Where pieces begin within the first ``first`` and from ``last`` characters on.

    The last piece is left out, for it may go on beyond the text.  So are later
    ones behind white space, whose pieces depend on what follows: a text that
    ended there would be split differently.
    """
    head, tail, before = [], [], None
    for match in regex.compile(pattern).finditer(text):
        if before is not None:
            if before < first:
                head.append(before)
            if before >= last and not text[before - 1].isspace():
                tail.append(before)
        before = match.start()
    return head, tail


def _ids(texts: Iterator[str], encoding: tiktoken.Encoding) -> Iterator[bytes]:
    for text in texts:
        yield np.array(encoding.encode_ordinary(text), "<u4").tobytes()


def encode(documents: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The ids of every whole text: the id column and ``ids``, little-endian unsigned 32-bit integers.

    Each match of ``pattern`` is encoded by itself and no special token is
    known.  A null text is empty and has no ids.  Ids of documents may be null
    or repeat; other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = codec(ranks, pattern)
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                ids = pa.array(_ids((t.as_py() for t in part.column("text")), encoding), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), ids], ["id", "ids"])

    short = rows.where(F.length("text") <= CHUNK).mapInArrow(whole, f"id {kind}, ids binary")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                heads, tails = zip(*(piece_starts(t.as_py(), pattern, OVERLAP, CHUNK) for t in part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
                    ["key", "chunk", "chunks", "text", "head", "tail"],
                )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key"), batch.column("text")):
                text = text.as_py()
                starts = range(0, len(text), CHUNK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * len(starts)), pa.array(range(len(starts)), pa.int32()),
                     pa.array([len(starts)] * len(starts), pa.int32()), pa.array([text[at : at + CHUNK + OVERLAP] for at in starts])],
                    ["key", "chunk", "chunks", "text"],
                )

    long = rows.where(F.length("text") > CHUNK).select(F.sha2("text", 256).alias("key"), "id", "text")
    chunks = (
        long.dropDuplicates(["key"]).select("key", "text")  # equal texts have equal ids
        .mapInArrow(cut, "key string, chunk int, chunks int, text string")
        .repartition("key", "chunk")
        .mapInArrow(split, "key string, chunk int, chunks int, text string, head array<int>, tail array<int>")
    )
    return _stitch(chunks, long, ranks, pattern, kind).unionByName(short).withColumnRenamed("id", id_column)


def _stitch(chunks: DataFrame, long: DataFrame, ranks: bytes, pattern: str, kind: str) -> DataFrame:
    """Encodes between the boundaries that neighbouring chunks share, and joins the ids by text."""
    order = Window.partitionBy("key").orderBy("chunk")
    shared = F.array_min(F.array_intersect(F.transform(F.lag("tail").over(order), lambda at: at - CHUNK), "head"))
    placed = chunks.select("key", "chunk", "chunks", "text", shared.alias("start"))
    placed = placed.withColumn("next", F.lead("start").over(order))

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = codec(ranks, pattern)
        for batch in batches:
            for piece in text_slices(batch, "text", 1 << 20):
                rows = piece.to_pylist()
                parts = (
                    r["text"][r["start"] or 0 : None if r["chunk"] == r["chunks"] - 1 else CHUNK + (r["next"] or 0)] for r in rows
                )
                yield pa.RecordBatch.from_arrays(
                    [piece.column("key"), piece.column("chunk"), pa.array(_ids(parts, encoding), pa.binary()),
                     pa.array([r["chunk"] == 0 or r["start"] is not None for r in rows])],
                    ["key", "chunk", "ids", "met"],
                )

    encoded = placed.mapInArrow(between, "key string, chunk int, ids binary, met boolean")
    joined = encoded.groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"), F.min("met").alias("met")
    )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = codec(ranks, pattern)
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                # chunks that never meet, as within one endless word, leave the text to be encoded whole
                ids = b"".join(p["ids"] for p in row["parts"]) if row["met"] else next(_ids(iter([row["text"]]), encoding))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["id"]], batch.schema.field("id").type), pa.array([ids], pa.binary())], ["id", "ids"]
                )

    text = F.when(~F.col("met"), F.col("text"))
    return long.join(joined, "key").select("id", text.alias("text"), "parts", "met").mapInArrow(assemble, f"id {kind}, ids binary")


def decode(encoded: DataFrame, ranks: bytes, id_column: str = "doc_id", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The raw bytes of ids as ``encode`` returns them: its columns and ``decoded``; null ids give null."""
    kind = encoded.schema[id_column].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = codec(ranks, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                texts = [
                    encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()) if ids is not None else None
                    for ids in part.column("ids").to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["id", "ids", "decoded"])
            pa.default_memory_pool().release_unused()

    rows = encoded.select(F.col(id_column).alias("id"), "ids")
    return rows.mapInArrow(join, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_column)
